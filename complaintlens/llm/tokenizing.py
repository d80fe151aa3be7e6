"""Token ids of many texts at once.

A tokenizer treats most short pieces of a text, such as words, alike wherever
they stand. So each distinct piece is tokenized once in a Python worker and
its ids are reused, which gives the same ids as tokenizing whole texts and is
many times faster. The strings of special tokens count as those tokens, as
they do in the tokenizers library by default.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from complaintlens.llm.words import NOT_SPACE, SPACES, Words, range_hashes, text_bytes, words_of

#: ASCII letters are kind 1 and ASCII punctuation is kind 2, but for the apostrophe of "don't", which belongs to its word.
KINDS = np.zeros(256, np.uint8)
KINDS[0x21:0x7F] = 2
KINDS[0x30:0x3A] = KINDS[0x27] = 0
KINDS[0x41:0x5B] = KINDS[0x61:0x7B] = 1

#: Bytes after which white space begins a new piece: all but white space and the last bytes of white space beyond ASCII.
ENDS_WORD = ~SPACES
ENDS_WORD[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


class PieceTokenizer:
    """Token ids of texts, piece by piece. ``pieces`` cuts the texts; equal hashes are equal pieces."""

    def __init__(self, path: str, most_known: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_known = most_known
        self._forget()

    def pieces(self, texts: pa.Array) -> Words:
        raise NotImplementedError

    def kinds(self, data: np.ndarray) -> np.ndarray:
        """The kind of each byte, 0 in the strings of special tokens, which stay whole."""
        kinds, whole = KINDS[data], data.tobytes()
        for token in self.special:
            at = whole.find(token)
            while at >= 0:
                kinds[at : at + len(token)] = 0
                at = whole.find(token, at + len(token))
        return kinds

    def _forget(self) -> None:
        self.keys, self.begins, self.counts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        begins = np.cumsum(counts) - counts + len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, counts.sum())])
        at = np.searchsorted(self.keys, hashes)
        self.keys, self.begins, self.counts = np.insert(self.keys, at, hashes), np.insert(self.begins, at, begins), np.insert(self.counts, at, counts)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text's ids begin."""
        w = self.pieces(texts)
        keys, at, word = np.unique(w.hashes, return_index=True, return_inverse=True)
        known = np.isin(keys, self.keys, assume_unique=True)
        if not known.all():
            if max(len(self.keys), len(self.ids) // 4) + np.count_nonzero(~known) > self.most_known:
                self._forget()
                known[:] = False
            data = text_bytes(texts)[0].tobytes()
            self._learn(keys[~known], [data[w.starts[i] : w.ends[i]].decode() for i in at[~known]])
        found = np.searchsorted(self.keys, keys)
        counts, begins = self.counts[found][word], self.begins[found][word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        first = ends[w.first] + np.arange(len(w.first))
        ids = np.full(first[-1], end_id, np.uint32)
        place = np.arange(ends[-1])
        ids[place + np.repeat(w.text_of, counts)] = self.ids[place + np.repeat(begins - ends[:-1], counts)]
        return ids, first


class WordTokenizer(PieceTokenizer):
    """For a lower-casing tokenizer that drops white space and never joins letters with it or with punctuation."""

    def pieces(self, texts: pa.Array) -> Words:
        return words_of(texts, NOT_SPACE, self.kinds(text_bytes(texts)[0]))


class ByteTokenizer(PieceTokenizer):
    """For a byte-level tokenizer that keeps white space and never joins a word with white space after it or with punctuation."""

    def pieces(self, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        kinds = self.kinds(data)
        begins = np.zeros(len(data), bool)
        begins[1:] = (SPACES[data[1:]] & ENDS_WORD[data[:-1]]) | (kinds[1:] * kinds[:-1] == 2)
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = range_hashes(data, starts, ends, fold_case=False) if len(starts) else np.zeros(0, np.uint64)
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


@lru_cache(maxsize=2)
def shared_tokenizer(kind: type[PieceTokenizer], path: str) -> PieceTokenizer:
    """One tokenizer for all tasks of a Python worker, so that the pieces it has learned stay known."""
    return kind(path)
