"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one byte array with offsets, as Arrow stores it. Words are
maximal runs of bytes of a byte class; each gets a 64-bit hash of its bytes,
so later steps compare numbers instead of strings. No Python code runs per
word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words split at white space: everything but blank, tab and line ends.
NOT_SPACE = ~SPACES
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, kept between batches."""
    kept = _POWERS.get(int(base))
    if kept is None or len(kept) < n:
        kept = np.full(max(n, 1 << 20), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if n <= 1 << 22:
            _POWERS[int(base)] = kept
    return kept[:n]


def power_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each range, the sum of value * base^place with places counted from its start: equal for equal ranges."""
    sums = values * _powers(_BASE, len(values))
    np.add.accumulate(sums, out=sums)
    out = sums[ends - 1]
    later = starts > 0
    out[later] -= sums[starts[later] - 1]
    return out * _powers(_INVERSE, len(values))[starts]


@dataclass
class Words:
    """Words of a batch: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, byte_class: np.ndarray = NOT_SPACE, kinds: np.ndarray | None = None, fold_case: bool = True) -> Words:
    """Words of every text, with A-Z lower-cased for their hashes if ``fold_case``; a text's end always ends a word.

    With ``kinds``, one for each byte of the batch, a word also ends between a byte of kind 1 and one of kind 2.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = byte_class[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    if kinds is not None:
        change = kinds[1:] * kinds[:-1] == 2
        begins[1:] |= change
        stops[:-1] |= change
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(range_hashes(data, starts, ends, fold_case), starts, ends, np.searchsorted(starts, offsets))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of the bytes of each range."""
    return mix(power_sums(_BYTE_VALUES[LOWER[data] if fold_case else data], starts, ends))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``max_bytes`` of text each, so working arrays stay small; a longer text is a part of its own."""
    sizes = np.zeros(batch.num_rows + 1, np.int64)
    lengths = pc.binary_length(batch.column(column)).fill_null(0)
    np.cumsum(lengths.to_numpy(zero_copy_only=False), out=sizes[1:])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def shingle_hashes(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words of each text and the text of each run; a shorter text's words are one run."""
    counts = words.counts
    runs = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    text = np.repeat(np.arange(len(counts)), runs)
    begin = np.repeat(words.first[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(len(text))
    length = np.minimum(counts[text], n)
    out = length.astype(np.uint64)
    for k in range(n):
        has = length > k
        if has.all():
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words.hashes[begin + k])
        else:
            out[has] = mix(out[has] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[begin[has] + k])
    return out, text
