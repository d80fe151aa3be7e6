"""Find the licences that documents state, by their sentences.

Known licence sentences are looked for by their words, so it doesn't matter how
a notice is wrapped or what stands above it. The identifiers of those found in
a document, in order, are then matched against rules that say which sentences
make up which licence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.license_rules import RULES, SENTENCES
from complaintlens.llm.words import ALPHANUMERIC, SPACES, Words, mix, power_sums, slices, text_bytes, words_of
from complaintlens.sources.tables import read_table

RESULT = "doc_id long, licenses array<string>, sentences array<string>, unmatched array<string>"

#: Known sentences of so many words count wherever they stand. Shorter ones have to begin a sentence or line,
#: since "not licensed under the MIT License" says something else.
ANYWHERE = 12


def beginnings(texts: pa.Array, w: Words) -> np.ndarray:
    """Whether each word begins a text, a line or a sentence, which ends with ``.``, ``!`` or ``?`` before white space."""
    data, _ = text_bytes(texts)
    ends = (data == 0x2E) | (data == 0x21) | (data == 0x3F)
    ends[:-1] &= SPACES[data[1:]]
    seen = np.searchsorted(np.flatnonzero(ends | (data == 10)), w.starts)
    new = np.append(True, seen[1:] != seen[:-1])
    new[w.first[:-1][w.counts > 0]] = True
    return new


class Wordings:
    """Known sentences, found by comparing as many words of a text as each of them has."""

    def __init__(self, sentences: list[tuple[str, str]]):
        known = words_of(pa.array([s for _, s in sentences]), ALPHANUMERIC)
        self.hashes = mix(power_sums(known.hashes, known.first[:-1], known.first[1:]))
        self.names = dict(zip(self.hashes.tolist(), [name for name, _ in sentences]))
        self.first_words = np.unique(known.hashes[known.first[:-1]])
        self.lengths = np.unique(known.counts)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Text and identifier of every known sentence in ``texts``, in order; one inside a longer one is part of it."""
        w = words_of(texts, ALPHANUMERIC)
        if not len(w.hashes):
            return np.zeros(0, np.int64), []
        at = np.flatnonzero(np.isin(w.hashes, self.first_words))
        text_ends = w.first[np.searchsorted(w.first, at, "right")]
        begins, lengths = np.repeat(at, len(self.lengths)), np.tile(self.lengths, len(at))
        fits = begins + lengths <= np.repeat(text_ends, len(self.lengths))
        fits &= (lengths >= ANYWHERE) | beginnings(texts, w)[begins]
        begins, ends = begins[fits], (begins + lengths)[fits]
        found = mix(power_sums(w.hashes, begins, ends))
        hit = np.flatnonzero(np.isin(found, self.hashes))
        hit = hit[np.lexsort((-ends[hit], begins[hit]))]
        hit = hit[np.diff(np.maximum.accumulate(ends[hit]), prepend=0) > 0]
        return np.searchsorted(w.first, begins[hit], "right") - 1, [self.names[h] for h in found[hit].tolist()]


def match_rules(found: list[str], rules: list[tuple[str, list[str]]]) -> tuple[list[str], list[str]]:
    """The licences that a sequence of identifiers states, in order, and the identifiers that no rule used.

    At each place the rule with the most sentences wins.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[1]))
    licenses, unmatched, at = [], [], 0
    while at < len(found):
        rule = next((r for r in longest_first if found[at : at + len(r[1])] == r[1]), None)
        if rule:
            licenses.append(rule[0])
            at += len(rule[1])
        else:
            unmatched.append(found[at])
            at += 1
    return list(dict.fromkeys(licenses)), unmatched


def scan(docs: DataFrame, sentences=SENTENCES, rules=RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, licenses, sentences (the identifiers found) and unmatched (those of no complete rule), for every row.

    A text without licence sentences, or null, has empty lists.
    """
    wordings = Wordings(sentences)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids: list[list[str]] = [[] for _ in range(part.num_rows)]
                at, names = wordings.find(part.column("text"))
                for text, name in zip(at.tolist(), names):
                    ids[text].append(name)
                matched = [match_rules(x, rules) for x in ids]
                lists = [pa.array(x, pa.list_(pa.string())) for x in ([m[0] for m in matched], ids, [m[1] for m in matched])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["doc_id", "licenses", "sentences", "unmatched"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(find, RESULT)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan(read_table(spark, data_dir, "documents"))
