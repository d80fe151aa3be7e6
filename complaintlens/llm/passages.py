"""Remove passages that earlier documents already contain.

A text is seen as a sequence of sentences. Every run of three consecutive
sentences, or more if they are very short, is hashed and looked up among all
runs of the corpus. Only the first
place of a repeated run is kept; sentences that lie in any later copy are cut
out of their document. The first place is the lowest by (document id, place).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.exchange import dealt, flat, join_few
from complaintlens.llm.words import Words, mix, power_sums, slices, text_bytes, words_of
from complaintlens.llm.work import stored_alone
from complaintlens.sources.tables import read_table

ENDS = np.zeros(256, bool)
ENDS[list(b".!?")] = True
#: Bytes of text whose runs of sentences one task compares at once.
BUCKET_BYTES = 32 << 20
#: Runs of sentences that are compared before they are sent.
RUNS_AT_ONCE = 2_000_000


def _lowest_in_windows(hashes: np.ndarray, sentence: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words with the lowest hash, the last if equal, of any ``size`` consecutive words of a sentence."""
    low = np.uint64(0xFFFFFFFF)
    # The upper half orders the words, the lower half tells where the lowest one stands.
    keys = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    lowest = keys[:n].copy()
    for k in range(1, size):
        np.minimum(lowest, keys[k : k + n], out=lowest)
    inside = sentence[:n] == sentence[size - 1 :]
    return (low - (lowest[inside] & low)).astype(np.int64)


def sentence_starts(texts: pa.Array, words: Words, longest: int = 12) -> np.ndarray:
    """Numbers of the words that begin a sentence.

    A sentence ends with a word ending in ``.``, ``!`` or ``?``, or at a line
    end. One of over ``longest`` words counts as several of at most that
    length. The words where it is cut are chosen by the words around them, so
    a passage is cut alike wherever in a sentence it begins.
    """
    data, _ = text_bytes(texts)
    n = len(words.hashes)
    new = np.zeros(n, bool)
    new[words.first[:-1][words.counts > 0]] = True
    lines = np.searchsorted(np.flatnonzero(data == 10), words.starts)
    new[1:] |= ENDS[data[words.ends[:-1] - 1]] | (lines[1:] != lines[:-1])
    sentence = np.cumsum(new)
    long = np.flatnonzero((np.bincount(sentence) > longest)[sentence]) if n else np.zeros(0, np.int64)
    new[long[_lowest_in_windows(words.hashes[long], sentence[long], longest)]] = True
    return np.flatnonzero(new)


def run_bounds(starts: np.ndarray, first: np.ndarray, n_words: int, run: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First sentence and end of the runs of ``run`` sentences of every text.

    A run of fewer than ``least_words`` words goes on until it has so many, once
    forwards and once backwards, so that the runs inside a passage cover it up to both ends.
    """
    bounds = np.append(starts, n_words)
    every = np.arange(len(starts))
    text_begin, text_end = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    forwards = np.maximum(every + run, np.searchsorted(bounds, starts + least_words))
    backwards = np.minimum(every + 1 - run, np.searchsorted(bounds, bounds[1:] - least_words, "right") - 1)
    ahead, behind = forwards <= text_end, backwards >= text_begin
    pairs = np.concatenate([every[ahead] * (len(bounds) + 1) + forwards[ahead], backwards[behind] * (len(bounds) + 1) + every[behind] + 1])
    return np.divmod(np.unique(pairs), len(bounds) + 1)


def _runs_of(texts: pa.Array, run: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every run of sentences, in the order of the texts: its text, place (of its first sentence), number of sentences and hash."""
    w = words_of(texts)
    starts = sentence_starts(texts, w)
    first = np.searchsorted(starts, w.first)
    at, end = run_bounds(starts, first, len(w.hashes), run, least_words)
    hashes = mix(power_sums(w.hashes, starts[at], np.append(starts, len(w.hashes))[end]))
    text = np.searchsorted(first, at, "right") - 1
    return text, (at - first[text]).astype(np.int32), (end - at).astype(np.int32), hashes.view(np.int64)


def _again(same: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Which entries repeat an earlier one with an equal value in ``same``, by ``place``; those at the first's place don't. Both are sorted."""
    begins = np.flatnonzero(np.diff(same, prepend=~same[:1]))
    first = np.repeat(begins, np.diff(begins, append=len(same)))
    return np.any([p != p[first] for p in place], axis=0)


def later_runs(docs: DataFrame, run: int, least_words: int) -> DataFrame:
    """doc_id, text_hash, place and sentences of every run of sentences that also stands at an earlier place of ``docs``.

    A task compares the runs of its own documents first and sends only the first
    of equal ones on, so a very common run loads no task. They are sent in long
    arrays, dealt by their hash.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // BUCKET_BYTES))
    place = ["has_id", "doc_id", "text_hash", "place"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, sort_keys=[("doc_id", "ascending"), ("text_hash", "ascending")], null_placement="at_start"))
            parts, waiting = [], 0
            for part in slices(batch, "text"):
                text, *columns = _runs_of(part.column("text"), run, least_words)
                ids = part.column("doc_id")
                keys = ids.is_valid().to_numpy(False), ids.fill_null(0).to_numpy(), part.column("text_hash").to_numpy()
                parts.append([*(k[text] for k in keys), *columns])
                waiting += len(text)
                if waiting >= RUNS_AT_ONCE:
                    yield from send(parts)
                    parts, waiting = [], 0
            if waiting:
                yield from send(parts)

    def send(parts: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        runs = dict(zip([*place, "sentences", "hash"], map(np.concatenate, zip(*parts))))
        order = np.argsort(runs["hash"], kind="stable")
        new = np.diff(runs["hash"][order], prepend=~runs["hash"][order[:1]]) != 0
        again = order[_again(runs["hash"][order], *(runs[c][order] for c in place))]
        # Back in the order of the documents, whose ids and hashes then take less space.
        firsts = np.sort(order[new])
        yield dealt(runs["hash"][firsts], buckets, {c: v[firsts] for c, v in runs.items()} | {"known": np.zeros(len(firsts), bool)})
        if len(again):
            yield dealt(runs["text_hash"][again], buckets, {c: v[again] for c, v in runs.items()} | {"known": np.ones(len(again), bool)})

    def find(table: pa.Table) -> pa.Table:
        names = [*place, "sentences", "hash", "known"]
        runs = dict(zip(names, flat(table, *names)))
        known = np.flatnonzero(runs["known"])
        open_ = np.flatnonzero(~runs["known"])
        order = open_[np.argsort(runs["hash"][open_])]
        equal = np.diff(runs["hash"][order]) == 0
        order = order[np.append(equal, False) | np.append(False, equal)] if len(order) else order
        order = order[np.lexsort([runs[c][order] for c in (*reversed(place), "hash")])]
        found = np.concatenate([known, order[_again(runs["hash"][order], *(runs[c][order] for c in place))]])
        ids = pa.array(runs["doc_id"][found], mask=~runs["has_id"][found])
        return pa.table({"doc_id": ids, **{c: runs[c][found] for c in ("text_hash", "place", "sentences")}})

    sent = "bucket int, has_id array<boolean>, doc_id array<long>, text_hash array<long>, place array<int>, sentences array<int>, hash array<long>, known array<boolean>"
    return docs.mapInArrow(deal, sent).groupBy("bucket").applyInArrow(find, "doc_id long, text_hash long, place int, sentences int")


def cut(text: str, removed: list[int]) -> str:
    """``text`` without the sentences of the given numbers and the space after them."""
    texts = pa.array([text])
    w = words_of(texts)
    data = text.encode()
    begins = [*w.starts[sentence_starts(texts, w)].tolist(), len(data)]
    gone, parts, at = set(removed), [], 0
    for i in sorted(gone):
        parts.append(data[at : begins[i]])
        at = begins[i + 1]
    return b"".join([*parts, data[at:]]).decode()


def _key(doc_id: Column, text: Column) -> list[Column]:
    return [doc_id.cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")]


def repeated_sentences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run: int = 3, least_words: int = 10) -> DataFrame:
    """doc_id, text_hash and the sorted numbers of the sentences to remove, for documents that have any.

    Runs of fewer than ``least_words`` words say too little; they are compared together with the sentences next to them.
    """
    later = later_runs(docs.select(*_key(F.col(doc_id), F.col(text)), F.col(text).alias("text")), run, least_words)
    repeated = later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("place", "sentences")).alias("runs"))
    covered = F.flatten(F.transform("runs", lambda r: F.sequence(r["place"], r["place"] + r["sentences"] - 1)))
    return repeated.select("doc_id", "text_hash", F.sort_array(F.array_distinct(covered)).alias("removed"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``document`` (a struct of all input columns), its remaining ``text`` and the numbers of the ``removed`` sentences.

    Every input row stays, if need be with an empty text; a null text stays
    null. Rows equal in id and text are one document and don't count as
    repeats of each other.
    """
    removed = stored_alone(lambda: repeated_sentences(docs, doc_id, text), "removed-sentences").withColumnsRenamed({"doc_id": "id", "text_hash": "h"})
    rows = docs.select(F.struct("*").alias("document"), *_key(F.col(doc_id), F.col(text)))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h"))
    joined = join_few(rows, removed, same, F.xxhash64("doc_id", "text_hash"), F.xxhash64("id", "h"))

    @F.pandas_udf("string")
    def remaining(texts, removed):
        return texts.combine(removed, lambda t, r: t if r is None or t is None else cut(t, r.tolist()))

    whole = F.col(f"document.{text}")
    # Only texts that lose sentences go through Python.
    cut_short = joined.where("removed IS NOT NULL").select("document", remaining(whole, F.col("removed")).alias("text"), "removed")
    same = joined.where("removed IS NULL").select("document", whole.alias("text"), F.array().cast("array<int>").alias("removed"))
    return same.unionByName(cut_short)


def cut_texts(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` with repeated passages cut out of ``text``; ``n_chars``, if there, follows."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return without_repeats(docs).select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after removing passages that earlier documents contain."""
    out = without_repeats(read_table(spark, data_dir, "documents"))
    return out.select("document.doc_id", "text", F.size("removed").alias("n_removed"), "removed")
