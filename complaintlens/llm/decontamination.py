"""Find benchmark passages in documents with a positional inverted index.

The index is built once and kept as a table. Each row is a segment: the
postings of every word of about two megabytes of whole documents, sorted by
word and place. A search takes the words of each benchmark window from the
rarest in the segment to the commonest, and intersects their places, each
moved back by the word's offset in the window. What is left are the places
where the whole window occurs; allowing places to be off by a few words gives
proximity matches. Segments are searched on their own, so the work is one pass
over the index, without a shuffle, however common a passage is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.llm.words import ALPHANUMERIC, slices, words_of
from complaintlens.llm.work import new_folder, stored, stored_alone
from complaintlens.sources.tables import read_table

INDEX = "segment long, doc_ids array<long>, text_hashes array<long>, n_words array<long>, terms binary, ends binary, places binary"
MATCHES = "segment long, doc int, item_id long, begin long, end long, exact boolean"


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", segment_bytes: int = 2 << 20) -> DataFrame:
    """The stored index of all words of all documents.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased. Each row of ``docs`` is a document of its
    own, also if its id is null or repeats; a null text has no words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", segment_bytes):
                w = words_of(part.column("text"), ALPHANUMERIC)
                places = np.argsort(w.hashes, kind="stable").astype(np.int32)
                ordered = w.hashes[places]
                ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], len(ordered) > 0)) + 1 if len(ordered) else np.zeros(0, np.int64)
                lists = [part.column("doc_id"), part.column("text_hash"), pa.array(w.counts)]
                whole = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), x) for x in lists]
                blobs = [ordered[ends - 1].tobytes(), ends.astype(np.int32).tobytes(), places.tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *whole, *[pa.array([b], pa.binary()) for b in blobs]],
                    ["segment", "doc_ids", "text_hashes", "n_words", "terms", "ends", "places"],
                )
                number += 1

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return stored(narrow.mapInArrow(index, INDEX), "word-index")


def windows_of(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", words: int = 10) -> DataFrame:
    """Every run of ``words`` words of each item, as word hashes; a shorter item is one window, one without words has none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                w = words_of(part.column("text"), ALPHANUMERIC)
                hashes = w.hashes.view(np.int64)
                items, windows = [], []
                for item, a, b in zip(part.column("item_id").to_pylist(), w.first[:-1].tolist(), w.first[1:].tolist()):
                    runs = [hashes[i : min(i + words, b)].tolist() for i in range(a, max(b - words, a) + 1)] if b > a else []
                    items += [item] * len(runs)
                    windows += runs
                yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(windows, pa.list_(pa.int64()))], ["item_id", "words"])

    narrow = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(cut, "item_id long, words array<long>").distinct()


def _places(segment: dict, items: np.ndarray, words: np.ndarray, sizes: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window number, first place and exactness of every occurrence of the windows in one segment."""
    terms, ends = np.frombuffer(segment["terms"], np.uint64), np.frombuffer(segment["ends"], np.int32).astype(np.int64)
    places = np.frombuffer(segment["places"], np.int32).astype(np.int64)
    none = np.zeros(0, np.int64)
    if not len(terms):
        return none, none, none.astype(bool)
    lengths = np.diff(ends, prepend=0)
    term = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    used = np.arange(words.shape[1]) < sizes[:, None]
    whole = np.flatnonzero(((terms[term] == words) | ~used).all(axis=1))
    term, used = term[whole], used[whole]
    rarest = np.argsort(np.where(used, lengths[term], np.iinfo(np.int64).max), axis=1, kind="stable")
    anchor = term[np.arange(len(whole)), rarest[:, 0]]
    window = np.repeat(np.arange(len(whole)), lengths[anchor])
    nth = np.arange(len(window)) - np.repeat(np.cumsum(lengths[anchor]) - lengths[anchor], lengths[anchor])
    found = places[(ends - lengths)[anchor][window] + nth]
    first = np.concatenate([[0], np.cumsum(segment["n_words"])])
    doc = np.searchsorted(first, found, "right") - 1
    start, exact = found - rarest[window, 0], np.ones(len(window), bool)
    postings = np.repeat(np.arange(len(terms)), lengths) << 32 | places
    for rank in range(words.shape[1]):
        offset = rarest[window, rank]
        need = start + offset
        least, most = np.maximum(need - slack, first[doc]), np.minimum(need + slack, first[doc + 1] - 1)
        key = term[window, offset] << 32
        at = np.minimum(np.searchsorted(postings, key | np.maximum(least, 0)), len(postings) - 1)
        near = (postings[at] >= key | np.maximum(least, 0)) & (postings[at] <= (key | np.maximum(most, 0))) & (least <= most)
        if slack:
            at = np.minimum(np.searchsorted(postings, key | np.maximum(need, 0)), len(postings) - 1)
            exact &= (postings[at] == (key | np.maximum(need, 0))) & (need >= least) & (need <= most) | ~used[window, offset]
        keep = near | ~used[window, offset]
        window, start, doc, exact = window[keep], start[keep], doc[keep], exact[keep]
    return whole[window], np.maximum(start, first[doc]), exact


def _search_block(index: DataFrame, block: pa.Table, slack: int, folder: str) -> None:
    """Add the matches of one block of windows to the table in ``folder``."""
    sizes = pc.list_value_length(block["words"]).to_numpy().astype(np.int64)
    words = np.zeros((len(sizes), int(sizes.max(initial=1))), np.uint64)
    words[np.arange(words.shape[1]) < sizes[:, None]] = block["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
    windows = index.sparkSession.sparkContext.broadcast((block["item_id"].combine_chunks(), words, sizes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, words, sizes = windows.value
        for batch in batches:
            for segment in batch.to_pylist():
                window, start, exact = _places(segment, items, words, sizes, slack)
                first = np.concatenate([[0], np.cumsum(segment["n_words"])]).astype(np.int64)
                doc = np.searchsorted(first, start, "right") - 1
                end = np.minimum(start + sizes[window], first[doc + 1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(doc), segment["segment"])),
                        pa.array(doc.astype(np.int32)),
                        items.take(pa.array(window)),
                        pa.array(start - first[doc]),
                        pa.array(end - first[doc]),
                        pa.array(exact),
                    ],
                    ["segment", "doc", "item_id", "begin", "end", "exact"],
                )

    try:
        index.select("segment", "n_words", "terms", "ends", "places").mapInArrow(search, MATCHES).write.mode("append").parquet(folder)
    finally:
        windows.destroy()


def search(index: DataFrame, windows: DataFrame, slack: int = 0, block_windows: int = 200_000) -> DataFrame:
    """Every occurrence of every window: segment, document in the segment, item, and the words from ``begin`` to before ``end``.

    With ``slack``, each word may be up to so many words off its place, and
    ``exact`` tells the true phrases. The windows are sent to the tasks in
    blocks of about ``block_windows``, one after another, so what the driver
    and the tasks hold stays small for a benchmark of any size. The matches are
    a stored table.
    """
    windows = stored(windows, "benchmark-windows")
    blocks = -(-windows.count() // block_windows) or 1
    number = F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks))
    folder = new_folder(index.sparkSession, "benchmark-matches")
    for b in range(blocks):
        _search_block(index, windows.where(number == b).toArrow(), slack, folder)
    return index.sparkSession.read.schema(MATCHES).parquet(folder)


def covered(matches: DataFrame) -> DataFrame:
    """Per document: n_hit, the words in any match, and the sorted ids of the matching items as strings.

    Matches are taken in order of their beginning; each adds the words beyond
    the furthest end so far, so a document full of matches needs no list of
    them in memory.
    """
    spans = matches.groupBy("segment", "doc", "begin").agg(F.max("end").alias("end"))
    before = Window.partitionBy("segment", "doc").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0)))
    words = spans.select("segment", "doc", F.greatest(F.col("end") - reach, F.lit(0)).alias("new")).groupBy("segment", "doc").agg(F.sum("new").alias("n_hit"))
    items = matches.groupBy("segment", "doc").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return words.join(items, ["segment", "doc"])


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text_hash, n_words, n_hit and items (ids as sorted strings) for every row of ``docs``.

    An empty benchmark hits nothing; an item without id counts as hit words but is not listed.
    """
    index = build_index(docs, doc_id, text)
    hits = covered(search(index, windows_of(benchmark)))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "n_words")).alias("doc", "d"))
    return rows.join(hits, ["segment", "doc"], "left").select(
        F.col("d.doc_ids").alias("doc_id"),
        F.col("d.text_hashes").alias("text_hash"),
        F.col("d.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark window, unchanged."""
    bad = stored_alone(lambda: contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("bad_id"), "text_hash").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("document.text") == F.col("text_hash"))
    return rows.join(bad, same, "left_anti").select("document.*")


def _sha256(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _sha256(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
