"""Pack tokenized documents into training sequences of a fixed length with little padding.

Documents are cut into pieces of at most one sequence. The pieces are dealt
over random groups, and each group is packed on its own by first-fit
decreasing: from the longest piece to the shortest, each goes into the first
sequence with room for it. A tournament tree over the room left in the
sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.tokenizing import WordTokenizer, shared_tokenizer
from complaintlens.llm.words import slices
from complaintlens.llm.work import stored
from complaintlens.sources.tables import read_table

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, draw double, ids binary"


def pieces_of(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, keep_ids: bool = False, doc_id: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """The stored pieces of all documents: where each starts in its document, its length, checksum and, if asked for, its ids.

    Ids are little-endian unsigned 32-bit numbers. The tokenizer's special tokens
    keep their ids where their strings stand in a text. Each row of ``docs`` is a
    document; a null or empty text has only the end id. ``draw`` is a random
    number that decides a piece's group.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(WordTokenizer, tokenizer)
        draws = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encoder.encode(part.column("text"), end_id)
                sizes = np.diff(first)
                n = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), n)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * length
                size = np.minimum(sizes[doc] - start, length)
                data = memoryview(ids.astype("<u4").tobytes())
                blobs = [data[4 * a : 4 * (a + b)] for a, b in zip((first[doc] + start).tolist(), size.tolist())]
                kept = pa.array([bytes(b) for b in blobs], pa.binary()) if keep_ids else pa.nulls(len(blobs), pa.binary())
                columns = [part.column("doc_id").take(pa.array(doc)), start, size, np.array([zlib.crc32(b) for b in blobs], np.int64), sizes[doc], draws.random(len(doc))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), kept], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "draw", "ids"])

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = stored(narrow.mapInArrow(cut, PIECE), "pieces")
    return pieces if keep_ids else pieces.drop("ids")


def first_fit(sizes: list[int], room: int) -> list[int]:
    """The bin of each size, in the given order: the first with enough room left.

    Leaves of the tree hold the room of each bin, inner nodes the larger of
    their two children, so the leftmost bin with room is found from the root.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)
    bins = []
    for size in sizes:
        at = 1
        while at < leaves:
            at *= 2
            at += tree[at] < size
        bins.append(at - leaves)
        tree[at] -= size
        while at > 1:
            at //= 2
            tree[at] = max(tree[2 * at], tree[2 * at + 1])
    return bins


def pack(pieces: DataFrame, length: int = 2048, group_pieces: int = 8192) -> DataFrame:
    """Add sequence_id and offset (in the sequence, without gaps) to stored pieces.

    Groups have about ``group_pieces`` pieces, whatever documents they come
    from, so no id or source can make one large.
    """
    groups = -(-pieces.count() // group_pieces) or 1
    schema = pieces.drop("draw").schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        sizes = group["length"].to_numpy()
        bins = np.array(first_fit(sizes.tolist(), length))
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        _, begin, count = np.unique(bins[order], return_index=True, return_counts=True)
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - np.repeat(before[begin], count)
        # Group numbers interleave, so ids are unique without knowing how many sequences other groups have.
        sequences = bins * groups + key[0].as_py()
        return group.drop(["group", "draw"]).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    grouped = pieces.withColumn("group", F.floor(F.col("draw") * groups))
    return grouped.groupBy("group").applyInArrow(place, schema)


def sequences(packed: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """sequence_id and the token ids of each whole sequence, padded to ``length``, from packed pieces that keep their ids."""

    @F.pandas_udf("array<long>")
    def fill(pieces):
        def one(row):
            ids = np.frombuffer(b"".join(p["ids"] for p in row), "<u4").astype(np.int64)
            return np.pad(ids, (0, length - len(ids)), constant_values=pad_id)

        return pieces.map(one)

    rows = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    return rows.select("sequence_id", fill("pieces").alias("ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return pack(pieces_of(read_table(spark, data_dir, "documents"), default_tokenizer()))
