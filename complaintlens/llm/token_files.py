"""Store tokenized documents as Parquet lists that can be read in parts.

The token ids of each document are one list, in ascending order of doc_id. Ids
take few distinct values and are dictionary-encoded; document ids, places and
lengths rise slowly and are delta-encoded. Row groups and pages have set sizes,
and the files carry page indexes, so a reader that asks for a few documents or
for a stretch of the token stream skips all other pages, and one that asks for
lengths never touches the ids.

Each file has its own count of tokens before each document. How many tokens
come before a whole file is in a small table beside them, so writing takes one
pass over the documents, whatever their number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.llm.tokenizing import ByteTokenizer, shared_tokenizer
from complaintlens.llm.words import slices
from complaintlens.llm.work import new_folder
from complaintlens.sources.tables import read_table

TOKENS = "file int, doc_id long, before long, n_tokens long, ids array<int>"


def file_options(row_group_bytes: int, page_bytes: int, page_rows: int) -> dict[str, str]:
    """Settings of the Parquet writer for token files."""
    numbers = {f"parquet.enable.dictionary#{column}": "false" for column in ("file", "doc_id", "before", "n_tokens")}
    return numbers | {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "true",
        "parquet.block.size": str(row_group_bytes),
        "parquet.page.size": str(page_bytes),
        "parquet.page.row.count.limit": str(page_rows),
    }


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    page_rows: int = 1000,
) -> None:
    """Tokenize every row of ``docs`` and write the ids, each document's followed by ``end_id``, below ``folder``.

    A null or empty text has only the end id. Rows without an id come first;
    rows that share one are all kept, in an order given by their texts. Other
    columns are left out. An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(ByteTokenizer, tokenizer)
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encoder.encode(part.column("text"), end_id)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.view(np.int32)))
                columns = [pa.array(np.full(part.num_rows, file, np.int32)), part.column("doc_id"), pa.array(before + first[:-1]), pa.array(np.diff(first)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "before", "n_tokens", "ids"])
                before += int(first[-1])

    order = ["doc_id", "text_hash", "row"]
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keyed = narrow.select("*", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    placed.mapInArrow(encode, TOKENS).write.options(**file_options(row_group_bytes, page_bytes, page_rows)).parquet(f"{folder}/tokens")
    sizes = docs.sparkSession.read.schema(TOKENS).parquet(f"{folder}/tokens").groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    # One row for each file, so one task orders them.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"), "tokens").coalesce(1).write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str, begin: int | None = None, end: int | None = None) -> DataFrame:
    """doc_id, start (tokens of all documents before), n_tokens and ids of the stored documents.

    With ``begin`` and ``end``, only documents with a token from number
    ``begin`` to before ``end`` of the whole stream: other files and pages are
    skipped. Select columns to leave the ids unread.
    """
    tokens = spark.read.schema(TOKENS).parquet(f"{folder}/tokens")
    files = spark.read.schema("file int, file_start long, tokens long").parquet(f"{folder}/files")
    if begin is not None or end is not None:
        least, most = begin or 0, (1 << 62) if end is None else end
        touched = files.where((F.col("file_start") < most) & (F.col("file_start") + F.col("tokens") > least))
        first, last = touched.agg(F.min("file"), F.max("file")).first()
        tokens = tokens.where(F.col("file").between(first, last)) if first is not None else tokens.where("false")
        files = touched
    start = F.col("file_start") + F.col("before")
    found = tokens.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids")
    return found if begin is None and end is None else found.where((F.col("start") < most) & (F.col("start") + F.col("n_tokens") > least))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the checksum of the ids as little-endian unsigned 32-bit numbers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            ends = lists.offsets.to_numpy().tolist()
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def store_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents to files and report from them where each document lies."""
    folder = new_folder(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), folder, default_tokenizer())
    return with_checksums(read_tokens(spark, folder))
