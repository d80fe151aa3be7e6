"""Random shards of a corpus by a two-pass external shuffle.

The first pass scatters the documents over buckets that fit in a task's
memory, by seeded hashes. The second pass puts each bucket in random order
(``shuffle`` is a Fisher-Yates shuffle) and writes it. Reading a shard's
buckets one after another gives its documents in random order, while no task
ever holds more than a few buckets.

A document's shard follows from its id and the number of shards alone: the
shard with the highest hash of (id, shard) wins. With one more shard, a
document either stays or moves to the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.llm.work import new_folder
from complaintlens.sources.tables import read_table


def shard_of(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """The shard from 0 to ``shards - 1`` with the highest seeded hash of the id; a null id has one too."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), doc_id), F.lit(s).alias("shard")) for s in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def write_shards(
    docs: DataFrame, folder: str, shards: int = 24, bucket_bytes: int = 32 << 20, seed: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write ``docs`` as shuffled shards below ``folder`` and return the written table.

    Columns: ``document`` (a struct of all input columns, so no name can
    clash), ``bucket``, ``place`` (0, 1, ... in the bucket) and ``shard``,
    which partitions the files. Every row is written once, repeated rows and
    rows without id or text included; rows that share an id share a shard but
    are spread over its buckets by the input split they come from. A null text counts
    no bytes. An empty input gives an empty table.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    per_shard = -(-total // (shards * bucket_bytes)) or 1
    scattered = docs.select(
        shard_of(F.col(doc_id), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.spark_partition_id()), F.lit(per_shard)).alias("bucket"),
        F.struct("*").alias("document"),
    )
    # As many tasks as buckets, so that each holds a few of them at most.
    buckets = scattered.repartition(shards * per_shard, "shard", "bucket").groupBy("shard", "bucket").agg(F.collect_list("document").alias("documents"))
    shuffled = buckets.select("shard", "bucket", F.posexplode(F.shuffle("documents", F.lit(seed))).alias("place", "document"))
    written = shuffled.select("document", "bucket", "place", "shard")
    written.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(written.schema).parquet(folder)


def with_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``, a row's place in its shard from 0 without gaps: its place after all earlier buckets."""
    sizes = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begin"))
    return written.join(begins, ["shard", "bucket"]).withColumn("slot", F.col("begin") + F.col("place")).drop("begin")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard all documents 24 ways and list where each one lies.

    Returns doc_id, size (bytes of the text plus 8), text_crc32, law
    (``key``: id and shard count decide), shard, slot, and grown_shard, the
    shard it would have with 25 shards.
    """
    written = write_shards(read_table(spark, data_dir, "documents"), new_folder(spark, "shards"))
    text = F.coalesce(F.col("document.text"), F.lit(""))
    digests = written.select(
        F.col("document.doc_id").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "shard",
        "bucket",
        "place",
    )
    return with_slots(digests).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), shard_of(F.col("doc_id"), 25).alias("grown_shard")
    )
