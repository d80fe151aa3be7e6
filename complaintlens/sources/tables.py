"""Readers for the stored and landed tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored raw complaint batches: 19 record fields plus ``batch_id``."""
    return read_table(spark, data_dir, "complaints")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed API requests, one row per HTTP request."""
    return read_table(spark, data_dir, "responses")


def complaint_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint change feed as consumed from its topic."""
    return read_table(spark, data_dir, "complaint_changes")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work (JSON parsing, tokenizing) at least one task per core.

    A table stored as few large row groups scans as few partitions; then the
    rows are dealt round-robin over ``min_partitions`` (default: the
    cluster's default parallelism). A scan that already has that many
    partitions, as any large table does, is returned unchanged, so no
    shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
