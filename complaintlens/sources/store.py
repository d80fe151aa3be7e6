"""Sinks: the partitioned batch store, side tables and CSV export.

The store is a Parquet dataset partitioned by ``batch_id``. Loads replace
whole partitions with dynamic partition overwrite, so partitions a load
does not touch are left as they are. A window that loads no records still
replaces its partition, with an empty file that carries the schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.schema import RECORD_SCHEMA, STORED_COLUMNS


def partition_path(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/batch_id={batch_id}"


def _by_batch(records: DataFrame) -> DataFrame:
    """Bring each batch's rows together, in as many write tasks as their size asks for.

    So no task writes a small file into every batch, and a large batch is
    written by several tasks.
    """
    return records.select(*STORED_COLUMNS).hint("rebalance", F.col("batch_id"))


def replace_batches(
    records: DataFrame,
    store: str,
    empty_batches: Iterable[int] = (),
    max_records_per_file: int = 1_000_000,
) -> None:
    """Replace the partitions that ``records`` holds, and empty the ``empty_batches`` ones."""
    spark = records.sparkSession
    (
        _by_batch(records)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("batch_id")
        .parquet(store)
    )
    for b in sorted(set(empty_batches)):
        spark.createDataFrame([], RECORD_SCHEMA).write.mode("overwrite").parquet(partition_path(store, b))


def add_batches(records: DataFrame, store: str, max_records_per_file: int = 1_000_000) -> None:
    """Append partitions that the store does not hold yet; existing partitions are not touched."""
    (
        _by_batch(records)
        .write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("batch_id")
        .parquet(store)
    )


def replace_errors(errors: DataFrame, path: str) -> None:
    """Store failed requests by batch_id; a batch loaded again replaces its earlier entries."""
    errors.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def export_headerless_csv(df: DataFrame, path: str, order: Column) -> None:
    """Write a small result as one headerless CSV file in the given order.

    Fails if ``path`` exists. One task sorts and writes all rows; use it only
    for results bounded in size, such as one row per day.
    """
    df.repartition(1).sortWithinPartitions(order).write.mode("errorifexists").option("header", False).csv(path)
