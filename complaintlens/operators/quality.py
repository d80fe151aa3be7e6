"""Checks of stored batches: coverage, misplaced rows, validation and versions.

Version logic compares whole records. The 19 fields are packed into one
struct: Spark orders structs field by field with NULL lowest, text by code
point and false before true, and treats NULL fields as equal when grouping,
which is exactly the comparison these checks need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.functions.dates import (
    DEFAULT_END,
    DEFAULT_START,
    WINDOW_DAYS,
    batch_start,
    date_windows,
    implied_batch_id,
    in_batch_window,
    received_day,
)
from complaintlens.schema import RECORD_FIELDS, STORED_COLUMNS


def record_struct() -> Column:
    return F.struct(*[F.col(c) for c in RECORD_FIELDS])


def batch_coverage(
    spark: SparkSession, df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per window of the load range (empty ones too) and per other stored batch id:
    rows, rows with an id, and rows whose received day is inside, outside or unreadable.

    The stored rows are reduced to one row per batch before they meet the
    window list, so the join is between two tables of a few dozen rows.
    """
    windows = date_windows(spark, start, end, days)
    per_row = df.select(
        "batch_id",
        F.col("complaint_id").isNotNull().alias("has_id"),
        received_day("date_received").alias("day"),
    )
    joined = per_row.join(windows, "batch_id", "left")
    own_end = F.coalesce(F.col("window_end"), F.date_add(batch_start("batch_id"), days - 1))
    inside = F.col("day").between(batch_start("batch_id"), own_end)
    stats = joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("has_id").alias("with_id"),
        F.count_if(F.col("day").isNotNull() & inside).alias("in_window"),
        F.count_if(F.col("day").isNotNull() & ~inside).alias("outside"),
        F.count_if(F.col("day").isNull()).alias("no_day"),
    )
    zero = F.lit(0).cast("long")
    return windows.join(stats, "batch_id", "full").select(
        "batch_id",
        "window_start",
        "window_end",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("rows", "with_id", "in_window", "outside", "no_day")],
    )


def misplaced_batch_rows(df: DataFrame, anchor: str = DEFAULT_START, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows whose received day lies outside the 30-day window of their batch,
    with the day and the batch id the day implies on the load grid."""
    day = received_day("date_received")
    return (
        df.select(*STORED_COLUMNS, day.alias("received_day"))
        .where(F.col("received_day").isNotNull() & ~in_batch_window("received_day", "batch_id", days))
        .withColumn("expected_batch_id", implied_batch_id("received_day", anchor, days))
    )


def validation_reasons(df: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Every row with ``reasons`` (missing_id, bad_date, wrong_batch, in that order) and ``valid``."""
    day = received_day("date_received")
    checks = F.array(
        F.when(F.col("complaint_id").isNull(), F.lit("missing_id")),
        F.when(day.isNull(), F.lit("bad_date")),
        F.when(day.isNotNull() & ~in_batch_window(day, "batch_id", days), F.lit("wrong_batch")),
    )
    return df.select(*STORED_COLUMNS, F.filter(checks, lambda r: r.isNotNull()).alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0
    )


def record_digest() -> Column:
    """SHA-256 of the 19 fields, equal for equal records; NULL fields are left out of the JSON, so NULL and '' differ."""
    return F.sha2(F.to_json(record_struct()), 256)


def latest_records(df: DataFrame) -> DataFrame:
    """One row per complaint id: the record in the latest batch, with its batch_id.

    Every task first keeps its own greatest record per id, so one id holding
    many rows costs one record per task in the only shuffle. Ties on batch_id
    go to the greatest record.
    """
    best = df.where(F.col("complaint_id").isNotNull()).groupBy("complaint_id").agg(F.max(F.struct("batch_id", record_struct().alias("rec"))).alias("best"))
    # complaint_id is taken from the grouping key, so the result keeps its
    # hash partitioning on the id and a join on the id needs no new shuffle.
    fields = [F.col("complaint_id") if c == "complaint_id" else F.col(f"best.rec.{c}").alias(c) for c in RECORD_FIELDS]
    return best.select(*fields, F.col("best.batch_id").alias("batch_id"))


def _stored_versions(df: DataFrame) -> DataFrame:
    """complaint_id, digest, rows and batches per distinct record; texts stay out of the shuffle."""
    narrow = df.where(F.col("complaint_id").isNotNull()).select("complaint_id", record_digest().alias("digest"), "batch_id")
    return narrow.groupBy("complaint_id", "digest").agg(F.count(F.lit(1)).alias("rows"), F.collect_set("batch_id").alias("batches"))


def latest_versions(df: DataFrame) -> DataFrame:
    """``latest_records`` plus ``versions``, the number of distinct records stored for the id."""
    versions = _stored_versions(df).groupBy("complaint_id").agg(F.count(F.lit(1)).alias("versions"))
    return latest_records(df).join(versions, "complaint_id").select(*STORED_COLUMNS, "versions")


def duplicate_complaints(df: DataFrame) -> DataFrame:
    """Ids stored more than once: rows, distinct versions, conflict flag and batches."""
    return (
        _stored_versions(df)
        .groupBy("complaint_id")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("batches")))).alias("batches"),
        )
        .where(F.col("rows") > 1)
        .select("complaint_id", "rows", "versions", (F.col("versions") > 1).alias("conflicting"), "batches")
    )
