"""Approximate aggregates for very large stores.

Each one keeps a bounded summary per task and merges summaries in the
shuffle: HyperLogLog++ or theta sketches for distinct ids, a frequent-items sketch for heavy
companies, and Greenwald-Khanna quantile sketches for response lags.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions.dates import received_day


def approx_distinct_ids(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact rows and estimated distinct complaint ids per received month."""
    month = F.trunc(received_day("date_received"), "month")
    return (
        df.select(month.alias("month"), "complaint_id")
        .where(F.col("month").isNotNull() & F.col("complaint_id").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("complaint_id", rsd).cast("double").alias("distinct_ids"))
    )


def heavy_hitters(df: DataFrame, column: str = "company", min_share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, found in one pass.

    Every task keeps a frequent-items sketch of about ``counters`` values, and
    the sketches are merged. Estimates exceed the true count by a few parts in
    ``counters`` of all rows at most. NULL values are not reported but count
    as rows.
    """
    most = min(counters, ceil(1 / min_share) + 2)
    sketch = F.expr(f"approx_top_k(CAST(`{column}` AS STRING), {most}, {counters})")
    top = df.agg(F.count(F.lit(1)).alias("rows"), sketch.alias("top")).select("rows", F.inline("top"))
    share = F.col("count") / F.col("rows")
    return top.where(F.col("item").isNotNull() & (share >= min_share)).select(
        F.col("item").alias(column), F.col("count").cast("double").alias("est_rows"), share.alias("share")
    )


def lag_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per company, the count of readable lags and approximate 50th and 90th percentiles.

    ``percentile_approx`` returns observed values whose rank error is at
    most rows / ``accuracy``.
    """
    lag = F.datediff(received_day("date_sent_to_company"), received_day("date_received"))
    q = F.percentile_approx(F.col("lag"), [0.5, 0.9], accuracy)
    return (
        df.select("company", lag.alias("lag"))
        .where(F.col("lag").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("company", "rows", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
    )


#: 2 ** 14 hashes a summary, so an estimate is off by 0.8 % as a rule and by more than 5 % almost never.
SUMMARY_SIZE = 14


def monthly_summaries(df: DataFrame) -> DataFrame:
    """month and ids, a sketch of the distinct complaint ids received in it; some 100 KB a month, whatever the store's size."""
    month = F.trunc(received_day("date_received"), "month").alias("month")
    # Sketches skip empty texts, and '' is an id like any other, so they get hashes.
    rows = df.where("complaint_id IS NOT NULL").select(month, F.xxhash64("complaint_id").alias("id")).where("month IS NOT NULL")
    return rows.groupBy("month").agg(F.theta_sketch_agg("id", SUMMARY_SIZE).alias("ids"))


def distinct_by_range(summaries: DataFrame) -> DataFrame:
    """The estimated number of different complaints received in every span of months, from the summaries alone.

    For each first month the sketches are merged month by month, so a span
    costs one merge.
    """
    begins = summaries.select(F.col("month").alias("from_month"))
    spans = begins.join(summaries, F.col("from_month") <= F.col("month"))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.select("from_month", F.col("month").alias("to_month"), F.theta_union_agg("ids", SUMMARY_SIZE).over(so_far).alias("ids"))
    return merged.select("from_month", "to_month", F.theta_sketch_estimate("ids").cast("double").alias("complaints"))


def month_overlap(summaries: DataFrame) -> DataFrame:
    """For every two months, the estimated number of complaints received in both and in only one of them."""
    a, b = (summaries.select(F.col("month").alias(f"month_{x}"), F.col("ids").alias(f"ids_{x}")) for x in "ab")

    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return a.join(b, F.col("month_a") < F.col("month_b")).select(
        "month_a",
        "month_b",
        estimate(F.theta_intersection("ids_a", "ids_b")).alias("both"),
        estimate(F.theta_difference("ids_a", "ids_b")).alias("only_a"),
        estimate(F.theta_difference("ids_b", "ids_a")).alias("only_b"),
    )
