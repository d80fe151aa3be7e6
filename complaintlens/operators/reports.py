"""Exploratory reports over stored complaints.

Every function takes the stored complaints DataFrame and returns a lazy
DataFrame. Counting reports aggregate with Spark's partial (map-side)
aggregation, so a key holding a large share of the rows costs one partial
row per task, not a hot reducer. Sorting happens on the aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions.dates import received_day

# Text that reads as a plain decimal number, such as 12, -3.5 or .5.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def frequency(df: DataFrame, *keys: str, limit: int | None = None) -> DataFrame:
    """Rows per distinct key tuple, largest first, ties by keys ascending, NULL first.

    NULL is a key value of its own. ``limit`` turns the table into a top-k.
    """
    counted = df.groupBy(*keys).count()
    ordered = counted.orderBy(F.col("count").desc(), *[F.col(k).asc_nulls_first() for k in keys])
    return ordered.limit(limit) if limit is not None else ordered


def count_rows(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def describe_text_id(df: DataFrame, column: str = "complaint_id") -> DataFrame:
    """count, mean, stddev, min and max of a text id.

    count covers non-NULL values; mean and sample standard deviation cover
    values that read as decimal numbers after trimming blanks; min and max
    compare the text by code point, so '10' < '9'.
    """
    c = F.col(column)
    trimmed = F.trim(c)
    numeric = F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed.cast("double"))
    return df.agg(
        F.count(c).alias("count"),
        F.avg(numeric).alias("mean"),
        F.stddev_samp(numeric).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def distinct_count_with_null(df: DataFrame, column: str = "company", alias: str = "companies") -> DataFrame:
    """Number of distinct values of ``column``, NULL counting as one value."""
    c = F.col(column)
    return df.agg((F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))).cast("long").alias(alias))


def daily_trend(df: DataFrame, date_column: str = "date_received") -> DataFrame:
    """Rows per received day, ascending with the unreadable-date group first."""
    day = received_day(date_column).alias(date_column)
    return df.groupBy(day).count().orderBy(F.col(date_column).asc_nulls_first())


def daily_window_counts(df: DataFrame, date_column: str = "date_received") -> DataFrame:
    """Rows per one-day tumbling window of the received day; unreadable days drop.

    The day is cast to ``timestamp_ntz`` so windows start at local midnight
    whatever the session time zone.
    """
    day = received_day(date_column)
    return (
        df.where(day.isNotNull())
        .groupBy(F.window(day.cast("timestamp_ntz"), "1 day").alias("w"))
        .count()
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
        .orderBy("window_start")
    )


def filter_range_product(df: DataFrame, product: str = "Credit card", lo: str = "2022-09-01", hi: str = "2024-03-01") -> DataFrame:
    """Rows of one product received between ``lo`` and ``hi`` inclusive.

    The date test compares the first ten characters as text, as the search
    API does; the product test is exact. The product equality and an
    equivalent range on the whole date text reach the Parquet scan as pushed
    filters, so row groups outside the range are skipped.
    """
    prefix = F.substring("date_received", 1, 10)
    exact = (F.col("product") == F.lit(product)) & prefix.between(F.lit(lo), F.lit(hi))
    # The same range on the whole text, which Parquet can test against row-group statistics.
    d = F.col("date_received")
    day = hi[:10]
    pushable = (d >= F.lit(lo)) & (d < F.lit(day[:-1] + chr(ord(day[-1]) + 1))) if hi else F.lit(True)
    return df.where(pushable & exact)


def narratives(df: DataFrame, text: str = "complaint_what_happened", flag: str = "has_narrative") -> DataFrame:
    """Narrative text of rows flagged as having one (false and NULL drop).

    If the text column is missing the result is empty.
    """
    if text not in df.columns:
        return df.sparkSession.createDataFrame([], f"`{text}` string")
    return df.where(F.col(flag)).select(text)


def text_has_content(c: Column) -> Column:
    """True when the text, trimmed of white space, is not NULL or empty."""
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


# Dimensions of the exploratory report, as (section, key columns).
REPORT_SECTIONS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("company", ("company",)),
    ("state", ("state",)),
    ("issue", ("issue",)),
    ("channel_response", ("submitted_via", "company_response")),
    ("day", ("day",)),
)


def report_counts(df: DataFrame) -> DataFrame:
    """Frequency tables of every report dimension plus summary counts, from one scan.

    All dimensions are counted in a single GROUPING SETS aggregation, so the
    table is read and shuffled once however many sections the report has.
    Output rows: (section, key1, key2, count, rank); each section has all
    its groups, largest first, and section 'summary' holds rows, narratives and
    companies (distinct values, NULL counted once).
    """
    day = received_day("date_received").cast("string").alias("day")
    keys = ["company", "state", "issue", "submitted_via", "company_response", "day"]
    base = df.select("company", "state", "issue", "submitted_via", "company_response", day, "has_narrative")
    sets = [list(cols) for _, cols in REPORT_SECTIONS] + [[]]
    g = base.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if("has_narrative").alias("narratives"),
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
    )
    section = F.lit("summary")
    for name, cols in reversed(REPORT_SECTIONS):
        section = F.when(F.col(f"_g_{cols[0]}") == 0, F.lit(name)).otherwise(section)
    key1 = F.coalesce(*[F.when(F.col(f"_g_{cols[0]}") == 0, F.col(cols[0])) for _, cols in REPORT_SECTIONS])
    key2 = F.when(F.col("_g_company_response") == 0, F.col("company_response"))
    labelled = g.select(section.alias("section"), key1.alias("key1"), key2.alias("key2"), "count", "narratives")
    w = Window.partitionBy("section").orderBy(F.col("count").desc(), F.col("key1").asc_nulls_first(), F.col("key2").asc_nulls_first())
    ranked = labelled.select(
        "section", "key1", "key2", "count", "narratives",
        F.row_number().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("section")).alias("groups"),
    )
    sec, rank = F.col("section"), F.col("rank")
    no_key = F.lit(None).cast("string")
    no_rank = F.lit(None).cast("int")

    def entry(name, k1, k2, n, r):
        return F.struct(name.alias("section"), k1.alias("key1"), k2.alias("key2"), n.cast("long").alias("count"), r.alias("rank"))

    # Every output row comes from one pass over the ranked groups: a group
    # row yields itself, the grand-total row yields the summary counts.
    entries = F.array(
        F.when(sec != "summary", entry(sec, F.col("key1"), F.col("key2"), F.col("count"), rank)),
        F.when(sec == "summary", entry(F.lit("summary"), F.lit("rows"), no_key, F.col("count"), no_rank)),
        F.when(sec == "summary", entry(F.lit("summary"), F.lit("narratives"), no_key, F.col("narratives"), no_rank)),
        F.when((sec == "company") & (rank == 1), entry(F.lit("summary"), F.lit("companies"), no_key, F.col("groups"), no_rank)),
    )
    return ranked.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select("e.*")


def exploratory_report(df: DataFrame, preview_rows: int = 20) -> DataFrame:
    """A first look at stored complaints as rows of (section, key1, key2, count, rank).

    Besides the sections of ``report_counts``: ``preview`` (some rows as JSON
    in key1), ``schema`` (column in key1, type in key2, position in rank),
    ``complaint_id`` (statistic in key1, its value in key2) and ``narrative``
    (every flagged narrative in key1).
    """
    nothing = F.lit(None)

    def rows(source: DataFrame, section: str, key1: Column, key2: Column = nothing, rank: Column = nothing) -> DataFrame:
        return source.select(
            F.lit(section).alias("section"),
            key1.alias("key1"),
            key2.cast("string").alias("key2"),
            nothing.cast("long").alias("count"),
            rank.cast("int").alias("rank"),
        )

    fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema, 1)]
    schema = df.sparkSession.createDataFrame(fields, "rank int, name string, type string")
    statistics = ("count", "mean", "stddev", "min", "max")
    values = F.array(*[F.struct(F.lit(s).alias("name"), F.col(s).cast("string").alias("value")) for s in statistics])
    described = describe_text_id(df).select(F.explode(values).alias("s"))
    texts = narratives(df)
    return (
        report_counts(df)
        .unionByName(rows(df.limit(preview_rows), "preview", F.to_json(F.struct(*df.columns))))
        .unionByName(rows(schema, "schema", F.col("name"), F.col("type"), F.col("rank")))
        .unionByName(rows(described, "complaint_id", F.col("s.name"), F.col("s.value")))
        .unionByName(rows(texts, "narrative", F.col(texts.columns[0])))
    )
