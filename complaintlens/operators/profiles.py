"""Profiles of stored complaints: rates, cross-tabs, roll-ups and field quality.

All of these are one scan and one aggregation (plus, where noted, a window
over the already-aggregated groups). Conditional counts use ``count_if`` so
the whole pipeline stays inside whole-stage codegen; skewed keys such as a
company holding a tenth of the rows are absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions.dates import received_day

# White space in the Unicode sense (Java's UNICODE_CHARACTER_CLASS).
_WS = r"(?U)\s"


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def monthly_company_counts(df: DataFrame) -> DataFrame:
    """Rows per (received month, company) and the company's share of that month.

    The month totals come from a window over the aggregated (month, company)
    groups, so the raw rows are scanned and shuffled once.
    """
    month = F.trunc(received_day("date_received"), "month")
    counted = df.select(month.alias("month"), "company").where(F.col("month").isNotNull()).groupBy("month", "company").count()
    total = F.sum("count").over(Window.partitionBy("month"))
    return counted.select("month", "company", "count", (F.col("count") / total).alias("share"))


def company_timely_rate(df: DataFrame) -> DataFrame:
    """Timely, untimely and unrecorded responses per company, with the timely rate."""
    t = F.col("timely")
    yes, no = F.count_if(t == "Yes"), F.count_if(t == "No")
    return (
        df.groupBy("company")
        .agg(F.count(F.lit(1)).alias("complaints"), yes.alias("timely_yes"), no.alias("timely_no"))
        .select(
            "company",
            "complaints",
            "timely_yes",
            "timely_no",
            (F.col("complaints") - F.col("timely_yes") - F.col("timely_no")).alias("timely_other"),
            _rate(F.col("timely_yes"), F.col("timely_yes") + F.col("timely_no")).alias("timely_rate"),
        )
    )


def dispute_rate_by_channel(df: DataFrame) -> DataFrame:
    """Disputed and undisputed complaints per (channel, company response)."""
    d = F.col("consumer_disputed")
    return (
        df.groupBy("submitted_via", "company_response")
        .agg(F.count(F.lit(1)).alias("complaints"), F.count_if(d == "Yes").alias("disputed"), F.count_if(d == "No").alias("not_disputed"))
        .withColumn("dispute_rate", _rate(F.col("disputed"), F.col("disputed") + F.col("not_disputed")))
    )


def top_per_group(df: DataFrame, group: str, key: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent ``key`` values within each ``group`` value.

    Ranks by count descending, ties by key ascending with NULL first. The
    window runs over aggregated (group, key) pairs, never over raw rows.
    """
    counted = df.groupBy(group, key).count()
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col(key).asc_nulls_first())
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(group, F.col("rank").cast("int"), key, "count")


def issue_rollup(df: DataFrame) -> DataFrame:
    """Counts per (issue, sub-issue), subtotals per issue and a grand total.

    ``level`` is the number of rolled-up columns, so subtotal rows are told
    apart from NULL values.
    """
    return df.rollup("issue", "sub_issue").agg(
        (F.grouping("issue") + F.grouping("sub_issue")).cast("int").alias("level"), F.count(F.lit(1)).alias("count")
    )


def state_product_cube(df: DataFrame) -> DataFrame:
    """Counts for every (state, product) with totals by state, by product and overall.

    ``grouping`` is 2 when state is totalled away plus 1 when product is.
    """
    return df.cube("state", "product").agg(F.grouping_id("state", "product").cast("int").alias("grouping"), F.count(F.lit(1)).alias("count"))


# Company responses that get a column of their own in the channel cross-tab.
RESPONSE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("explanation", "Closed with explanation"),
    ("non_monetary", "Closed with non-monetary relief"),
    ("monetary", "Closed with monetary relief"),
    ("in_progress", "In progress"),
    ("untimely", "Untimely response"),
    ("closed", "Closed"),
)


def channel_response_pivot(df: DataFrame, columns: tuple[tuple[str, str], ...] = RESPONSE_COLUMNS) -> DataFrame:
    """Cross-tab: one row per channel, one count column per company response.

    The pivot values are fixed, so this is a single aggregation of
    conditional counts with no pass to discover the values.
    """
    r = F.col("company_response")
    known = [v for _, v in columns]
    aggs = [F.count_if(r == v).alias(name) for name, v in columns]
    aggs.append(F.count_if(r.isNull() | ~r.isin(known)).alias("other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return df.groupBy("submitted_via").agg(*aggs)


def fill_days(daily: DataFrame) -> DataFrame:
    """Daily counts (day, n) with a row of 0 for every day between two given ones.

    Each day brings the days up to the next one, so the counts are read once.
    """
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day")
    days = daily.withColumn("until", until).select(F.col("day").alias("counted"), "n", F.explode(F.sequence("day", "until")).alias("day"))
    return days.select("day", F.when(F.col("day") == F.col("counted"), F.col("n")).otherwise(0).cast("long").alias("n"))


def daily_calendar_stats(df: DataFrame) -> DataFrame:
    """Daily counts on a gap-free calendar with change, running total and 7-day mean.

    Rows are first reduced to one per day. The windows then run over one row
    per calendar day, which is bounded by the span of the data in days, not by
    its volume.
    """
    day = received_day("date_received")
    daily = df.select(day.alias("day")).where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    filled = fill_days(daily).withColumnRenamed("n", "count")
    w = Window.orderBy("day")
    return filled.select(
        "day",
        "count",
        (F.col("count") - F.lag("count").over(w)).alias("change"),
        F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running"),
        (F.sum("count").over(w.rowsBetween(-6, 0)) / F.lit(7.0)).alias("avg7"),
    )


def response_lag_days(df: DataFrame) -> DataFrame:
    """Rows per whole-day lag from receipt to sending (NULL when either day is unreadable)."""
    lag = F.datediff(received_day("date_sent_to_company"), received_day("date_received")).cast("int")
    return df.groupBy(lag.alias("lag_days")).count()


def tag_counts(df: DataFrame) -> DataFrame:
    """Rows carrying each comma-separated consumer tag (a tag repeated in a row counts once)."""
    parts = F.transform(F.split(F.col("tags"), ","), lambda p: F.trim(p))
    tags = F.array_distinct(F.filter(parts, lambda p: p != ""))
    return df.select(F.explode(tags).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("complaints"))


# ZIP code shapes, tested in this order on the exact value.
ZIP_KINDS: tuple[tuple[str, str], ...] = (
    ("five_digit", r"^[0-9]{5}\z"),
    ("masked", r"^[0-9]{3}XX\z"),
    ("fully_masked", r"^XXXXX\z"),
    ("zip_plus_four", r"^[0-9]{5}-[0-9]{4}\z"),
    ("short", r"^[0-9]{1,4}\z"),
)


def zip_kind(c: Column) -> Column:
    expr = F.when(c.isNull(), F.lit("missing"))
    for kind, pattern in ZIP_KINDS:
        expr = expr.when(c.rlike(pattern), F.lit(kind))
    return expr.otherwise(F.lit("other"))


def zip_quality(df: DataFrame) -> DataFrame:
    """Rows per ZIP code shape: missing, five_digit, masked, fully_masked, zip_plus_four, short, other."""
    return df.groupBy(zip_kind(F.col("zip_code")).alias("kind")).count()


def state_code(c: Column) -> Column:
    """Two-letter code of a state value after trimming and upper-casing, else NULL."""
    code = F.upper(F.trim(c))
    return F.when(code.rlike(r"^[A-Z]{2}\z"), code)


def state_codes(df: DataFrame) -> DataFrame:
    """Rows per normalised state code, with the raw values mapped to each code.

    Raw values are reduced to distinct (code, value) pairs before they are
    collected, so each list holds distinct spellings, not rows.
    """
    pairs = df.groupBy(state_code(F.col("state")).alias("code"), F.col("state")).count()
    return pairs.groupBy("code").agg(
        F.sum("count").cast("long").alias("count"),
        F.sort_array(F.collect_list("state")).alias("raw_values"),
    )


def normalise_name(c: Column) -> Column:
    """Lower-cased name with outer white space removed and inner runs made one space."""
    inner = F.regexp_replace(F.regexp_replace(c, rf"{_WS}+", " "), r"^ | $", "")
    return F.lower(inner)


def company_name_variants(df: DataFrame) -> DataFrame:
    """Company names that differ only in case or spacing, grouped by their normal form."""
    pairs = df.where(F.col("company").isNotNull()).groupBy(normalise_name(F.col("company")).alias("norm"), "company").count()
    return (
        pairs.groupBy("norm")
        .agg(
            F.sort_array(F.collect_list("company")).alias("variants"),
            F.sum("count").cast("long").alias("rows"),
            F.min_by("company", F.struct((-F.col("count")).alias("c"), F.col("company").alias("n"))).alias("top_variant"),
        )
        .where(F.size("variants") >= 2)
        .select("norm", "variants", "rows", "top_variant")
    )


def narrative_length_stats(df: DataFrame) -> DataFrame:
    """Narrative presence and length in characters and words per issue."""
    from complaintlens.operators.reports import text_has_content

    text = F.col("complaint_what_happened")
    has = text_has_content(text)
    chars = F.when(has, F.length(text))
    words = F.when(has, F.regexp_count(text, F.lit(r"(?U)\S+")))
    return df.groupBy("issue").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has).alias("with_text"),
        F.avg(chars).alias("mean_chars"),
        F.max(chars).cast("long").alias("max_chars"),
        F.avg(words).alias("mean_words"),
        F.max(words).cast("long").alias("max_words"),
    )


def redaction_counts(df: DataFrame) -> DataFrame:
    """Masked runs (``XXXX``) and masked amounts (``{$25.00}``) in narratives per company."""
    text = F.col("complaint_what_happened")
    masks = F.regexp_count(text, F.lit("XXXX"))
    amounts = F.regexp_count(text, F.lit(r"\{\$[0-9]+\.[0-9]{2}\}"))
    return (
        df.where(text.isNotNull() & (text != ""))
        .select("company", masks.alias("m"), amounts.alias("a"))
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("narratives"),
            F.sum("m").cast("long").alias("masks"),
            F.sum("a").cast("long").alias("amounts"),
            F.count_if(F.col("m") > 0).alias("masked_narratives"),
        )
    )
