"""Tables made from the raw store for analysts: cleaned complaints, dashboard facts, a repaired store and a column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.functions.dates import DEFAULT_END, DEFAULT_START, implied_batch_id, received_day
from complaintlens.operators.profiles import normalise_name, state_code
from complaintlens.operators.quality import latest_records, record_struct
from complaintlens.schema import STORED_COLUMNS

CURATED_COLUMNS = (
    "complaint_id", "company", "state", "zip5", "received_day", "sent_day", "company_public_response", "company_response",
    "complaint_what_happened", "consumer_consent_provided", "consumer_disputed", "has_narrative", "issue", "product", "sub_issue",
    "sub_product", "submitted_via", "tags", "timely", "batch_id",
)

DASHBOARD_KEYS = ("month", "company", "state", "product", "issue", "submitted_via", "company_response")


def company_spellings(df: DataFrame) -> DataFrame:
    """The most used spelling of each company name, by its normal form ``norm``."""
    counted = df.where(F.col("company").isNotNull()).groupBy("company").count().withColumn("norm", normalise_name(F.col("company")))
    return counted.groupBy("norm").agg(F.min_by("company", F.struct(-F.col("count"), "company")).alias("spelling"))


def curated_complaints(df: DataFrame) -> DataFrame:
    """One current row per complaint with typed dates and normalised company, state and ZIP code.

    Ids that differ only in outer spaces are one complaint; rows without an id
    are left out. Values that are no state or ZIP code become NULL.
    """
    rows = df.withColumn("id", F.trim("complaint_id")).where(F.col("id") != "")
    best = rows.groupBy("id").agg(F.max(F.struct("batch_id", record_struct().alias("rec"))).alias("best"))
    current = best.select("id", "best.batch_id", "best.rec.*").withColumn("norm", normalise_name(F.col("company")))
    zip_code = F.col("zip_code")
    cleaned = {
        "complaint_id": F.col("id"),
        "company": F.col("spelling"),
        "state": state_code(F.col("state")),
        "zip5": F.when(zip_code.rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.substring(zip_code, 1, 5)),
        "received_day": received_day("date_received"),
        "sent_day": received_day("date_sent_to_company"),
    }
    return current.join(company_spellings(df), "norm", "left").select(*[cleaned.get(c, F.col(c)).alias(c) for c in CURATED_COLUMNS])


def dashboard_extract(df: DataFrame) -> DataFrame:
    """Additive monthly measures per company, state, product, issue, channel and outcome.

    Each complaint counts once, by its latest stored version.
    """
    received = received_day("date_received")
    lag = F.datediff(received_day("date_sent_to_company"), received)
    facts = latest_records(df).select(
        F.trunc(received, "month").alias("month"), *DASHBOARD_KEYS[1:], "timely", "consumer_disputed", "has_narrative", lag.alias("lag")
    )
    return facts.groupBy(*DASHBOARD_KEYS).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("timely") == "Yes").alias("timely_yes"),
        F.count_if(F.col("timely") == "No").alias("timely_no"),
        F.count_if(F.col("consumer_disputed") == "Yes").alias("disputed_yes"),
        F.count_if(F.col("consumer_disputed") == "No").alias("disputed_no"),
        F.count_if("has_narrative").alias("with_narrative"),
        F.count("lag").alias("lag_known"),
        F.coalesce(F.sum("lag"), F.lit(0)).cast("long").alias("lag_days"),
    )


def repaired_store(df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The stored rows under the batch that their received day implies, each distinct row once.

    Rows received outside the load range, or on no readable day, keep their batch.
    """
    day = received_day("date_received")
    batch = F.when(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")), implied_batch_id(day, start)).otherwise(F.col("batch_id"))
    return df.withColumn("batch_id", batch).select(*STORED_COLUMNS).distinct()


def column_profile(df: DataFrame) -> DataFrame:
    """Type, completeness, distinct values and most frequent value of every column.

    Rows are turned into (column, value) pairs and counted by pair first, so
    a value that most rows share costs one row per task in the shuffle.
    """
    spark = df.sparkSession
    columns = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]
    listed = spark.createDataFrame(columns, "position int, column string, type string")
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"`{name}`").cast("string").alias("value")) for i, name, _ in columns])
    counted = df.select(F.inline(pairs)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    top = F.min_by(F.struct("value", "n"), F.when(value.isNotNull(), F.struct(-n, value)))
    stats = counted.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(value.isNull(), n)).alias("nulls"),
        F.sum(F.when(~value.rlike(r"(?U)\S"), n)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        top.alias("top"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
    return listed.join(stats, "position", "left").select(
        "position", "column", "type", *counts, F.col("top.value").alias("top_value"), F.coalesce("top.n", F.lit(0)).cast("long").alias("top_count")
    )
