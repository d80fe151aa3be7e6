"""Typical courses of complaints: sequences of company responses that many of them pass through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.operators.changes import change_order, parse_changes
from complaintlens.session import checkpointed


def response_courses(messages: DataFrame) -> DataFrame:
    """complaint_id and course, the company's responses in the order of the complaint's changes, equal neighbours as one.

    Only the response and its place travel, and each task first drops replays.
    """
    named = F.col("reason").isNull() & (F.col("op") != "d") & F.col("company_response").isNotNull()
    step = F.when(named, F.struct(change_order().alias("at"), F.col("company_response").alias("response")))
    steps = parse_changes(messages).groupBy(F.col("key").alias("complaint_id")).agg(F.sort_array(F.collect_set(step)).alias("steps"))
    responses = steps.select("complaint_id", F.col("steps.response").alias("r"))
    new = F.filter(F.zip_with("r", F.concat(F.array(F.lit(None).cast("string")), "r"), lambda now, before: F.when(~now.eqNullSafe(before), now)), lambda x: x.isNotNull())
    return responses.where(F.size("r") > 0).select("complaint_id", new.alias("course"))


def frequent_courses(courses: DataFrame, least_complaints: int = 5, least_share: float = 0.01) -> DataFrame:
    """Every sequence of responses that enough courses contain, with or without others between, by PrefixSpan."""
    courses = checkpointed(courses.select(F.transform("course", lambda r: F.array(r)).alias("sequence")))
    total, longest = courses.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    if not total:
        return courses.sparkSession.createDataFrame([], "responses array<string>, complaints long, share double")
    # A little below the limit, which is then applied exactly.
    support = max(least_complaints / total, least_share) * (1 - 1e-9)
    if support > 1:
        return courses.sparkSession.createDataFrame([], "responses array<string>, complaints long, share double")
    found = PrefixSpan(minSupport=support, maxPatternLength=longest).findFrequentSequentialPatterns(courses)
    enough = (F.col("freq") >= least_complaints) & (F.col("freq") >= F.lit(least_share) * total - 1e-9 * total)
    return found.where(enough).select(F.flatten("sequence").alias("responses"), F.col("freq").alias("complaints"), (F.col("freq") / total).alias("share"))
