"""Turn landed API responses into complaint records, errors and load status.

A response row succeeds when its status is 2xx and its body is one JSON
document whose ``hits.hits`` is an array of elements that each hold an
object ``_source`` (an empty array succeeds). A response is all or
nothing: one bad element rejects the whole page.

Bodies are parsed once per row on the executors; records are produced by
``posexplode`` over the hits array, so no record passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.functions.json_records import get, is_array, is_object, json_type_name, parse_document, record_columns

# Prefixes of the failure messages a load reports.
NETWORK_PREFIX = "Network request failed: "
API_PREFIX = "API request failed: "
PARSE_PREFIX = "Failed to parse JSON: "
WINDOW_FAILURE = "Error fetching data for 30-day period starting {start}: {error}"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``hits`` (array of hit VARIANTs), ``ok``, ``error_kind`` and ``message``.

    ``hits`` is NULL unless the body parsed and ``hits.hits`` is an array.
    The body is parsed into its own column first; because later columns
    refer to it several times, the optimizer keeps it as one evaluation per
    row instead of inlining the JSON parse into each use.
    """
    status = F.col("status")
    parsed = responses.withColumn("_doc", parse_document(F.col("body")))
    located = parsed.withColumn("_hv", get(F.col("_doc"), "$.hits.hits")).withColumn("_parsed", F.col("_doc").isNotNull())
    with_hits = located.withColumn("hits", F.when(is_array(F.col("_hv")), F.try_variant_get("_hv", "$", "array<variant>"))).drop(
        "_doc", "_hv"
    )
    all_sources = F.forall("hits", lambda h: is_object(get(h, "$._source")))
    http_ok = status.between(200, 299)
    ok = F.coalesce(http_ok & F.col("hits").isNotNull() & all_sources, F.lit(False))
    kind = F.when(ok, F.lit(None)).when(status.isNull(), "network").when(~http_ok, "api").otherwise("parse")
    parse_reason = (
        F.when(~F.col("_parsed"), "body is not one JSON document")
        .when(F.col("hits").isNull(), "hits.hits is not an array")
        .otherwise("a hit has no object _source")
    )
    message = (
        F.when(kind == "network", F.concat(F.lit(NETWORK_PREFIX), F.coalesce("network_error", F.lit(""))))
        .when(kind == "api", F.concat(F.lit(API_PREFIX), F.coalesce("body", F.lit(""))))
        .when(kind == "parse", F.concat(F.lit(PARSE_PREFIX), parse_reason))
    )
    return with_hits.withColumn("ok", ok).withColumn("error_kind", kind).withColumn("message", message).drop("_parsed")


def only_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, selected without a Filter operator.

    A Filter on parsed columns would be pushed below the parse (and below a
    repartition that spreads it over the cores) and repeat the parse inside
    the predicate; an explode of a conditional one-element array keeps the
    parse where it is and evaluates it once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in columns]))))).select(*columns)


def explode_records(rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per element of ``hits`` with the 19 strictly typed fields, ``pos`` and ``keep`` columns."""
    # The outer form with a later NULL test stops the optimizer from inferring
    # a size(hits) > 0 filter and pushing it (and the parse) below a repartition.
    exploded = rows.select(*keep, F.posexplode_outer("hits").alias("pos", "hit")).where(F.col("pos").isNotNull())
    source = get(F.col("hit"), "$._source")
    return exploded.select(*record_columns(source), *keep, F.col("pos").cast("int").alias("pos"))


def ingest_records(responses: DataFrame) -> DataFrame:
    """Records of every successful response row, with request_id, batch_id, frm and pos."""
    parsed = parse_responses(responses).withColumn("hits", F.when(F.col("ok"), F.col("hits")))
    return explode_records(parsed, ("request_id", "batch_id", "frm"))


def ingest_errors(responses: DataFrame) -> DataFrame:
    """Every failed response row, classified as network, api or parse, with its message."""
    columns = ["request_id", "batch_id", "window_start", "frm", "error_kind", "message"]
    return only_where(parse_responses(responses), ~F.col("ok"), columns)


def json_type_profile(responses: DataFrame) -> DataFrame:
    """Records per (top-level key, JSON type) over all fetched records.

    Records are the object ``_source`` elements of 2xx bodies whose
    ``hits.hits`` is an array; other elements are skipped. Each object is
    cast to ``map<string, variant>`` and exploded, keeping keys exactly.
    """
    parsed = parse_responses(responses)
    fetched = F.when(F.col("status").between(200, 299), F.col("hits"))
    hits = parsed.select(F.posexplode_outer(fetched).alias("pos", "hit")).where(F.col("pos").isNotNull())
    sources = hits.select(get(F.col("hit"), "$._source").alias("src")).where(is_object(F.col("src")))
    fields = sources.select(F.explode(F.try_variant_get("src", "$", "map<string,variant>")).alias("key", "value"))
    return fields.groupBy("key", json_type_name(F.col("value")).alias("json_type")).agg(F.count(F.lit(1)).alias("records"))


def page_status(parsed: DataFrame) -> DataFrame:
    """One row per page (batch_id, frm), without its hits.

    ``winner`` is the latest successful request, by (requested_at,
    request_id), with its number of records; ``successes`` counts them.
    ``first_error`` is the message of the page's earliest failed request.
    Pages hold a handful of retries at most, so the aggregation has no hot key.
    """
    order = F.struct("requested_at", "request_id")
    failed = F.when(~F.col("ok"), order)
    return parsed.groupBy("batch_id", "frm").agg(
        F.count_if("ok").alias("successes"),
        F.max_by(F.struct("request_id", F.size("hits").alias("records")), F.when(F.col("ok"), order)).alias("winner"),
        F.min_by("message", failed).alias("first_error"),
        F.min(failed).alias("first_error_at"),
    )


def window_totals(pages: DataFrame) -> DataFrame:
    """Per batch_id: pages, those without a successful request, records, and the first error of such a page."""
    failed = F.col("successes") == 0
    return pages.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(failed).alias("failed_pages"),
        F.coalesce(F.sum("winner.records"), F.lit(0)).cast("long").alias("records"),
        F.min_by("first_error", F.when(failed, F.col("first_error_at"))).alias("error"),
    )


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Per batch: attempts, failures by kind, pages, pages with a success, retried pages and records.

    Rows are first folded per page, then per batch; both aggregations are
    keyed by batch_id, the second over one row per page.
    """
    parsed = parse_responses(responses)
    order = F.struct("requested_at", "request_id")
    kind = F.col("error_kind")
    pages = parsed.groupBy("batch_id", "frm").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("ok").alias("succeeded"),
        F.count_if(kind == "network").alias("network_errors"),
        F.count_if(kind == "api").alias("api_errors"),
        F.count_if(kind == "parse").alias("parse_errors"),
        F.max_by(F.size("hits"), F.when(F.col("ok"), order)).alias("records"),
    )
    return pages.groupBy("batch_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("requests", "succeeded", "network_errors", "api_errors", "parse_errors")],
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("succeeded") > 0).alias("pages_ok"),
        F.count_if(F.col("requests") > 1).alias("retried_pages"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
    )

