"""Resolve "not modified" revisits of a web crawl to the responses they stand for.

A crawler that sends a page's validators may get status 304 without a body.
Such a record means the latest earlier full response of the same canonical URL,
if the validators still agree; its body is taken over, and the headers that a
304 may change are taken from the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.work import stored

#: Header fields that a 304 response updates.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """``host/path?query`` with a lower-case host and sorted query fields, without scheme, default port and fragment."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_extract(rest, "^[^/?]*([^?]*)", 1)
    query = F.array_join(F.sort_array(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _field(headers: str, name: str) -> Column:
    """A header's value, whatever the case of its name; of repeated ones the first."""
    return F.get(F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name)), F.lit(0))


def latest_full(records: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``before``, the latest full response of the same URL captured earlier, or null.

    Needs key, at (a timestamp), full, and seen (what to carry over). Each
    URL's time is divided into buckets: every bucket gets the last response of
    the buckets before it as one extra row, so the rows of a URL that is
    fetched all the time are looked through in many tasks.
    """
    cut = records.withColumn("bucket", F.floor(F.unix_timestamp("at") / bucket_seconds))
    last = cut.groupBy("key", "bucket").agg(F.max(F.when(F.col("full"), F.struct("at", "seen"))).alias("last"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).where("carried IS NOT NULL")
    extra = carried.select("key", "bucket", F.col("carried.at").alias("at"), F.lit(True).alias("full"), F.col("carried.seen").alias("seen"), F.lit(True).alias("extra"))
    rows = cut.withColumn("extra", F.lit(False)).unionByName(extra, allowMissingColumns=True)
    # At equal times revisits come first: a response of the same moment is not earlier.
    inside = Window.partitionBy("key", "bucket").orderBy("at", "full", "seen").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("before", F.last(F.when(F.col("full"), F.col("seen")), ignorenulls=True).over(inside))
    return found.where("NOT extra").drop("extra", "bucket")


def resolve(records: DataFrame) -> DataFrame:
    """Every record of a crawl with its resolved headers and body.

    ``records`` has record_id, url, captured_at, status, headers (a map) and
    body; other columns are ignored. Returns record_id, url, captured_at,
    status, outcome, refers_to, headers and body. Outcomes: ``full`` (a 200
    response), ``resolved``, ``changed`` (the validators differ from the latest
    earlier response, or there are none to compare), ``missing`` (no earlier
    response) and ``other`` (any other status). Only resolved revisits take
    over a body. A record without URL or time has no earlier response, and a full
    response without an id can't be referred to, so it is none. Records
    with the same id are copies of one record if full; no row is dropped.
    """
    records = records.select("record_id", "url", "captured_at", "status", "headers", "body")
    full = F.coalesce(F.col("status") == 200, F.lit(False))
    validators = F.struct(
        "record_id",
        F.regexp_replace(_field("headers", "etag"), "^W/", "").alias("etag"),
        _field("headers", "last-modified").alias("modified"),
    )
    asked = F.coalesce(F.col("status") == 304, F.lit(False)) & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    narrow = records.where((full & F.col("record_id").isNotNull() | asked) & F.col("url").isNotNull() & F.col("captured_at").isNotNull())
    narrow = narrow.select(canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("at"), full.alias("full"), validators.alias("seen"))
    same = F.coalesce(F.col("seen.etag") == F.col("before.etag"), F.col("seen.modified") == F.col("before.modified"), F.lit(False))
    found = latest_full(narrow.distinct()).where("NOT full").select(
        F.col("seen.record_id").alias("id"),
        F.col("at"),
        F.col("key"),
        F.col("before.record_id").alias("refers_to"),
        F.when(F.col("before").isNull(), "missing").when(same, "resolved").otherwise("changed").alias("outcome"),
    )
    found = stored(found.dropDuplicates(["id", "at", "key"]), "revisits")
    revisits = records.where(asked).withColumn("key", canonical_url(F.col("url")))
    revisits = revisits.join(found, F.col("record_id").eqNullSafe(F.col("id")) & (F.col("captured_at") == F.col("at")) & (revisits["key"] == found["key"]))
    bodies = records.where(full).dropDuplicates(["record_id"]).select(F.col("record_id").alias("source"), F.col("headers").alias("old"), F.col("body").alias("source_body"))
    joined = revisits.join(bodies, (F.col("refers_to") == F.col("source")) & (F.col("outcome") == "resolved"), "left")
    allowed = F.map_filter("headers", lambda k, v: F.lower(k).isin(PERMITTED))
    changed = F.transform(F.map_keys(allowed), F.lower)
    merged = F.map_concat(F.map_filter("old", lambda k, v: ~F.array_contains(changed, F.lower(k))), allowed)
    head = ["record_id", "url", "captured_at", "status"]
    resolved = joined.select(
        *head, "outcome", "refers_to", F.when(F.col("source").isNotNull(), F.coalesce(merged, "headers")).otherwise(F.col("headers")).alias("headers"),
        F.when(F.col("source").isNotNull(), F.col("source_body")).otherwise(F.col("body")).alias("body"),
    )
    rest = records.where(~asked)
    kind = F.when(full, "full").when(F.coalesce(F.col("status") == 304, F.lit(False)), "missing").otherwise("other")
    return rest.select(*head, kind.alias("outcome"), F.lit(None).cast(records.schema["record_id"].dataType).alias("refers_to"), "headers", "body").unionByName(resolved)
