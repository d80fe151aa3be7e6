"""Ingest jobs over the landed ``responses`` table.

The ``*_SQL`` constants state the record and error results in DuckDB SQL
over a view named ``responses``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.functions.dates import DEFAULT_END, DEFAULT_START
from complaintlens.operators import ingest, load
from complaintlens.schema import RECORD_FIELDS
from complaintlens.session import run_folder
from complaintlens.sources.tables import complaints, spread
from complaintlens.sources.tables import responses as _responses


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses, spread over the cores: each body is parsed as JSON."""
    return spread(_responses(spark, data_dir))


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_records(responses(spark, data_dir))


def ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_errors(responses(spark, data_dir))


def json_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.json_type_profile(responses(spark, data_dir))


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.response_status_summary(responses(spark, data_dir))


def bulk_load(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, store: str | None = None, raise_on_failure: bool = True
) -> DataFrame:
    """Load a received-date range from the landed pages into a store, a fresh one by default, and return its records with ids.

    A failed window ends the load with an error once the windows before it are
    stored; with ``raise_on_failure=False`` it is logged and they are returned.
    """
    folder = run_folder(spark, "bulk_load")
    return load.bulk_load(
        spark,
        responses(spark, data_dir),
        store or f"{folder}/complaints",
        start,
        end,
        errors_path=f"{folder}/ingest_errors",
        raise_on_failure=raise_on_failure,
    )


def reload_diff(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Which complaints a reload of the range would add, remove or change in the store."""
    return load.reload_diff(spark, complaints(spark, data_dir), responses(spark, data_dir), start, end)


def load_window_status(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per window of the range: pages, failed pages, records, status and first error."""
    return load.window_status(spark, responses(spark, data_dir), start, end)


# Strict 2xx bodies: one JSON document whose hits.hits is an array of hits with object _source.
CHECKED_RESPONSES_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '[}\]]\s*$') THEN CAST(body AS JSON) END AS doc
  FROM responses),
h AS (
  SELECT *, CASE WHEN json_type(doc, '$.hits.hits') = 'ARRAY' THEN CAST(json_extract(doc, '$.hits.hits') AS JSON[]) END AS hits
  FROM r),
p AS (
  SELECT *, coalesce(status BETWEEN 200 AND 299 AND hits IS NOT NULL
                     AND coalesce(list_bool_and(list_transform(hits, lambda x: coalesce(json_type(x, '$._source') = 'OBJECT', false))), true),
                     false) AS ok
  FROM h)
"""

RECORD_FIELD_NAMES = list(RECORD_FIELDS)


def strict_field_sql(name: str, src: str = "src") -> str:
    """A record field of the JSON object ``src`` in DuckDB, only when it has the field's JSON type."""
    if name == "has_narrative":
        return f"CASE WHEN json_type({src}, '$.{name}') = 'BOOLEAN' THEN CAST(json_extract({src}, '$.{name}') AS BOOLEAN) END AS {name}"
    return f"CASE WHEN json_type({src}, '$.{name}') = 'VARCHAR' THEN json_extract_string({src}, '$.{name}') END AS {name}"


STRICT_RECORD_SQL = ",\n       ".join(strict_field_sql(n) for n in RECORD_FIELD_NAMES)

INGESTED_RECORDS_SQL = (
    CHECKED_RESPONSES_SQL
    + f""",
e AS (SELECT request_id, batch_id, frm, unnest(hits) AS hit, unnest(range(len(hits))) AS pos FROM p WHERE ok AND len(hits) > 0)
SELECT {STRICT_RECORD_SQL.replace("src", "json_extract(hit, '$._source')")}, request_id, batch_id, frm, CAST(pos AS INTEGER) AS pos
FROM e
"""
)

INGEST_ERRORS_SQL = (
    CHECKED_RESPONSES_SQL
    + """
SELECT request_id, batch_id, window_start, frm,
       CASE WHEN status IS NULL THEN 'network' WHEN status NOT BETWEEN 200 AND 299 THEN 'api' ELSE 'parse' END AS error_kind,
       CASE WHEN status IS NULL THEN 'Network request failed: ' || coalesce(network_error, '')
            WHEN status NOT BETWEEN 200 AND 299 THEN 'API request failed: ' || coalesce(body, '')
            WHEN doc IS NULL THEN 'Failed to parse JSON: body is not one JSON document'
            WHEN hits IS NULL THEN 'Failed to parse JSON: hits.hits is not an array'
            ELSE 'Failed to parse JSON: a hit has no object _source' END AS message
FROM p WHERE NOT ok
"""
)

JSON_TYPES_SQL = (
    CHECKED_RESPONSES_SQL
    + """,
s AS (SELECT json_extract(unnest(hits), '$._source') AS src FROM p WHERE status BETWEEN 200 AND 299 AND len(hits) > 0),
k AS (SELECT unnest(json_keys(src)) AS key, src FROM s WHERE json_type(src) = 'OBJECT')
SELECT key,
       CASE json_type(json_extract(src, '$."' || replace(key, '"', '\\"') || '"'))
            WHEN 'VARCHAR' THEN 'String' WHEN 'BIGINT' THEN 'Number' WHEN 'UBIGINT' THEN 'Number' WHEN 'DOUBLE' THEN 'Number'
            WHEN 'BOOLEAN' THEN 'Boolean' WHEN 'ARRAY' THEN 'Array' WHEN 'OBJECT' THEN 'Object' WHEN 'NULL' THEN 'Null'
            ELSE 'Unknown' END AS json_type,
       count(*) AS records
FROM k GROUP BY ALL
"""
)

STATUS_SUMMARY_SQL = (
    CHECKED_RESPONSES_SQL
    + """,
pg AS (
  SELECT batch_id, frm, count(*) AS requests, count(*) FILTER (WHERE ok) AS succeeded,
         count(*) FILTER (WHERE status IS NULL) AS network_errors,
         count(*) FILTER (WHERE NOT ok AND status IS NOT NULL AND status NOT BETWEEN 200 AND 299) AS api_errors,
         count(*) FILTER (WHERE NOT ok AND status BETWEEN 200 AND 299) AS parse_errors,
         arg_max(len(hits), (requested_at, request_id)) FILTER (WHERE ok) AS records
  FROM p GROUP BY batch_id, frm)
SELECT batch_id, sum(requests)::BIGINT AS requests, sum(succeeded)::BIGINT AS succeeded,
       sum(network_errors)::BIGINT AS network_errors, sum(api_errors)::BIGINT AS api_errors,
       sum(parse_errors)::BIGINT AS parse_errors, count(*) AS pages,
       count(*) FILTER (WHERE succeeded > 0) AS pages_ok, count(*) FILTER (WHERE requests > 1) AS retried_pages,
       coalesce(sum(records), 0)::BIGINT AS records
FROM pg GROUP BY batch_id
"""
)

# Records of the default range: each page takes its latest successful request, up to the first failed window.
LOADED_RECORDS_SQL = (
    CHECKED_RESPONSES_SQL
    + f""",
w AS (SELECT CAST(CAST(s AS DATE) - DATE '1970-01-01' AS INTEGER) AS batch_id
      FROM (SELECT unnest(generate_series(DATE '2022-09-01', DATE '2024-03-01', INTERVAL 30 DAY)) AS s)),
pg AS (SELECT batch_id, frm, bool_or(ok) AS has_ok, arg_max(hits, (requested_at, request_id)) FILTER (WHERE ok) AS hits
       FROM p WHERE batch_id IN (SELECT batch_id FROM w) GROUP BY batch_id, frm),
bad AS (SELECT min(batch_id) AS b FROM pg WHERE NOT has_ok),
e AS (SELECT batch_id, unnest(hits) AS hit FROM pg
      WHERE has_ok AND len(hits) > 0 AND batch_id < coalesce((SELECT b FROM bad), 2147483647)),
rec AS (SELECT {STRICT_RECORD_SQL.replace("src", "json_extract(hit, '$._source')")}, batch_id FROM e)
"""
)

BULK_LOAD_SQL = LOADED_RECORDS_SQL + "SELECT * FROM rec WHERE complaint_id IS NOT NULL"

_RECORD = ", ".join(RECORD_FIELDS)

RELOAD_DIFF_SQL = (
    LOADED_RECORDS_SQL
    + f""",
a AS (SELECT batch_id, complaint_id, ({_RECORD}) AS r, 1 AS stored, 0 AS landed FROM complaints
      WHERE batch_id IN (SELECT batch_id FROM w) AND batch_id < coalesce((SELECT b FROM bad), 2147483647)
      UNION ALL SELECT batch_id, complaint_id, ({_RECORD}), 0, 1 FROM rec),
g AS (SELECT batch_id, complaint_id, r, sum(stored) AS s, sum(landed) AS l FROM a GROUP BY ALL)
SELECT batch_id, complaint_id, sum(s)::BIGINT AS stored_rows, sum(l)::BIGINT AS landed_rows,
       CASE WHEN sum(s) = 0 THEN 'added' WHEN sum(l) = 0 THEN 'removed' WHEN bool_and(s > 0 AND l > 0) THEN 'same' ELSE 'changed' END AS change
FROM g GROUP BY batch_id, complaint_id
"""
)

WINDOW_STATUS_SQL = (
    CHECKED_RESPONSES_SQL
    + """,
w AS (SELECT CAST(s - DATE '1970-01-01' AS INTEGER) AS batch_id, s AS window_start, least(s + 29, DATE '2024-03-01') AS window_end
      FROM (SELECT CAST(unnest(generate_series(DATE '2022-09-01', DATE '2024-03-01', INTERVAL 30 DAY)) AS DATE) AS s)),
e AS (SELECT *, CASE WHEN status IS NULL THEN 'Network request failed: ' || coalesce(network_error, '')
                     WHEN status NOT BETWEEN 200 AND 299 THEN 'API request failed: ' || coalesce(body, '')
                     WHEN doc IS NULL THEN 'Failed to parse JSON: body is not one JSON document'
                     WHEN hits IS NULL THEN 'Failed to parse JSON: hits.hits is not an array'
                     ELSE 'Failed to parse JSON: a hit has no object _source' END AS message FROM p),
pg AS (SELECT batch_id, frm, bool_or(ok) AS has_ok, arg_max(len(hits), (requested_at, request_id)) FILTER (WHERE ok) AS n,
              arg_min(message, (requested_at, request_id)) FILTER (WHERE NOT ok) AS first_error,
              min((requested_at, request_id)) FILTER (WHERE NOT ok) AS first_at
       FROM e WHERE batch_id IN (SELECT batch_id FROM w) GROUP BY batch_id, frm),
pw AS (SELECT batch_id, count(*) AS pages, count(*) FILTER (WHERE NOT has_ok) AS failed_pages,
              coalesce(sum(n) FILTER (WHERE has_ok), 0) AS records,
              arg_min(first_error, first_at) FILTER (WHERE NOT has_ok) AS error
       FROM pg GROUP BY batch_id),
j AS (SELECT w.*, coalesce(pages, 0) AS pages, coalesce(failed_pages, 0) AS failed_pages,
             coalesce(records, 0)::BIGINT AS records, error FROM w LEFT JOIN pw USING (batch_id)),
f AS (SELECT *, min(CASE WHEN failed_pages > 0 THEN batch_id END) OVER (ORDER BY batch_id) AS first_failed FROM j)
SELECT batch_id, window_start, window_end, pages, failed_pages, records,
       CASE WHEN failed_pages > 0 AND batch_id = first_failed THEN 'failed'
            WHEN first_failed IS NOT NULL THEN 'not_reached' ELSE 'stored' END AS status,
       CASE WHEN failed_pages > 0 THEN error END AS error
FROM f
"""
)
