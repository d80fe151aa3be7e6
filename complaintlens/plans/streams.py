"""Streaming jobs: each runs the stream over the landed table to completion and returns its result.

The ``*_SQL`` constants state the final results in DuckDB SQL over views
named ``responses`` and ``complaint_changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.plans.changes import CHECKED_MESSAGES_SQL, KEYED_RECORD_SQL
from complaintlens.plans.ingest import CHECKED_RESPONSES_SQL, INGEST_ERRORS_SQL, INGESTED_RECORDS_SQL, strict_field_sql
from complaintlens.session import run_folder
from complaintlens.streaming import alerts, overdue, refetch, triage
from complaintlens.streaming import changes as change_stream
from complaintlens.streaming import ingest as response_stream
from complaintlens.sources.tables import complaints, spread
from complaintlens.streaming.runner import landed_table


def _changes(spark: SparkSession, data_dir: str, job: str, **options) -> change_stream.ChangeStreamTables:
    return change_stream.run_change_stream(spark, landed_table(data_dir, "complaint_changes"), run_folder(spark, job), **options)


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    root = response_stream.run_response_stream(spark, landed_table(data_dir, "responses"), run_folder(spark, "stream_ingest_responses"))
    return response_stream.records(spark, root)


def stream_ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed requests that the streaming ingest set aside."""
    root = response_stream.run_response_stream(spark, landed_table(data_dir, "responses"), run_folder(spark, "stream_ingest_errors"))
    return response_stream.errors(spark, root)


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = alerts.run_alert_stream(spark, landed_table(data_dir, "complaint_changes"), run_folder(spark, "stream_fraud_alerts"))
    return alerts.fraud_alerts(spark, root)


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints still in progress 15 days after their creation."""
    root = overdue.run_overdue_stream(spark, landed_table(data_dir, "complaint_changes"), run_folder(spark, "stream_overdue_alerts"))
    return overdue.overdue_alerts(spark, root)


def stream_change_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each created or updated version was first fetched from the search API."""
    sources = landed_table(data_dir, "complaint_changes"), landed_table(data_dir, "responses")
    return refetch.refetch_delays(spark, refetch.run_refetch_stream(spark, *sources, run_folder(spark, "stream_change_refetch")))


def stream_issue_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issue that each incoming narrative is about, predicted by a model trained on the store."""
    root = run_folder(spark, "stream_issue_triage")
    triage.train_triage_model(spread(complaints(spark, data_dir)), root)
    return triage.routed_complaints(spark, triage.run_triage_stream(spark, landed_table(data_dir, "complaint_changes"), root))


def change_feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current complaints, from the table that every micro-batch upserts."""
    return change_stream.current_view(spark, _changes(spark, data_dir, "change_feed_stream_upsert", keep=("current",)))


def _publish(df: DataFrame, path: str) -> DataFrame:
    """Write a view's rows as a table and read them back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change once, with its earliest copy and the number of copies, from the table that the stream keeps."""
    return change_stream.dedup_view(spark, _changes(spark, data_dir, "stream_change_dedup", keep=("changes",)))


def stream_late_changes(spark: SparkSession, data_dir: str, late_after_s: float = 3600.0) -> DataFrame:
    """Changes that reached the topic more than ``late_after_s`` seconds after they happened."""
    return change_stream.late_view(spark, _changes(spark, data_dir, "stream_late_changes", late_after_s=late_after_s))


def stream_daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, op) counts, rewritten after each run so late changes update their day's row."""
    tables = _changes(spark, data_dir, "stream_daily_change_counts")
    return _publish(change_stream.daily_change_counts(spark, tables), f"{tables.root}/daily_counts")


def stream_company_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_stream.company_sliding_counts(spark, _changes(spark, data_dir, "stream_company_sliding_counts"))


def stream_change_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_stream.change_sessions(spark, _changes(spark, data_dir, "stream_change_sessions"))


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series with alert flags; the alerting days are written to the alert sink."""
    tables = _changes(spark, data_dir, "stream_spike_alerts")
    series = _publish(change_stream.spike_alerts(spark, tables), f"{tables.root}/daily_arrivals")
    series.where("alert").write.mode("append").parquet(f"{tables.root}/alerts")
    return series


_AFTER = "(CASE WHEN op0 <> 'd' THEN json_extract(v, '$.after') END)"

CURRENT_FROM_FEED_SQL = (
    CHECKED_MESSAGES_SQL
    + f""",
w AS (SELECT key, arg_max(struct_pack(op := op0, ts := ts0, rec := {_AFTER}), (ts0, kafka_ts, kafka_partition, kafka_offset)) AS p
      FROM c WHERE valid GROUP BY key)
SELECT {KEYED_RECORD_SQL}, p.ts AS last_ts_ms
FROM w WHERE p.op <> 'd'
"""
)

DISTINCT_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM complaint_changes)
SELECT arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_offset,
       key, value, min(kafka_ts) AS kafka_ts, count(*) AS copies
FROM m GROUP BY key, value
"""

LATE_CHANGES_SQL = (
    CHECKED_MESSAGES_SQL
    + """
SELECT kafka_partition, kafka_offset, key, op0 AS op, make_timestamp(ts0 * 1000) AS event_time, kafka_ts,
       epoch_us(kafka_ts) / 1e6 - ts0 / 1e3 AS delay_seconds
FROM c WHERE valid AND epoch_us(kafka_ts) / 1e6 - ts0 / 1e3 > 3600
"""
)

DAILY_CHANGE_COUNTS_SQL = (
    CHECKED_MESSAGES_SQL
    + """,
d AS (SELECT DISTINCT key, value, op0, ts0 FROM c WHERE valid)
SELECT CAST(make_timestamp(ts0 * 1000) AS DATE) AS day, op0 AS op, count(*) AS changes, count(DISTINCT key) AS complaints
FROM d GROUP BY 1, 2
"""
)

SLIDING_COMPANY_COUNTS_SQL = (
    CHECKED_MESSAGES_SQL
    + """,
v AS (SELECT key, make_timestamp(ts0 * 1000) AS t,
             CASE WHEN json_type(v, '$.after.company') = 'VARCHAR' THEN json_extract_string(v, '$.after.company') END AS company
      FROM c WHERE valid AND op0 IN ('c', 'u')),
x AS (SELECT key, company, date_trunc('day', t) - to_days(unnest(range(0, 7))) AS window_start FROM v)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, company, count(DISTINCT key) AS complaints
FROM x GROUP BY window_start, company
"""
)

SESSIONS_SQL = (
    CHECKED_MESSAGES_SQL
    + """,
d AS (SELECT DISTINCT key, value, op0, ts0 FROM c WHERE valid),
g AS (SELECT *, CASE WHEN ts0 - lag(ts0) OVER (PARTITION BY key ORDER BY ts0) < 86400000 THEN 0 ELSE 1 END AS starts FROM d),
s AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY ts0 ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, make_timestamp(min(ts0) * 1000) AS session_start, make_timestamp((max(ts0) + 86400000) * 1000) AS session_end,
       count(*) AS changes, list_sort(list(DISTINCT op0)) AS ops
FROM s GROUP BY key, sid
"""
)

SPIKE_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM complaint_changes),
ch AS (SELECT CAST(min(kafka_ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM m GROUP BY key, value),
daily AS (SELECT day, count(*) AS n FROM ch GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
f AS (SELECT cal.day, coalesce(n, 0) AS changes FROM cal LEFT JOIN daily USING (day)),
b AS (SELECT day, changes,
             coalesce(sum(changes) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 7.0 AS baseline,
             row_number() OVER (ORDER BY day) AS pos
      FROM f)
SELECT day, changes, baseline, pos > 7 AND changes > 2 * baseline AS alert FROM b
"""

# Streaming ingest ends with the same records as the batch ingest.
STREAMED_RECORDS_SQL = INGESTED_RECORDS_SQL
STREAMED_ERRORS_SQL = INGEST_ERRORS_SQL

FRAUD_ALERTS_SQL = (
    CHECKED_MESSAGES_SQL
    + """,
a AS (SELECT *, CASE WHEN json_type(v, '$.after.complaint_what_happened') = 'VARCHAR' THEN lower(json_extract_string(v, '$.after.complaint_what_happened')) END AS text,
             CASE WHEN json_type(v, '$.after.company') = 'VARCHAR' THEN json_extract_string(v, '$.after.company') END AS company,
             CASE WHEN json_type(v, '$.after.issue') = 'VARCHAR' THEN json_extract_string(v, '$.after.issue') END AS issue
      FROM c WHERE valid AND op0 <> 'd')
SELECT DISTINCT ON (key) key AS complaint_id, kafka_ts AS alerted_at, ts0 AS ts_ms, company, issue
FROM a WHERE text LIKE '%fraud%' OR text LIKE '%unauthorized%' ORDER BY key, kafka_ts, kafka_partition, kafka_offset
"""
)

OVERDUE_SQL = (
    CHECKED_MESSAGES_SQL
    + """,
d AS (SELECT key, min(ts0) AS created, min(ts0) + 15 * 86400000 AS due FROM c WHERE valid AND op0 = 'c' GROUP BY key),
s AS (SELECT key, created, due, arg_max(struct_pack(op := op0, rec := json_extract(v, '$.after')), (ts0, kafka_ts, kafka_partition, kafka_offset)) AS p
      FROM c JOIN d USING (key) WHERE valid AND ts0 <= due GROUP BY key, created, due)
SELECT key AS complaint_id, created AS created_ms, due AS due_ms,
       CASE WHEN json_type(p.rec, '$.company') = 'VARCHAR' THEN json_extract_string(p.rec, '$.company') END AS company
FROM s WHERE due <= (SELECT max(ts0) FROM c WHERE valid) AND p.op <> 'd'
         AND json_type(p.rec, '$.company_response') = 'VARCHAR' AND json_extract_string(p.rec, '$.company_response') = 'In progress'
"""
)

FIRST_FETCHES_SQL = (
    CHECKED_MESSAGES_SQL
    + ","
    + CHECKED_RESPONSES_SQL.strip().removeprefix("WITH")
    + """,
e AS (SELECT epoch_us(requested_at) AS us, json_extract(unnest(hits), '$._source.complaint_id') AS id FROM p WHERE ok AND len(hits) > 0),
f AS (SELECT DISTINCT us, json_extract_string(id, '$') AS complaint_id FROM e WHERE json_type(id) = 'VARCHAR')
SELECT key AS complaint_id, ts0 AS ts_ms, make_timestamptz(min(us)) AS fetched_at, (min(us) - ts0 * 1000) / 1e6 AS delay_seconds
FROM c LEFT JOIN f ON key = complaint_id AND us BETWEEN ts0 * 1000 AND (ts0 + 2592000000) * 1000
WHERE valid AND op0 <> 'd' GROUP BY key, ts0
"""
)

# The complaints that get a prediction; the prediction itself depends on the model.
TRIAGED_SQL = (
    CHECKED_MESSAGES_SQL
    + f""",
l AS (SELECT DISTINCT ON (key, ts0) key, ts0, op0, json_extract(v, '$.after') AS src FROM c WHERE valid
      ORDER BY key, ts0, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC),
n AS (SELECT key, ts0, {strict_field_sql("issue")}, {strict_field_sql("complaint_what_happened")} FROM l WHERE op0 <> 'd')
SELECT key AS complaint_id, ts0 AS ts_ms, issue FROM n WHERE trim(complaint_what_happened) <> ''
"""
)
