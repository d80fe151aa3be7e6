"""Change-feed jobs in batch: typed changes with quarantine, and the merge into the store.

The ``*_SQL`` constants state the results in DuckDB SQL over views named
``complaints`` and ``complaint_changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import audit, changes, courses
from complaintlens.plans.ingest import CHECKED_RESPONSES_SQL, STRICT_RECORD_SQL, responses, strict_field_sql
from complaintlens.plans.reports import RECORD_COLUMNS_SQL, LATEST_VERSION_SQL
from complaintlens.schema import RECORD_FIELDS, STORED_COLUMNS
from complaintlens.session import run_folder
from complaintlens.sources.tables import complaint_changes, complaints, spread

TYPED_COLUMNS = ("kafka_partition", "kafka_offset", "key", "kafka_ts", "reason", "op", "event_time", *RECORD_FIELDS)


def write_typed_changes(typed: DataFrame, path: str) -> None:
    """Write typed changes once, split into ``quarantined=false`` (valid) and ``quarantined=true`` parts."""
    typed.withColumn("quarantined", F.col("reason").isNotNull()).write.partitionBy("quarantined").parquet(path)


def change_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed changes, one per distinct message; valid and quarantined parts written side by side."""
    path = f"{run_folder(spark, 'change_feed_parse')}/changes"
    typed = changes.typed_changes(spread(complaint_changes(spark, data_dir)))
    write_typed_changes(typed, path)
    return spark.read.schema(typed.schema).parquet(path).select(*TYPED_COLUMNS)


def change_feed_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current complaints after applying the change feed to the stored batches, written as a table."""
    target = target or f"{run_folder(spark, 'change_feed_merge')}/current"
    merged = changes.merge_changes(complaints(spark, data_dir), spread(complaint_changes(spark, data_dir)))
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _published(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a new table of this run and read back."""
    path = f"{run_folder(df.sparkSession, job)}/{job}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def change_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's unusable messages with their reasons, written to the quarantine table."""
    return _published(changes.quarantined(spread(complaint_changes(spark, data_dir))), "change_feed_quarantine")


def feed_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.offset_audit(complaint_changes(spark, data_dir))


def complaint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complaint's versions with their validity, written as the history table."""
    return _published(changes.complaint_history(spread(complaint_changes(spark, data_dir))), "complaint_history")


def open_complaints_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.open_complaints_daily(spread(complaint_changes(spark, data_dir)))


def fetched_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that the search API served, compared with the version that the feed says was valid then."""
    return audit.fetched_record_audit(responses(spark, data_dir), spread(complaint_changes(spark, data_dir)))


def response_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences of company responses that many complaints pass through."""
    return courses.frequent_courses(courses.response_courses(spread(complaint_changes(spark, data_dir))))


# Distinct messages with their JSON checked: v is the parsed value, valid the shape test.
CHECKED_MESSAGES_SQL = r"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM complaint_changes),
j AS (SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '[}\]]\s*$') THEN CAST(value AS JSON) END AS v FROM m),
t AS (SELECT *,
             CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op') END AS op0,
             CASE WHEN json_type(v, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.ts_ms') AS BIGINT) END AS ts0
      FROM j),
c AS (SELECT *, coalesce(json_type(v) = 'OBJECT' AND op0 IN ('c', 'u', 'd') AND ts0 IS NOT NULL
                         AND (op0 = 'd' OR json_type(v, '$.after') = 'OBJECT'), false) AS valid,
             CASE WHEN value IS NULL THEN 'tombstone' WHEN v IS NULL THEN 'bad_json' END AS r0
      FROM t)
"""

TYPED_CHANGES_SQL = (
    CHECKED_MESSAGES_SQL
    + f"""
SELECT kafka_partition, kafka_offset, key, kafka_ts,
       CASE WHEN r0 IS NOT NULL THEN r0 WHEN NOT valid THEN 'bad_shape' END AS reason,
       CASE WHEN valid THEN op0 END AS op,
       CASE WHEN valid THEN make_timestamp(ts0 * 1000) END AS event_time,
       {STRICT_RECORD_SQL.replace("src", "(CASE WHEN valid AND op0 <> 'd' THEN json_extract(v, '$.after') END)")}
FROM c
"""
)

_BASE_COLUMNS = ", ".join(STORED_COLUMNS)

MERGED_CHANGES_SQL = (
    CHECKED_MESSAGES_SQL
    + f""",
w AS (SELECT key, arg_max(struct_pack(op := op0, ts := ts0, rec := (CASE WHEN op0 <> 'd' THEN json_extract(v, '$.after') END)),
                          (ts0, kafka_ts, kafka_partition, kafka_offset)) AS p
      FROM c WHERE valid GROUP BY key),
wf AS (SELECT key, p.op AS op, p.ts AS ts, {STRICT_RECORD_SQL.replace("src", "p.rec")} FROM w),
base AS (SELECT {_BASE_COLUMNS} FROM ({LATEST_VERSION_SQL}))
SELECT {", ".join(f"CASE WHEN wf.key IS NOT NULL THEN wf.{c} ELSE base.{c} END AS {c}" if c != "complaint_id" else "coalesce(wf.key, base.complaint_id) AS complaint_id" for c in RECORD_COLUMNS_SQL.split(", "))},
       base.batch_id AS batch_id,
       CASE WHEN wf.key IS NOT NULL THEN wf.ts END AS last_ts_ms
FROM base FULL JOIN wf ON base.complaint_id = wf.key
WHERE wf.key IS NULL OR wf.op <> 'd'
"""
)

QUARANTINE_SQL = (
    CHECKED_MESSAGES_SQL
    + "SELECT kafka_partition, kafka_offset, key, value, kafka_ts, coalesce(r0, 'bad_shape') AS reason FROM c WHERE NOT valid"
)

OFFSET_AUDIT_SQL = """
WITH o AS (SELECT kafka_partition, kafka_offset, count(*) AS n FROM complaint_changes GROUP BY ALL),
l AS (SELECT *, lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS before FROM o)
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, count(*) AS messages,
       (sum(n) - count(*))::BIGINT AS replayed_rows, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE kafka_offset > before + 1) AS gaps
FROM l GROUP BY kafka_partition
"""

# The record fields of the JSON object p.rec, with the message key as complaint_id.
KEYED_RECORD_SQL = ",\n       ".join("key AS complaint_id" if n == "complaint_id" else strict_field_sql(n, "p.rec") for n in RECORD_FIELDS)

HISTORY_SQL = (
    CHECKED_MESSAGES_SQL
    + f""",
k AS (SELECT key, ts0, arg_max(struct_pack(op := op0, rec := (CASE WHEN op0 <> 'd' THEN json_extract(v, '$.after') END)),
                               (kafka_ts, kafka_partition, kafka_offset)) AS p
      FROM c WHERE valid GROUP BY key, ts0),
n AS (SELECT *, lead(ts0) OVER (PARTITION BY key ORDER BY ts0) AS to_ms FROM k)
SELECT {KEYED_RECORD_SQL}, p.op AS op, ts0 AS from_ms, to_ms FROM n WHERE p.op <> 'd'
"""
)

OPEN_COMPLAINTS_SQL = (
    CHECKED_MESSAGES_SQL
    + """,
x AS (SELECT key, make_timestamp(ts0 * 1000) AS t, (ts0, kafka_ts, kafka_partition, kafka_offset) AS o, op0 <> 'd' AS open,
             op0 <> 'd' AND json_extract(v, '$.after.company_response')::VARCHAR = '"In progress"' AS waits
      FROM c WHERE valid),
d AS (SELECT DISTINCT CAST(t AS DATE) AS day FROM x),
s AS (SELECT day, key, arg_max(struct_pack(open := open, waits := waits), o) AS p FROM d JOIN x ON t < day + INTERVAL 1 DAY GROUP BY day, key)
SELECT day, count(*) FILTER (WHERE p.open) AS complaints, count(*) FILTER (WHERE p.waits) AS in_progress FROM s GROUP BY day
"""
)

# The fields of the JSON object p.rec as struct entries, and the names of those that differ from a fetched record.
STRICT_RECORD_SQL_FIELDS = ", ".join(f"{n} := {strict_field_sql(n, 'p.rec').rpartition(' AS ')[0]}" for n in RECORD_FIELDS)
DIFFERING_SQL = ", ".join(f"CASE WHEN f.{n} IS DISTINCT FROM x.rec.{n} THEN '{n}' END" for n in RECORD_FIELDS if n != "complaint_id")

FETCHED_AUDIT_SQL = (
    CHECKED_MESSAGES_SQL
    + ","
    + CHECKED_RESPONSES_SQL.strip().removeprefix("WITH")
    + f""",
e AS (SELECT request_id, requested_at, unnest(hits) AS hit, generate_subscripts(hits, 1) - 1 AS pos FROM p WHERE ok AND len(hits) > 0),
f AS (SELECT request_id, requested_at, CAST(pos AS INTEGER) AS pos, {STRICT_RECORD_SQL.replace("src", "json_extract(hit, '$._source')")} FROM e),
w AS (SELECT request_id, pos, arg_max(struct_pack(op := op0, ts := ts0, rec := json_extract(v, '$.after')), (ts0, kafka_ts, kafka_partition, kafka_offset)) AS p
      FROM f JOIN c ON key = complaint_id AND valid AND ts0 * 1000 <= epoch_us(requested_at) GROUP BY ALL),
x AS (SELECT request_id, pos, p.op AS op, p.ts AS version_ms, struct_pack({STRICT_RECORD_SQL_FIELDS}) AS rec FROM w),
d AS (SELECT f.*, op, version_ms, CASE WHEN op <> 'd' THEN list_filter([{DIFFERING_SQL}], lambda n: n IS NOT NULL) END AS differing
      FROM f LEFT JOIN x USING (request_id, pos))
SELECT request_id, pos, complaint_id, version_ms,
       CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'd' THEN 'deleted' WHEN len(differing) = 0 THEN 'same' ELSE 'different' END AS result, differing
FROM d
"""
)
