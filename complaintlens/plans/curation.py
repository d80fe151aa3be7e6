"""Jobs that clean, repair, profile and search the stored complaints.

The ``*_SQL`` constants state the results in DuckDB SQL over a view named
``complaints``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.operators import curation, search
from complaintlens.plans.reports import LATEST_VERSION_SQL, RECEIVED_DAY_SQL, RECORD_DESC_SQL, SENT_DAY_SQL, UNICODE_SPACE_SQL
from complaintlens.schema import BOOLEAN_FIELDS, STORED_COLUMNS, STORED_SCHEMA
from complaintlens.session import run_folder
from complaintlens.sources import exchange, store
from complaintlens.sources.tables import complaints


def _published(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def curated_complaints(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The cleaned analysis table, written to ``path``."""
    return _published(curation.curated_complaints(complaints(spark, data_dir)), path or f"{run_folder(spark, 'curated_complaints')}/complaints")


def dashboard_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The monthly fact table, written to ``path`` for the dashboards."""
    return _published(curation.dashboard_extract(complaints(spark, data_dir)), path or f"{run_folder(spark, 'dashboard_extract')}/facts")


def repair_store_batches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The repaired store, written to the new store ``path``; the given one stays as it is."""
    path = path or f"{run_folder(spark, 'repair_store_batches')}/complaints"
    store.add_batches(curation.repaired_store(complaints(spark, data_dir)), path)
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*STORED_COLUMNS)


def csv_exchange(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The store exported as CSV to ``path``/csv and imported again to ``path``/imported, as a check that nothing gets lost."""
    path = path or run_folder(spark, "csv_exchange")
    exchange.export_csv(complaints(spark, data_dir), f"{path}/csv")
    exchange.import_csv(spark, f"{path}/csv", f"{path}/imported")
    return exchange.imported(spark, f"{path}/imported")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.column_profile(complaints(spark, data_dir))


def narrative_search(spark: SparkSession, data_dir: str, query: str = "unauthorized charge refund", k: int = 100) -> DataFrame:
    return search.narrative_search(complaints(spark, data_dir), query, k)


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.emerging_terms(complaints(spark, data_dir))


_NORM = f"lower(regexp_replace(regexp_replace(company, '[{UNICODE_SPACE_SQL}]+', ' ', 'g'), '^ | $', '', 'g'))"

CURATED_SQL = f"""
WITH s AS (SELECT norm, arg_min(company, (-n, company)) AS spelling
           FROM (SELECT {_NORM} AS norm, company, count(*) AS n FROM complaints WHERE company IS NOT NULL GROUP BY ALL) GROUP BY norm),
v AS (SELECT DISTINCT ON (id) *, {_NORM} AS norm FROM (SELECT *, trim(complaint_id) AS id FROM complaints) WHERE id <> ''
      ORDER BY id, batch_id DESC, {RECORD_DESC_SQL})
SELECT id AS complaint_id, spelling AS company,
       CASE WHEN regexp_full_match(upper(trim(state)), '[A-Z]{{2}}') THEN upper(trim(state)) END AS state,
       CASE WHEN regexp_full_match(zip_code, '[0-9]{{5}}(-[0-9]{{4}})?') THEN substr(zip_code, 1, 5) END AS zip5,
       {RECEIVED_DAY_SQL} AS received_day, {SENT_DAY_SQL} AS sent_day, {", ".join(curation.CURATED_COLUMNS[6:])}
FROM v LEFT JOIN s USING (norm)
"""

DASHBOARD_SQL = f"""
WITH v AS (SELECT *, {RECEIVED_DAY_SQL} AS received, {SENT_DAY_SQL} AS sent FROM ({LATEST_VERSION_SQL}))
SELECT date_trunc('month', received)::DATE AS month, {", ".join(curation.DASHBOARD_KEYS[1:])}, count(*) AS complaints,
       count(*) FILTER (WHERE timely = 'Yes') AS timely_yes, count(*) FILTER (WHERE timely = 'No') AS timely_no,
       count(*) FILTER (WHERE consumer_disputed = 'Yes') AS disputed_yes, count(*) FILTER (WHERE consumer_disputed = 'No') AS disputed_no,
       count(*) FILTER (WHERE has_narrative) AS with_narrative, count(sent - received) AS lag_known,
       coalesce(sum(sent - received), 0)::BIGINT AS lag_days
FROM v GROUP BY ALL
"""

REPAIRED_STORE_SQL = f"""
SELECT DISTINCT * REPLACE (CASE WHEN {RECEIVED_DAY_SQL} BETWEEN DATE '2022-09-01' AND DATE '2024-03-01'
                                THEN CAST(19236 + 30 * floor(({RECEIVED_DAY_SQL} - DATE '1970-01-01' - 19236) / 30) AS INTEGER)
                                ELSE batch_id END AS batch_id)
FROM complaints
"""


STORED_ROWS_SQL = f"SELECT {', '.join(STORED_COLUMNS)} FROM complaints"


def _profile_sql(position: int, name: str) -> str:
    kind = "boolean" if name in BOOLEAN_FIELDS else "int" if name == "batch_id" else "string"
    top = f"FROM complaints WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, CAST({name} AS VARCHAR) LIMIT 1"
    blanks = f"count(*) FILTER (WHERE regexp_full_match({name}, '[{UNICODE_SPACE_SQL}]*'))" if kind == "string" else "0"
    return (
        f"SELECT {position} AS position, '{name}' AS column, '{kind}' AS type, count(*) AS rows, count(*) - count({name}) AS nulls, {blanks} AS blanks, "
        f"count(DISTINCT {name}) AS distinct_values, (SELECT CAST({name} AS VARCHAR) {top}) AS top_value, "
        f"coalesce((SELECT count(*) {top}), 0) AS top_count FROM complaints"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL ".join(_profile_sql(i, name) for i, name in enumerate(STORED_COLUMNS, 1))

NARRATIVE_SEARCH_SQL = r"""
WITH q AS (SELECT unnest(['unauthorized', 'charge', 'refund']) AS word),
d AS (SELECT complaint_what_happened AS narrative, regexp_extract_all(lower(complaint_what_happened), '[\p{L}\p{Nd}]+') AS words,
             coalesce(list_sort(list(DISTINCT complaint_id) FILTER (WHERE complaint_id IS NOT NULL)), []) AS complaint_ids
      FROM complaints WHERE complaint_what_happened IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM d WHERE len(words) > 0),
f AS (SELECT narrative, word, len(words) AS l, len(list_filter(words, lambda x: x = word)) AS f FROM c, q),
n AS (SELECT word, count(*) FILTER (WHERE f > 0) AS n, count(*) AS docs, avg(l) AS a FROM f GROUP BY word),
s AS (SELECT narrative, round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
      FROM f JOIN n USING (word) GROUP BY narrative)
SELECT CAST(row_number() OVER (ORDER BY score DESC, narrative) AS INTEGER) AS rank, score, narrative, complaint_ids
FROM s JOIN c USING (narrative) WHERE score > 0 ORDER BY rank LIMIT 100
"""

EMERGING_TERMS_SQL = rf"""
WITH r AS (SELECT date_trunc('month', {RECEIVED_DAY_SQL})::DATE AS month, coalesce(complaint_what_happened, '') AS text
           FROM complaints WHERE has_narrative AND {RECEIVED_DAY_SQL} IS NOT NULL),
n AS (SELECT month, count(*) AS n FROM r GROUP BY month),
u AS (SELECT month, word, count(*) AS c
      FROM (SELECT month, unnest(list_distinct(regexp_extract_all(lower(text), '\p{{L}}+'))) AS word FROM r) GROUP BY ALL),
p AS (SELECT u.month, u.word, u.c, coalesce(b.c, 0) AS d, n.n, m.n AS m
      FROM u JOIN n USING (month) JOIN n AS m ON m.month = u.month - INTERVAL 1 MONTH
      LEFT JOIN u AS b ON b.word = u.word AND b.month = u.month - INTERVAL 1 MONTH),
s AS (SELECT month, word, c / n AS share, d / m AS previous_share, (c + d) / (n + m) AS q, n, m FROM p WHERE c + d < n + m),
t AS (SELECT *, round((share - previous_share) / sqrt(q * (1 - q) * (1 / n + 1 / m)), 6) AS score FROM s)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY score DESC, word) AS INTEGER) AS rank, word, share, previous_share, score
FROM t WHERE score > 0 QUALIFY rank <= 20
"""
