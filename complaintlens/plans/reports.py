"""Report jobs over the stored complaints table.

Each job takes a session and the folder holding ``complaints.parquet`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL (DuckDB dialect) over a view named ``complaints``; the tests
compare the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import approximate, companies, forecast, profiles, quality, reports
from complaintlens.session import run_folder
from complaintlens.sources import store
from complaintlens.schema import RECORD_FIELDS, STORED_COLUMNS
from complaintlens.sources.tables import complaints

# Calendar day written in the first 19 characters of a date text, in DuckDB.
DAY_SQL = "CAST(try_strptime(substr({0}, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE)"
RECEIVED_DAY_SQL = DAY_SQL.format("date_received")
SENT_DAY_SQL = DAY_SQL.format("date_sent_to_company")


def count_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequency(complaints(spark, data_dir), "company")


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequency(complaints(spark, data_dir), "state")


def count_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequency(complaints(spark, data_dir), "issue")


def count_by_channel_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequency(complaints(spark, data_dir), "submitted_via", "company_response")


FREQUENCY_SQL = "SELECT {keys}, count(*) AS count FROM complaints GROUP BY ALL ORDER BY count DESC, {order}"
COMPANY_FREQUENCY_SQL = FREQUENCY_SQL.format(keys="company", order="company NULLS FIRST")
STATE_FREQUENCY_SQL = FREQUENCY_SQL.format(keys="state", order="state NULLS FIRST")
ISSUE_FREQUENCY_SQL = FREQUENCY_SQL.format(keys="issue", order="issue NULLS FIRST")
CHANNEL_RESPONSE_FREQUENCY_SQL = FREQUENCY_SQL.format(
    keys="submitted_via, company_response", order="submitted_via NULLS FIRST, company_response NULLS FIRST"
)


def describe_complaint_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe_text_id(complaints(spark, data_dir), "complaint_id")


ID_STATISTICS_SQL = r"""
SELECT count(complaint_id) AS count,
       avg(n) AS mean,
       stddev_samp(n) AS stddev,
       min(complaint_id) AS min,
       max(complaint_id) AS max
FROM (SELECT complaint_id,
             CASE WHEN regexp_matches(trim(complaint_id), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                  THEN CAST(trim(complaint_id) AS DOUBLE) END AS n
      FROM complaints)
"""


def distinct_company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_count_with_null(complaints(spark, data_dir), "company", "companies")


DISTINCT_COMPANIES_SQL = "SELECT count(*) AS companies FROM (SELECT DISTINCT company FROM complaints)"


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trend(complaints(spark, data_dir))


DAILY_TREND_SQL = f"""
SELECT {RECEIVED_DAY_SQL} AS date_received, count(*) AS count
FROM complaints GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def daily_trend_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the daily trend as one headerless CSV (fails if ``path`` exists) and read it back."""
    path = path or f"{run_folder(spark, 'daily_trend_export')}/complaints_trend_by_day.csv"
    store.export_headerless_csv(reports.daily_trend(complaints(spark, data_dir)), path, F.col("date_received").asc_nulls_first())
    return spark.read.schema("date_received date, count bigint").csv(path, header=False)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exploratory_report(complaints(spark, data_dir))


# The report's sections of counts.
REPORT_COUNTS_SQL = f"""
WITH b AS (SELECT company, state, issue, submitted_via, company_response,
                  CAST({RECEIVED_DAY_SQL} AS VARCHAR) AS day, has_narrative FROM complaints),
g AS (SELECT CASE WHEN grouping(company) = 0 THEN 'company' WHEN grouping(state) = 0 THEN 'state'
                  WHEN grouping(issue) = 0 THEN 'issue' WHEN grouping(submitted_via) = 0 THEN 'channel_response'
                  WHEN grouping(day) = 0 THEN 'day' ELSE 'summary' END AS section,
             coalesce(CASE WHEN grouping(company) = 0 THEN company END, CASE WHEN grouping(state) = 0 THEN state END,
                      CASE WHEN grouping(issue) = 0 THEN issue END, CASE WHEN grouping(submitted_via) = 0 THEN submitted_via END,
                      CASE WHEN grouping(day) = 0 THEN day END) AS key1,
             CASE WHEN grouping(company_response) = 0 THEN company_response END AS key2,
             count(*) AS count, count(*) FILTER (WHERE has_narrative) AS narratives
      FROM b GROUP BY GROUPING SETS ((company), (state), (issue), (submitted_via, company_response), (day), ())),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY section ORDER BY count DESC, key1 NULLS FIRST, key2 NULLS FIRST) AS INTEGER) AS rank,
             count(*) OVER (PARTITION BY section) AS groups FROM g)
SELECT section, key1, key2, count, rank FROM r WHERE section <> 'summary'
UNION ALL SELECT 'summary', 'rows', NULL, count, NULL FROM r WHERE section = 'summary'
UNION ALL SELECT 'summary', 'narratives', NULL, narratives, NULL FROM r WHERE section = 'summary'
UNION ALL SELECT 'summary', 'companies', NULL, groups, NULL FROM r WHERE section = 'company' AND rank = 1
"""


def record_validation_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Annotate every stored row with its failed rules and write valid and quarantined rows apart.

    The annotated rows are written once, partitioned by ``valid``: the
    ``valid=true`` part is the clean table, ``valid=false`` the quarantine.
    """
    path = path or f"{run_folder(spark, 'record_validation_quarantine')}/validated"
    annotated = quality.validation_reasons(complaints(spark, data_dir))
    annotated.write.partitionBy("valid").parquet(path)
    return spark.read.schema(annotated.schema).parquet(path).select(*annotated.columns)


VALIDATION_SQL = f"""
SELECT *, len(reasons) = 0 AS valid FROM (
  SELECT *, list_filter([CASE WHEN complaint_id IS NULL THEN 'missing_id' END,
                         CASE WHEN {RECEIVED_DAY_SQL} IS NULL THEN 'bad_date' END,
                         CASE WHEN {RECEIVED_DAY_SQL} IS NOT NULL
                                   AND NOT ({RECEIVED_DAY_SQL} BETWEEN DATE '1970-01-01' + batch_id AND DATE '1970-01-01' + batch_id + 29)
                              THEN 'wrong_batch' END], lambda r: r IS NOT NULL) AS reasons
  FROM complaints)
"""


def daily_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_window_counts(complaints(spark, data_dir))


DAILY_WINDOWS_SQL = f"""
SELECT CAST(d AS TIMESTAMP) AS window_start, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS window_end, count(*) AS count
FROM (SELECT {RECEIVED_DAY_SQL} AS d FROM complaints) WHERE d IS NOT NULL GROUP BY d ORDER BY 1
"""


def filter_range_product(spark: SparkSession, data_dir: str, product: str = "Credit card", lo: str = "2022-09-01", hi: str = "2024-03-01") -> DataFrame:
    return reports.filter_range_product(complaints(spark, data_dir), product, lo, hi)


CREDIT_CARD_IN_RANGE_SQL = """
SELECT * FROM complaints
WHERE product = 'Credit card' AND substr(date_received, 1, 10) BETWEEN '2022-09-01' AND '2024-03-01'
"""


def narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.narratives(complaints(spark, data_dir))


NARRATIVES_SQL = "SELECT complaint_what_happened FROM complaints WHERE has_narrative"


def monthly_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_company_counts(complaints(spark, data_dir))


MONTHLY_COMPANY_SQL = f"""
SELECT month, company, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM (SELECT date_trunc('month', {RECEIVED_DAY_SQL})::DATE AS month, company FROM complaints)
WHERE month IS NOT NULL GROUP BY month, company
"""


def company_timely_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.company_timely_rate(complaints(spark, data_dir))


TIMELY_RATE_SQL = """
SELECT company, count(*) AS complaints,
       count(*) FILTER (WHERE timely = 'Yes') AS timely_yes,
       count(*) FILTER (WHERE timely = 'No') AS timely_no,
       count(*) - count(*) FILTER (WHERE timely IN ('Yes', 'No')) AS timely_other,
       CASE WHEN count(*) FILTER (WHERE timely IN ('Yes', 'No')) > 0
            THEN count(*) FILTER (WHERE timely = 'Yes') / count(*) FILTER (WHERE timely IN ('Yes', 'No')) END AS timely_rate
FROM complaints GROUP BY company
"""


def dispute_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.dispute_rate_by_channel(complaints(spark, data_dir))


DISPUTE_RATE_SQL = """
SELECT submitted_via, company_response, count(*) AS complaints,
       count(*) FILTER (WHERE consumer_disputed = 'Yes') AS disputed,
       count(*) FILTER (WHERE consumer_disputed = 'No') AS not_disputed,
       CASE WHEN count(*) FILTER (WHERE consumer_disputed IN ('Yes', 'No')) > 0
            THEN count(*) FILTER (WHERE consumer_disputed = 'Yes') / count(*) FILTER (WHERE consumer_disputed IN ('Yes', 'No')) END
         AS dispute_rate
FROM complaints GROUP BY submitted_via, company_response
"""


def top_issues_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_per_group(complaints(spark, data_dir), "state", "issue", 3)


TOP_ISSUES_SQL = """
SELECT state, rank, issue, count FROM (
  SELECT state, issue, count(*) AS count,
         CAST(row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, issue ASC NULLS FIRST) AS INTEGER) AS rank
  FROM complaints GROUP BY state, issue)
WHERE rank <= 3
"""


def issue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.issue_rollup(complaints(spark, data_dir))


ISSUE_ROLLUP_SQL = """
SELECT issue, sub_issue, CAST(grouping(issue) + grouping(sub_issue) AS INTEGER) AS level, count(*) AS count
FROM complaints GROUP BY ROLLUP (issue, sub_issue)
"""


def state_product_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.state_product_cube(complaints(spark, data_dir))


STATE_PRODUCT_CUBE_SQL = """
SELECT state, product, CAST(grouping(state, product) AS INTEGER) AS grouping, count(*) AS count
FROM complaints GROUP BY CUBE (state, product)
"""


def channel_response_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.channel_response_pivot(complaints(spark, data_dir))


CHANNEL_PIVOT_SQL = """
SELECT submitted_via,
       count(*) FILTER (WHERE company_response = 'Closed with explanation') AS explanation,
       count(*) FILTER (WHERE company_response = 'Closed with non-monetary relief') AS non_monetary,
       count(*) FILTER (WHERE company_response = 'Closed with monetary relief') AS monetary,
       count(*) FILTER (WHERE company_response = 'In progress') AS in_progress,
       count(*) FILTER (WHERE company_response = 'Untimely response') AS untimely,
       count(*) FILTER (WHERE company_response = 'Closed') AS closed,
       count(*) FILTER (WHERE company_response IS NULL OR company_response NOT IN
         ('Closed with explanation', 'Closed with non-monetary relief', 'Closed with monetary relief',
          'In progress', 'Untimely response', 'Closed')) AS other,
       count(*) AS total
FROM complaints GROUP BY submitted_via
"""


def daily_calendar_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.daily_calendar_stats(complaints(spark, data_dir))


DAILY_CALENDAR_SQL = f"""
WITH d AS (SELECT {RECEIVED_DAY_SQL} AS day FROM complaints),
daily AS (SELECT day, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT cal.day, coalesce(n, 0) AS count FROM cal LEFT JOIN daily USING (day))
SELECT day, count,
       count - lag(count) OVER (ORDER BY day) AS change,
       CAST(sum(count) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running,
       sum(count) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg7
FROM filled
"""


def response_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.response_lag_days(complaints(spark, data_dir))


RESPONSE_LAG_SQL = f"""
SELECT CAST({SENT_DAY_SQL} - {RECEIVED_DAY_SQL} AS INTEGER) AS lag_days, count(*) AS count
FROM complaints GROUP BY 1
"""


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tag_counts(complaints(spark, data_dir))


TAG_COUNTS_SQL = """
SELECT tag, count(*) AS complaints FROM (
  SELECT DISTINCT rid, trim(t) AS tag
  FROM (SELECT row_number() OVER () AS rid, unnest(string_split(tags, ',')) AS t FROM complaints WHERE tags IS NOT NULL)
  WHERE trim(t) <> '')
GROUP BY tag
"""


def zip_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.zip_quality(complaints(spark, data_dir))


ZIP_QUALITY_SQL = """
SELECT CASE WHEN zip_code IS NULL THEN 'missing'
            WHEN regexp_full_match(zip_code, '[0-9]{5}') THEN 'five_digit'
            WHEN regexp_full_match(zip_code, '[0-9]{3}XX') THEN 'masked'
            WHEN zip_code = 'XXXXX' THEN 'fully_masked'
            WHEN regexp_full_match(zip_code, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus_four'
            WHEN regexp_full_match(zip_code, '[0-9]{1,4}') THEN 'short'
            ELSE 'other' END AS kind,
       count(*) AS count
FROM complaints GROUP BY 1
"""


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.state_codes(complaints(spark, data_dir))


STATE_CODES_SQL = """
SELECT code, count(*) AS count,
       coalesce(list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)), []) AS raw_values
FROM (SELECT state,
             CASE WHEN regexp_full_match(upper(trim(state)), '[A-Z]{2}') THEN upper(trim(state)) END AS code
      FROM complaints)
GROUP BY code
"""


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.company_name_variants(complaints(spark, data_dir))


COMPANY_VARIANTS_SQL = r"""
WITH v AS (
  SELECT lower(regexp_replace(regexp_replace(company, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS norm, company, count(*) AS n
  FROM complaints WHERE company IS NOT NULL GROUP BY 1, 2)
SELECT norm, list_sort(list(company)) AS variants, sum(n)::BIGINT AS rows,
       arg_min(company, (-n, company)) AS top_variant
FROM v GROUP BY norm HAVING count(*) >= 2
"""


def company_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of company names that are at most two typing errors apart."""
    return companies.company_misspellings(complaints(spark, data_dir))


def complaint_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily complaints per issue expected next month, and a test of the forecast on the last known month."""
    return forecast.complaint_forecast(complaints(spark, data_dir))


def company_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks in which a company's level of complaints shifted lastingly."""
    return companies.company_change_points(complaints(spark, data_dir))


def narrative_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.narrative_length_stats(complaints(spark, data_dir))


# White space in the Unicode sense, as a DuckDB (RE2) character class body.
UNICODE_SPACE_SQL = r"\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

NARRATIVE_LENGTH_SQL = rf"""
WITH t AS (
  SELECT issue, complaint_what_happened AS x,
         coalesce(length(regexp_replace(complaint_what_happened, '^[{UNICODE_SPACE_SQL}]+|[{UNICODE_SPACE_SQL}]+$', '', 'g')) > 0, false) AS has
  FROM complaints)
SELECT issue, count(*) AS rows, count(*) FILTER (WHERE has) AS with_text,
       avg(length(x)) FILTER (WHERE has) AS mean_chars,
       max(length(x)) FILTER (WHERE has)::BIGINT AS max_chars,
       avg(len(regexp_extract_all(x, '[^{UNICODE_SPACE_SQL}]+'))) FILTER (WHERE has) AS mean_words,
       max(len(regexp_extract_all(x, '[^{UNICODE_SPACE_SQL}]+'))) FILTER (WHERE has)::BIGINT AS max_words
FROM t GROUP BY issue
"""


def redaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.redaction_counts(complaints(spark, data_dir))


REDACTION_SQL = r"""
WITH t AS (
  SELECT company,
         len(regexp_extract_all(complaint_what_happened, 'XXXX')) AS m,
         len(regexp_extract_all(complaint_what_happened, '\{\$[0-9]+\.[0-9]{2}\}')) AS a
  FROM complaints WHERE complaint_what_happened IS NOT NULL AND complaint_what_happened <> '')
SELECT company, count(*) AS narratives, sum(m)::BIGINT AS masks, sum(a)::BIGINT AS amounts,
       count(*) FILTER (WHERE m > 0) AS masked_narratives
FROM t GROUP BY company
"""


def batch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_coverage(spark, complaints(spark, data_dir))


BATCH_COVERAGE_SQL = f"""
WITH w AS (
  SELECT CAST(s - DATE '1970-01-01' AS INTEGER) AS batch_id, s AS window_start, least(s + 29, DATE '2024-03-01') AS window_end
  FROM (SELECT CAST(unnest(generate_series(DATE '2022-09-01', DATE '2024-03-01', INTERVAL 30 DAY)) AS DATE) AS s)),
r AS (
  SELECT c.batch_id, complaint_id IS NOT NULL AS has_id, {RECEIVED_DAY_SQL} AS day,
         DATE '1970-01-01' + c.batch_id AS lo,
         coalesce(w.window_end, DATE '1970-01-01' + c.batch_id + 29) AS hi
  FROM complaints c LEFT JOIN w USING (batch_id)),
s AS (
  SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE has_id) AS with_id,
         count(*) FILTER (WHERE day BETWEEN lo AND hi) AS in_window,
         count(*) FILTER (WHERE day IS NOT NULL AND NOT (day BETWEEN lo AND hi)) AS outside,
         count(*) FILTER (WHERE day IS NULL) AS no_day
  FROM r GROUP BY batch_id)
SELECT coalesce(w.batch_id, s.batch_id) AS batch_id, w.window_start, w.window_end,
       coalesce(rows, 0) AS rows, coalesce(with_id, 0) AS with_id, coalesce(in_window, 0) AS in_window,
       coalesce(outside, 0) AS outside, coalesce(no_day, 0) AS no_day
FROM w FULL JOIN s ON w.batch_id = s.batch_id
"""


def misplaced_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.misplaced_batch_rows(complaints(spark, data_dir))


MISPLACED_ROWS_SQL = f"""
SELECT *, CAST(19236 + 30 * floor(((received_day - DATE '1970-01-01') - 19236) / 30) AS INTEGER) AS expected_batch_id
FROM (SELECT *, {RECEIVED_DAY_SQL} AS received_day FROM complaints)
WHERE received_day IS NOT NULL
  AND NOT (received_day BETWEEN DATE '1970-01-01' + batch_id AND DATE '1970-01-01' + batch_id + 29)
"""


def latest_complaint_version(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One current row per complaint id, written as the deduplicated complaints table."""
    path = path or f"{run_folder(spark, 'latest_complaint_version')}/complaints"
    quality.latest_versions(complaints(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


RECORD_COLUMNS_SQL = ", ".join(RECORD_FIELDS)
RECORD_DESC_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in RECORD_COLUMNS_SQL.split(", "))

LATEST_VERSION_SQL = f"""
WITH v AS (SELECT DISTINCT ON (complaint_id) * FROM (SELECT * FROM complaints WHERE complaint_id IS NOT NULL)
           ORDER BY complaint_id, batch_id DESC NULLS LAST, {RECORD_DESC_SQL}),
n AS (SELECT complaint_id, count(DISTINCT ({RECORD_COLUMNS_SQL})) AS versions
      FROM (SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM complaints WHERE complaint_id IS NOT NULL) GROUP BY complaint_id)
SELECT v.*, n.versions FROM v JOIN n USING (complaint_id)
"""

DUPLICATES_SQL = f"""
WITH r AS (SELECT * FROM complaints WHERE complaint_id IS NOT NULL),
n AS (SELECT complaint_id, count(*) AS versions FROM (SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM r) GROUP BY complaint_id),
b AS (SELECT complaint_id, count(*) AS rows, list_sort(list(DISTINCT batch_id)) AS batches FROM r GROUP BY complaint_id)
SELECT complaint_id, rows, versions, versions > 1 AS conflicting, batches
FROM b JOIN n USING (complaint_id) WHERE rows > 1
"""


def duplicate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_complaints(complaints(spark, data_dir))


def approx_distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_ids(complaints(spark, data_dir))


def distinct_complaints_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different complaints in every span of months, from monthly summaries stored first."""
    path = f"{run_folder(spark, 'distinct_complaints_by_range')}/summaries"
    approximate.monthly_summaries(complaints(spark, data_dir)).write.parquet(path)
    return approximate.distinct_by_range(spark.read.parquet(path))


def approx_heavy_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.heavy_hitters(complaints(spark, data_dir), "company")


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.lag_quantiles(complaints(spark, data_dir))
