"""Report jobs against their SQL statements, plus edge cases on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from complaintlens.functions.dates import received_day
from complaintlens.operators import approximate, profiles, quality, reports
from complaintlens.plans import reports as plans
from complaintlens.schema import STORED_SCHEMA
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (plans.count_by_company, plans.COMPANY_FREQUENCY_SQL, True),
    (plans.count_by_state, plans.STATE_FREQUENCY_SQL, True),
    (plans.count_by_issue, plans.ISSUE_FREQUENCY_SQL, True),
    (plans.count_by_channel_response, plans.CHANNEL_RESPONSE_FREQUENCY_SQL, True),
    (plans.describe_complaint_id, plans.ID_STATISTICS_SQL, False),
    (plans.distinct_company_count, plans.DISTINCT_COMPANIES_SQL, False),
    (plans.daily_trend, plans.DAILY_TREND_SQL, True),
    (plans.daily_window_counts, plans.DAILY_WINDOWS_SQL, True),
    (plans.filter_range_product, plans.CREDIT_CARD_IN_RANGE_SQL, False),
    (plans.narratives, plans.NARRATIVES_SQL, False),
    (plans.monthly_company_counts, plans.MONTHLY_COMPANY_SQL, False),
    (plans.company_timely_rate, plans.TIMELY_RATE_SQL, False),
    (plans.dispute_rate_by_channel, plans.DISPUTE_RATE_SQL, False),
    (plans.top_issues_per_state, plans.TOP_ISSUES_SQL, False),
    (plans.issue_rollup, plans.ISSUE_ROLLUP_SQL, False),
    (plans.state_product_cube, plans.STATE_PRODUCT_CUBE_SQL, False),
    (plans.channel_response_pivot, plans.CHANNEL_PIVOT_SQL, False),
    (plans.daily_calendar_stats, plans.DAILY_CALENDAR_SQL, False),
    (plans.response_lag_days, plans.RESPONSE_LAG_SQL, False),
    (plans.tag_counts, plans.TAG_COUNTS_SQL, False),
    (plans.zip_quality, plans.ZIP_QUALITY_SQL, False),
    (plans.state_codes, plans.STATE_CODES_SQL, False),
    (plans.company_name_variants, plans.COMPANY_VARIANTS_SQL, False),
    (plans.narrative_length_stats, plans.NARRATIVE_LENGTH_SQL, False),
    (plans.redaction_counts, plans.REDACTION_SQL, False),
    (plans.batch_coverage, plans.BATCH_COVERAGE_SQL, False),
    (plans.misplaced_batch_rows, plans.MISPLACED_ROWS_SQL, False),
    (plans.latest_complaint_version, plans.LATEST_VERSION_SQL, False),
    (plans.duplicate_complaints, plans.DUPLICATES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, job, sql, ordered, sf):
    d = sf_dir(sf)
    assert_matches_sql(job(spark, d), sql, d, ordered=ordered)


def _stored(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(STORED_SCHEMA.fieldNames())
        base["batch_id"] = 19236
        base.update(r)
        full.append(tuple(base[c] for c in STORED_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, STORED_SCHEMA)


def test_describe_text_order_and_numbers(spark):
    df = _stored(spark, [{"complaint_id": "9"}, {"complaint_id": "10"}, {"complaint_id": "100"}, {}])
    r = reports.describe_text_id(df).first()
    assert (r["count"], round(r["mean"], 3), round(r["stddev"], 3), r["min"], r["max"]) == (3, 39.667, 52.253, "10", "9")
    df = _stored(spark, [{"complaint_id": "9"}, {"complaint_id": "10"}, {"complaint_id": "abc"}, {}])
    r = reports.describe_text_id(df).first()
    assert (r["count"], r["mean"], r["max"]) == (3, 9.5, "abc")


def test_distinct_counts_null_once(spark):
    df = _stored(spark, [{"company": "a"}, {}, {"company": "a"}, {"company": "a "}])
    assert reports.distinct_count_with_null(df).first()[0] == 3


def test_frequency_ties_break_by_key_null_first(spark):
    df = _stored(spark, [{"state": "TX"}, {"state": "CA"}, {}, {"state": "CA"}, {"state": "TX"}, {}])
    got = [tuple(r) for r in reports.frequency(df, "state").collect()]
    assert got == [(None, 2), ("CA", 2), ("TX", 2)]


def test_validation_reasons_in_order(spark):
    df = _stored(
        spark,
        [
            {"complaint_id": "1", "date_received": "2022-09-03T10:00:00-04:00"},
            {"date_received": "junk"},
            {"complaint_id": "2", "date_received": "2023-01-01T00:00:00"},
        ],
    )
    got = [(r["complaint_id"], r["reasons"], r["valid"]) for r in quality.validation_reasons(df).collect()]
    assert got == [("1", [], True), (None, ["missing_id", "bad_date"], False), ("2", ["wrong_batch"], False)]


def test_latest_version_ties_go_to_greatest_record(spark):
    df = _stored(
        spark,
        [
            {"complaint_id": "7", "timely": "No", "batch_id": 19266},
            {"complaint_id": "7", "timely": "Yes", "batch_id": 19266},
            {"complaint_id": "7", "timely": None, "batch_id": 19266},
            {"complaint_id": "7", "timely": "Zzz", "batch_id": 19236},
            {"complaint_id": "7 ", "batch_id": 19236},
        ],
    )
    got = {r["complaint_id"]: (r["timely"], r["batch_id"], r["versions"]) for r in quality.latest_versions(df).collect()}
    assert got == {"7": ("Yes", 19266, 4), "7 ": (None, 19236, 1)}


def test_tags_trimmed_and_counted_once_per_row(spark):
    df = _stored(spark, [{"tags": "Older American, Servicemember"}, {"tags": " Servicemember ,, Servicemember"}, {}])
    got = {r["tag"]: r["complaints"] for r in profiles.tag_counts(df).collect()}
    assert got == {"Older American": 1, "Servicemember": 2}


def test_zip_kinds(spark):
    values = ["94110", "941XX", "XXXXX", "94110-1234", "2134", "", "9411O", None]
    df = _stored(spark, [{"zip_code": v} for v in values])
    got = [r[0] for r in df.select(profiles.zip_kind(F.col("zip_code"))).collect()]
    assert got == ["five_digit", "masked", "fully_masked", "zip_plus_four", "short", "other", "other", "missing"]


def test_company_variants_pick_most_rows(spark):
    df = _stored(spark, [{"company": "Acme Bank"}, {"company": "ACME  bank "}, {"company": "ACME  bank "}, {"company": "Other"}])
    r = profiles.company_name_variants(df).collect()
    assert [(x["norm"], x["variants"], x["rows"], x["top_variant"]) for x in r] == [
        ("acme bank", ["ACME  bank ", "Acme Bank"], 3, "ACME  bank ")
    ]


def test_calendar_fills_gaps(spark):
    df = _stored(spark, [{"date_received": "2023-01-01T00:00:00"}, {"date_received": "2023-01-03T00:00:00"}])
    got = [(str(r["day"]), r["count"], r["change"], r["running"]) for r in profiles.daily_calendar_stats(df).orderBy("day").collect()]
    assert got == [("2023-01-01", 1, None, 1), ("2023-01-02", 0, -1, 1), ("2023-01-03", 1, 1, 2)]


def test_heavy_companies_meet_their_bounds(spark):
    from tests.conftest import duck

    d = sf_dir("sf0.01")
    con = duck(d)
    n = con.execute("SELECT count(*) FROM complaints").fetchone()[0]
    exact = dict(con.execute("SELECT company, count(*) FROM complaints WHERE company IS NOT NULL GROUP BY 1").fetchall())
    got = {r["company"]: r["est_rows"] for r in plans.approx_heavy_companies(spark, d).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(est - exact[c]) <= 0.001 * n for c, est in got.items())


def test_heavy_values_with_few_counters(spark):
    from complaintlens.operators.approximate import heavy_hitters

    rows = [("a",)] * 500 + [("b",)] * 300 + [(f"x{i}",) for i in range(200)]
    df = spark.createDataFrame(rows, "company string").repartition(4)
    got = {r["company"]: r["est_rows"] for r in heavy_hitters(df, min_share=0.25, counters=9).collect()}
    assert set(got) == {"a", "b"}
    assert all(abs(got[c] - k) <= 1000 / 10 for c, k in (("a", 500), ("b", 300)))


def test_distinct_and_quantiles_within_tolerance(spark):
    from tests.conftest import duck

    d = sf_dir("sf0.01")
    con = duck(d)
    exact = dict(
        con.execute(
            f"SELECT date_trunc('month', {plans.RECEIVED_DAY_SQL})::DATE AS m, count(DISTINCT complaint_id) "
            "FROM complaints WHERE complaint_id IS NOT NULL AND m IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for r in plans.approx_distinct_complaints(spark, d).collect():
        assert abs(r["distinct_ids"] - exact[r["month"]]) <= 0.1 * exact[r["month"]]
    lags = {}
    for company, lag in con.execute(
        f"SELECT company, {plans.SENT_DAY_SQL} - {plans.RECEIVED_DAY_SQL} AS lag FROM complaints WHERE lag IS NOT NULL"
    ).fetchall():
        lags.setdefault(company, []).append(lag)
    import math

    for r in plans.approx_lag_quantiles(spark, d).collect():
        xs = sorted(lags[r["company"]])
        assert r["rows"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(xs))
            tol = max(1, 0.01 * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= tol for k in ranks)


def test_spread_leaves_wide_inputs_alone(spark):
    from complaintlens.sources.tables import spread

    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4) is wide


def test_count_reports_read_only_their_columns(spark):
    plan = plans.count_by_company(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<company:string>" in plan or "struct<company:string>" in plan
    assert "complaint_what_happened" not in plan


def test_versions_differ_by_null_and_empty_text(spark):
    from complaintlens.schema import RECORD_FIELDS, STORED_SCHEMA

    def row(batch_id, **values):
        return tuple(values.get(f) for f in RECORD_FIELDS) + (batch_id,)

    rows = [row(19236, complaint_id="1", tags=""), row(19236, complaint_id="1"), row(19266, complaint_id="1"), row(19236, complaint_id="2")]
    df = spark.createDataFrame(rows, STORED_SCHEMA)
    got = {r["complaint_id"]: (r["batch_id"], r["tags"], r["versions"]) for r in quality.latest_versions(df).collect()}
    assert got == {"1": (19266, None, 2), "2": (19236, None, 1)}
    repeated = quality.duplicate_complaints(df).collect()
    assert [tuple(r) for r in repeated] == [("1", 3, 2, True, [19236, 19266])]


def test_errors_of_a_batch_loaded_again_are_stored_once(spark, scratch_dir):
    from complaintlens.sources.store import replace_errors

    errors = spark.createDataFrame([(1, 19236, "api"), (2, 19266, "network")], "request_id long, batch_id int, error_kind string")
    replace_errors(errors, f"{scratch_dir}/errors")
    replace_errors(errors.where("batch_id = 19236"), f"{scratch_dir}/errors")
    assert spark.read.parquet(f"{scratch_dir}/errors").count() == 2


def test_distinct_complaints_of_any_months_from_summaries(spark):
    d = sf_dir("sf0.01")
    df = spark.read.parquet(f"{d}/complaints.parquet").withColumn("month", F.trunc(received_day("date_received"), "month"))
    ids = {}
    for r in df.where("complaint_id IS NOT NULL AND month IS NOT NULL").select("month", "complaint_id").distinct().collect():
        ids.setdefault(r.month, set()).add(r.complaint_id)
    got = {(r.from_month, r.to_month): r.complaints for r in plans.distinct_complaints_by_range(spark, d).collect()}
    assert got.keys() == {(a, b) for a in ids for b in ids if a <= b}
    for (a, b), estimate in got.items():
        exact = len(set().union(*[x for m, x in ids.items() if a <= m <= b]))
        assert abs(estimate - exact) <= 0.05 * exact
    for r in approximate.month_overlap(approximate.monthly_summaries(df)).collect():
        a, b = ids[r.month_a], ids[r.month_b]
        # So few ids are kept whole, which makes these numbers exact.
        assert (r.both, r.only_a, r.only_b) == (len(a & b), len(a - b), len(b - a))
