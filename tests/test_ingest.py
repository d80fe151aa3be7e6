"""Ingest jobs against their SQL statements, and strict parsing on built bodies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from complaintlens.operators import ingest, load
from complaintlens.plans import ingest as plans
from complaintlens.schema import RESPONSE_SCHEMA
from tests.conftest import assert_matches_sql, sf_dir


def bulk_load(spark, folder):
    return plans.bulk_load(spark, folder, raise_on_failure=False)


CASES = [
    (plans.ingest_responses, plans.INGESTED_RECORDS_SQL),
    (plans.ingest_errors, plans.INGEST_ERRORS_SQL),
    (plans.json_type_check, plans.JSON_TYPES_SQL),
    (plans.response_status_summary, plans.STATUS_SUMMARY_SQL),
    (bulk_load, plans.BULK_LOAD_SQL),
    (plans.load_window_status, plans.WINDOW_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, job, sql, sf):
    d = sf_dir(sf)
    assert_matches_sql(job(spark, d), sql, d)


# A complaint record made up for the test.
RECORD = (
    '{"company":"Harbor Lane Bank","company_public_response":null,"company_response":"In progress",'
    '"complaint_id":"7700412","complaint_what_happened":"They billed my card twice for one order.","consumer_consent_provided":"Other",'
    '"consumer_disputed":"N/A","date_received":"2022-11-08T12:00:00-05:00","date_sent_to_company":"2022-11-10T12:00:00-05:00","has_narrative":true,'
    '"issue":"Problem with a purchase","product":"Credit card","state":"OH","sub_issue":"Charged twice",'
    '"sub_product":"Store credit card","submitted_via":"Phone","tags":"Servicemember","timely":"Yes","zip_code":"44101"}'
)


def _responses(spark, rows):
    """Landed request rows made up for the test: (batch_id, frm, status, body, network_error)."""
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    full = []
    for i, (batch_id, frm, status, body, err) in enumerate(rows):
        start = dt.date(1970, 1, 1) + dt.timedelta(days=batch_id)
        full.append((i + 1, batch_id, start, start + dt.timedelta(days=29), frm, 25, t + dt.timedelta(seconds=i), status, body, err))
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


def test_one_hit_gives_every_field(spark):
    df = _responses(spark, [(19236, 0, 200, '{"hits":{"hits":[{"_source":' + RECORD + "}]}}", None)])
    r = ingest.ingest_records(df).collect()
    assert len(r) == 1
    assert r[0]["complaint_id"] == "7700412" and r[0]["has_narrative"] is True and r[0]["zip_code"] == "44101"
    assert r[0]["pos"] == 0


def test_failures_are_classified_with_messages(spark):
    df = _responses(
        spark,
        [
            (19236, 0, 410, "Gone for good", None),
            (19236, 25, None, None, "connection reset"),
            (19236, 50, 200, '{"hits": oops}', None),
            (19236, 75, 200, '{"hits":{}}', None),
            (19236, 100, 200, '{"hits":{"hits":[{"_source":{}},{"_source":3}]}}', None),
            (19236, 125, 200, '{"hits":{"hits":[]}}', None),
        ],
    )
    got = {r["frm"]: (r["error_kind"], r["message"]) for r in ingest.ingest_errors(df).collect()}
    assert got[0] == ("api", "API request failed: Gone for good")
    assert got[25] == ("network", "Network request failed: connection reset")
    assert got[50][0] == got[75][0] == got[100][0] == "parse"
    assert all(got[k][1].startswith("Failed to parse JSON: ") for k in (50, 75, 100))
    assert 125 not in got
    assert ingest.ingest_records(df).count() == 0


def test_wrong_json_types_become_null(spark):
    body = '{"hits":{"hits":[{"_source":{"complaint_id":123,"tags":["x"],"has_narrative":"true","zip_code":{"a":1},"state":"TX"}}]}}'
    r = ingest.ingest_records(_responses(spark, [(19236, 0, 200, body, None)])).first()
    assert (r["complaint_id"], r["tags"], r["has_narrative"], r["zip_code"], r["state"]) == (None, None, None, None, "TX")


def test_empty_source_gives_all_null_row(spark):
    r = ingest.ingest_records(_responses(spark, [(19236, 0, 200, '{"hits":{"hits":[{"_source":{}}]}}', None)])).first()
    assert all(r[c] is None for c in ("company", "complaint_id", "has_narrative"))


def test_type_profile_names(spark):
    body = '{"hits":{"hits":[{"_source":{"z":1,"e":1.5,"a":null,"c":[1],"d":{},"s":"x","b":false}}]}}'
    got = {r["key"]: r["json_type"] for r in ingest.json_type_profile(_responses(spark, [(19236, 0, 200, body, None)])).collect()}
    assert got == {"z": "Number", "e": "Number", "a": "Null", "c": "Array", "d": "Object", "s": "String", "b": "Boolean"}


def _page(records):
    return '{"hits":{"hits":[' + ",".join('{"_source":' + r + "}" for r in records) + "]}}"


def test_load_stores_raw_returns_ids_and_stops_at_failure(spark, scratch_dir):
    no_id = '{"company":"A"}'
    with_id = '{"complaint_id":"1","company":"B"}'
    df = _responses(
        spark,
        [
            (19236, 0, 200, _page([no_id, with_id]), None),
            (19266, 0, 503, "<html>busy</html>", None),
            (19296, 0, 200, _page([with_id]), None),
        ],
    )
    store = f"{scratch_dir}/store"
    with pytest.raises(load.BulkLoadError, match="Error fetching data for 30-day period starting 2022-10-01: API request failed: <html>busy"):
        load.bulk_load(spark, df, store, "2022-09-01", "2022-11-30")
    stored = spark.read.parquet(store)
    assert stored.count() == 2 and [r[0] for r in stored.select("batch_id").distinct().collect()] == [19236]


def test_reload_replaces_and_empties_partitions(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    first = _responses(spark, [(19236, 0, 200, _page(['{"complaint_id":"1"}', '{"complaint_id":"2"}']), None)])
    load.bulk_load(spark, first, store, "2022-09-01", "2022-09-30")
    load.bulk_load(spark, first, store, "2022-09-01", "2022-09-30")
    assert spark.read.parquet(store).count() == 2
    empty = _responses(spark, [(19236, 0, 200, _page([]), None)])
    after = load.reload_range(spark, empty, store, "2022-09-01", "2022-09-30")
    assert after.count() == 0


def test_resume_adds_only_missing_windows(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    first = _responses(spark, [(19236, 0, 200, _page(['{"complaint_id":"1"}']), None)])
    load.bulk_load(spark, first, store, "2022-09-01", "2022-09-30")
    both = _responses(
        spark,
        [(19236, 0, 200, _page(['{"complaint_id":"changed"}']), None), (19266, 0, 200, _page(['{"complaint_id":"2"}']), None)],
    )
    out = load.resume_bulk_load(spark, both, store, "2022-09-01", "2022-10-30")
    assert sorted((r["complaint_id"], r["batch_id"]) for r in out.collect()) == [("1", 19236), ("2", 19266)]
    again = load.resume_bulk_load(spark, both, store, "2022-09-01", "2022-10-30")
    assert again.count() == 2
    assert out.where(F.col("batch_id") == 19266).count() == 1


def test_bodies_are_parsed_after_the_spread_and_not_in_filters(spark):
    for job in (plans.ingest_responses, plans.ingest_errors, plans.json_type_check):
        plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert not any("parseJson" in line for line in filters), job.__name__
        assert plan.count("parseJson") == 1, job.__name__


def test_a_load_parses_each_body_once(spark, scratch_dir):
    # Answers made up for the test: page 0 was fetched twice, and page 25 only failed.
    rows = [(19236, 0, 200, _page(['{"complaint_id":"old"}']), None), (19236, 0, 200, _page(['{"complaint_id":"1"}', "{}"]), None), (19266, 0, 404, "none", None)]
    _responses(spark, rows).write.parquet(f"{scratch_dir}/responses")
    landed = spark.read.parquet(f"{scratch_dir}/responses")
    plan = load.plan_load(spark, landed, "2022-09-01", "2022-10-30")
    parsed = plan.requests._jdf.queryExecution().optimizedPlan()
    for derived in (plan.records(), plan.errors(), plan.pages):
        lines = derived._jdf.queryExecution().withCachedData().toString().splitlines()
        above = lines[: next(i for i, line in enumerate(lines) if "InMemoryRelation" in line)]
        assert not any("parse_json" in line or "parseJson" in line or "parquet" in line for line in above), parsed
    assert sorted(str(r.complaint_id) for r in plan.records().collect()) == ["1", "None"]
    assert [r.message for r in plan.errors().collect()] == ["API request failed: none"]
    plan.release()


def test_resume_without_store_and_pages(spark, scratch_dir):
    assert load.resume_bulk_load(spark, _responses(spark, []), f"{scratch_dir}/none", "2022-09-01", "2022-09-30").count() == 0
