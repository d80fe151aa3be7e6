"""Streaming jobs against their SQL statements, and restart behaviour of the streams."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from complaintlens.plans import streams as plans
from complaintlens.schema import CHANGE_SCHEMA, RESPONSE_SCHEMA, STORED_SCHEMA
from complaintlens.streaming import changes as change_stream
from complaintlens.streaming import ingest as response_stream
from complaintlens.streaming import overdue, refetch, triage
from tests.conftest import assert_matches_sql, duck, sf_dir

CASES = [
    (plans.stream_ingest_responses, plans.STREAMED_RECORDS_SQL),
    (plans.stream_ingest_errors, plans.STREAMED_ERRORS_SQL),
    (plans.stream_fraud_alerts, plans.FRAUD_ALERTS_SQL),
    (plans.stream_overdue_alerts, plans.OVERDUE_SQL),
    (plans.stream_change_refetch, plans.FIRST_FETCHES_SQL),
    (plans.change_feed_stream_upsert, plans.CURRENT_FROM_FEED_SQL),
    (plans.stream_change_dedup, plans.DISTINCT_CHANGES_SQL),
    (plans.stream_late_changes, plans.LATE_CHANGES_SQL),
    (plans.stream_daily_change_counts, plans.DAILY_CHANGE_COUNTS_SQL),
    (plans.stream_company_sliding_counts, plans.SLIDING_COMPANY_COUNTS_SQL),
    (plans.stream_change_sessions, plans.SESSIONS_SQL),
    (plans.stream_spike_alerts, plans.SPIKE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, job, sql, sf):
    d = sf_dir(sf)
    assert_matches_sql(job(spark, d), sql, d)


def _parts(df, parts, order_by=None):
    """Split a table into ``parts`` slices, in arrival order when ``order_by`` is given."""
    if order_by:
        part = F.ntile(parts).over(Window.orderBy(order_by)) - 1
    else:
        part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    tagged = df.withColumn("_part", part).cache()
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def _land(df, folder):
    """Land one slice as a new file, after the previous ones."""
    import time

    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def test_response_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    d = sf_dir("sf0.01")
    landing = f"{scratch_dir}/landing"
    root = f"{scratch_dir}/out"
    slices = _parts(spark.read.parquet(f"{d}/responses.parquet"), 3)
    _land(slices[0], landing)
    _land(slices[1], landing)
    response_stream.run_response_stream(spark, landing, root, max_files_per_trigger=1)
    _land(slices[2], landing)
    response_stream.run_response_stream(spark, landing, root, max_files_per_trigger=1)
    response_stream.run_response_stream(spark, landing, root, max_files_per_trigger=1)
    assert_matches_sql(response_stream.records(spark, root), plans.STREAMED_RECORDS_SQL, d)


def test_change_stream_restart_matches_single_run(spark, scratch_dir):
    d = sf_dir("sf0.01")
    landing = f"{scratch_dir}/changes_landing"
    root = f"{scratch_dir}/changes"
    slices = _parts(spark.read.parquet(f"{d}/complaint_changes.parquet"), 3, order_by="kafka_ts")[::-1]  # newest first
    _land(slices[0], landing)
    change_stream.run_change_stream(spark, landing, root, max_files_per_trigger=1, keep=("current", "changes"))
    _land(slices[1], landing)
    _land(slices[2], landing)
    change_stream.run_change_stream(spark, landing, root, max_files_per_trigger=1, keep=("current", "changes"))
    tables = change_stream.ChangeStreamTables(root)
    assert_matches_sql(change_stream.current_view(spark, tables), plans.CURRENT_FROM_FEED_SQL, d)
    assert_matches_sql(change_stream.dedup_view(spark, tables), plans.DISTINCT_CHANGES_SQL, d)


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    d = sf_dir()
    for name in ("complaint_changes", "responses"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert_matches_sql(plans.stream_change_dedup(spark, scratch_dir), plans.DISTINCT_CHANGES_SQL, d)
    assert_matches_sql(plans.stream_ingest_responses(spark, scratch_dir), plans.STREAMED_RECORDS_SQL, d)


def test_late_messages_correct_overdue_alerts(spark, scratch_dir):
    day = 86_400_000
    at = 1_700_000_000_000

    # Messages made up for the test.
    def message(offset, key, op, days, response="In progress", company="Bank"):
        after = None if op == "d" else {"company_response": response, "company": company}
        return (0, offset, key, json.dumps({"op": op, "ts_ms": at + int(days * day), "after": after}), dt.datetime(2023, 12, 1) + dt.timedelta(hours=offset))

    def alerts(*messages):
        _land(spark.createDataFrame(list(messages), CHANGE_SCHEMA), f"{scratch_dir}/in")
        overdue.run_overdue_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", max_files_per_trigger=1)
        return {(r.complaint_id, (r.created_ms - at) / day, r.company) for r in overdue.overdue_alerts(spark, f"{scratch_dir}/out").collect()}

    created = [message(0, "a", "c", 0), message(1, "b", "c", 0), message(2, "c", "c", 1), message(3, "d", "u", 0), message(4, "e", "c", 0, "Closed")]
    assert alerts(*created) == set()
    # The stream passes day 15, so complaints that no message names alert too.
    assert alerts(message(5, "f", "c", 15)) == {("a", 0, "Bank"), ("b", 0, "Bank")}
    # Late answers withdraw an alert and move another's creation; a change after the due time withdraws none.
    late = [message(6, "a", "u", 3, "Closed"), message(7, "b", "c", -1, company=None), message(8, "d", "c", -2, company="Union"), message(9, "e", "d", 20)]
    assert alerts(*late) == {("b", -1, "Bank"), ("c", 1, "Bank"), ("d", -2, "Bank")}
    assert alerts(message(0, "a", "c", 0), message(10, "c", "d", 15.5)) == {("b", -1, "Bank"), ("d", -2, "Bank")}


def test_rows_too_late_for_the_state_still_find_their_fetch(spark, scratch_dir):
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    landed = {"changes": [], "fetches": []}

    # Messages and pages made up for the test; a time is a number of days.
    def run(changes, fetches):
        for name, rows in (("changes", changes), ("fetches", fetches)):
            landed[name] += rows
        at = [start + dt.timedelta(days=d) for _, d in changes]
        messages = [(0, len(landed["changes"]) + i, k, json.dumps({"op": "u", "ts_ms": int(t.timestamp() * 1000), "after": {}}), t) for i, ((k, _), t) in enumerate(zip(changes, at))]
        body = '{"hits": {"hits": [{"_source": {"complaint_id": "%s"}}]}}'
        pages = [(i, 0, start, start, 0, 25, start + dt.timedelta(days=d), 200, body % k, None) for i, (k, d) in enumerate(fetches)]
        _land(spark.createDataFrame(messages, CHANGE_SCHEMA), f"{scratch_dir}/changes")
        _land(spark.createDataFrame(pages, RESPONSE_SCHEMA), f"{scratch_dir}/fetches")
        refetch.run_refetch_stream(spark, f"{scratch_dir}/changes", f"{scratch_dir}/fetches", f"{scratch_dir}/out", delay="0 seconds", parts=2)
        expected = {(k, c): min((f - c for n, f in landed["fetches"] if n == k and 0 <= f - c <= 30), default=None) for k, c in landed["changes"]}
        got = refetch.refetch_delays(spark, f"{scratch_dir}/out").collect()
        assert len(got) == len(expected)
        day = 86_400
        assert {(r.complaint_id, (r.ts_ms / 1000 - start.timestamp()) / day): r.delay_seconds if r.delay_seconds is None else r.delay_seconds / day for r in got} == expected
        return refetch.read_epochs(spark, f"{scratch_dir}/out/late", refetch.LATE_SCHEMA).distinct().count()

    assert run([("a", 0), ("a", 0), ("b", 1), ("c", 2)], [("a", 0), ("b", 31), ("c", 33), ("x", 1)]) == 0
    # Both streams move on by 100 days, so the first changes and fetches leave the state.
    assert run([("d", 100)], [("d", 101)]) == 0
    assert run([("d", 100.5)], [("d", 100.75)]) <= 1
    assert run([("a", -1), ("x", 0.5), ("b", 1)], [("c", 20)]) == 4
    assert run([("c", 19)], [("a", 0), ("d", 100.25), ("e", 5)]) >= 5


def test_triage_covers_every_counting_narrative_and_beats_the_commonest_issue(spark):
    d = sf_dir("sf0.01")
    rows = plans.stream_issue_triage(spark, d).collect()
    expected = duck(d).execute(plans.TRIAGED_SQL).fetchall()
    assert Counter((r.complaint_id, r.ts_ms, r.issue) for r in rows) == Counter(expected)
    known = [r for r in rows if r.issue is not None]
    assert sum(r.predicted_issue == r.issue for r in known) > 1.5 * Counter(r.issue for r in known).most_common(1)[0][1]


def test_triage_goes_on_with_the_saved_model(spark, scratch_dir):
    def stored(*rows):
        return spark.createDataFrame([tuple({"complaint_what_happened": t, "issue": i}.get(c) for c in STORED_SCHEMA.fieldNames()) for t, i in rows], STORED_SCHEMA)

    # Texts and messages made up for the test.
    def message(offset, key, ts_ms, text, op="u"):
        return (0, offset, key, json.dumps({"op": op, "ts_ms": ts_ms, "after": {"complaint_what_happened": text, "issue": 7}}), dt.datetime(2023, 1, 1))

    def routed(*messages):
        _land(spark.createDataFrame(list(messages), CHANGE_SCHEMA), f"{scratch_dir}/in")
        triage.run_triage_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
        return {tuple(r) for r in triage.routed_complaints(spark, f"{scratch_dir}/out").collect()}

    triage.train_triage_model(stored(("late fee charged", "Fees"), ("stolen card used", "Fraud"), (" ", "Other"), ("no issue", None)), f"{scratch_dir}/out")
    first = {("a", 1, None, "Fees"), ("b", 1, None, "Fraud")}
    assert routed(message(0, "a", 1, "a fee"), message(1, "b", 1, "stolen"), message(2, "c", 1, " "), message(3, "d", 1, None), message(4, "e", 1, "fee")[:3] + (None, dt.datetime(2023, 1, 1))) == first
    # Training again keeps the saved model; a deletion with the same time takes a narrative's place.
    triage.train_triage_model(stored(("fee stolen", "Wrong")), f"{scratch_dir}/out")
    assert routed(message(0, "a", 1, "a fee"), message(5, "b", 1, None, "d"), message(6, "a", 2, "stolen")) == {("a", 1, None, "Fees"), ("a", 2, None, "Fraud")}


def test_triage_without_a_store_predicts_nothing(spark, scratch_dir):
    spark.createDataFrame([], STORED_SCHEMA).write.parquet(f"{scratch_dir}/complaints.parquet")
    spark.read.parquet(f"{sf_dir()}/complaint_changes.parquet").write.parquet(f"{scratch_dir}/complaint_changes.parquet")
    rows = plans.stream_issue_triage(spark, scratch_dir)
    assert rows.count() > 0 and rows.where("predicted_issue IS NOT NULL").isEmpty()
