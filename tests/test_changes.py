"""Change-feed jobs against their SQL statements, and merge rules on built messages."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from itertools import combinations

import pytest

from complaintlens.operators import audit, changes
from complaintlens.plans import changes as plans
from complaintlens.schema import CHANGE_SCHEMA, RESPONSE_SCHEMA, STORED_SCHEMA
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (plans.change_feed_parse, plans.TYPED_CHANGES_SQL),
    (plans.change_feed_merge, plans.MERGED_CHANGES_SQL),
    (plans.change_feed_quarantine, plans.QUARANTINE_SQL),
    (plans.feed_offset_audit, plans.OFFSET_AUDIT_SQL),
    (plans.complaint_history, plans.HISTORY_SQL),
    (plans.open_complaints_daily, plans.OPEN_COMPLAINTS_SQL),
    (plans.fetched_record_audit, plans.FETCHED_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, job, sql, sf):
    d = sf_dir(sf)
    assert_matches_sql(job(spark, d), sql, d)


T0 = dt.datetime(2023, 1, 1, 0, 0, 0)


def msg(partition, offset, key, op, ts_ms, after=None, arrival_s=0, raw=None):
    """A change-feed message made up for the test; ``raw`` replaces the JSON value (e.g. cut-off text)."""
    value = raw if raw is not None else json.dumps({"op": op, "ts_ms": ts_ms, "source": {}, "before": None, "after": after})
    return (partition, offset, key, value, T0 + dt.timedelta(seconds=arrival_s))


def test_parse_reasons(spark):
    rows = [
        msg(0, 1, "1", "c", 1000, {"company": "A"}),
        (0, 2, "1", None, T0),
        msg(0, 3, "1", None, None, raw='{"op": "u", "ts_ms": 5, "after"'),
        msg(0, 4, "1", "x", 1000, {"company": "A"}),
        msg(0, 5, "1", "u", 1000, None),
        msg(0, 6, "1", "d", 1000, None),
        msg(0, 6, "1", "d", 1000, None),
    ]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    got = {r["kafka_offset"]: (r["reason"], r["op"], r["company"]) for r in changes.typed_changes(df).collect()}
    assert got == {
        1: (None, "c", "A"),
        2: ("tombstone", None, None),
        3: ("bad_json", None, None),
        4: ("bad_shape", None, None),
        5: ("bad_shape", None, None),
        6: (None, "d", None),
    }


def _stored(spark, rows):
    out = []
    for r in rows:
        base = dict.fromkeys(STORED_SCHEMA.fieldNames())
        base.update(r)
        out.append(tuple(base[c] for c in STORED_SCHEMA.fieldNames()))
    return spark.createDataFrame(out, STORED_SCHEMA)


def test_merge_orders_by_commit_time_and_is_idempotent(spark):
    stored = _stored(
        spark,
        [
            {"complaint_id": "1", "company": "old", "batch_id": 19236},
            {"complaint_id": "2", "company": "keep", "batch_id": 19236},
            {"complaint_id": "3", "company": "gone", "batch_id": 19266},
        ],
    )
    feed = spark.createDataFrame(
        [
            msg(0, 1, "1", "u", 2000, {"company": "newest", "complaint_id": "ignored"}, arrival_s=5),
            msg(1, 1, "1", "u", 1000, {"company": "late but older"}, arrival_s=90000),
            msg(0, 2, "3", "d", 3000),
            msg(0, 3, "9", "c", 500, {"company": "new"}),
            (0, 4, "2", None, T0),
        ],
        CHANGE_SCHEMA,
    )
    merged = changes.merge_changes(stored, feed)
    got = {r["complaint_id"]: (r["company"], r["batch_id"], r["last_ts_ms"]) for r in merged.collect()}
    assert got == {"1": ("newest", 19236, 2000), "2": ("keep", 19236, None), "9": ("new", None, 500)}
    again = changes.merge_changes(merged.drop("last_ts_ms"), feed)
    assert {r["complaint_id"]: (r["company"], r["batch_id"]) for r in again.collect()} == {k: v[:2] for k, v in got.items()}


def test_history_and_backlog_of_built_changes(spark):
    day = 86_400_000
    feed = spark.createDataFrame(
        [
            msg(0, 1, "1", "c", 1000, {"company_response": "In progress"}),
            msg(0, 2, "1", "u", 2000, {"company_response": "Closed"}),
            msg(0, 5, "1", "u", 2000, {"company_response": "In progress"}, arrival_s=9),
            msg(0, 6, "1", "d", day + 5),
            msg(0, 6, "1", "d", day + 5),
            msg(1, 7, "2", "c", -5, {"company_response": "Closed"}),
        ],
        CHANGE_SCHEMA,
    )
    history = {(r.complaint_id, r.from_ms): (r.company_response, r.to_ms) for r in changes.complaint_history(feed).collect()}
    assert history == {("1", 1000): ("In progress", 2000), ("1", 2000): ("In progress", day + 5), ("2", -5): ("Closed", None)}
    backlog = [tuple(r)[1:] for r in changes.open_complaints_daily(feed).orderBy("day").collect()]
    assert backlog == [(1, 0), (2, 1), (1, 0)]
    audit = sorted(tuple(r) for r in changes.offset_audit(feed).collect())
    assert audit == [(0, 1, 6, 4, 1, 2, 1), (1, 7, 7, 1, 0, 0, 0)]


def test_audit_takes_the_version_valid_at_the_request(spark):
    hour, start = 3_600_000, int(T0.timestamp() * 1000)
    feed = [msg(0, 1, "1", "c", start, {"company": "A"}), msg(0, 2, "1", "u", start + 50 * hour, {"company": "B"}), msg(0, 3, "1", "d", start + 60 * hour)]
    feed += [msg(0, 4, "1", "u", start + 50 * hour, {"company": "early"}, arrival_s=-5), msg(0, 5, "2", "u", start + hour, {"company": None, "state": "NY"})]

    # Answers of the API made up for the test; each holds complaint 1, complaint 2 and a record without id.
    def answer(number, hours):
        body = json.dumps({"hits": {"hits": [{"_source": x} for x in ({"complaint_id": "1", "company": "B"}, {"complaint_id": "2", "state": "NY"}, {"company": "B"})]}})
        at = T0 + dt.timedelta(hours=hours)
        return (number, 0, at.date(), at.date(), 0, 25, at, 200, body, None)

    answers = spark.createDataFrame([answer(n, h) for n, h in enumerate([-1, 0, 49, 50, 60, 200])], RESPONSE_SCHEMA)
    rows = audit.fetched_record_audit(answers, spark.createDataFrame(feed, CHANGE_SCHEMA)).collect()
    got = {(r.request_id, r.pos): (r.result, r.differing) for r in rows}
    assert len(rows) == 18 and all(got[n, 2] == ("unknown", None) for n in range(6))
    assert [got[n, 0] for n in range(6)] == [("unknown", None), *[("different", ["company"])] * 2, ("same", []), *[("deleted", None)] * 2]
    assert [got[n, 1][0] for n in range(6)] == ["unknown", "unknown", "same", "same", "same", "same"]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_courses_equal_a_direct_count(spark, sf):
    d = sf_dir(sf)
    typed = changes.parse_changes(spark.read.parquet(f"{d}/complaint_changes.parquet")).where("reason IS NULL AND op != 'd' AND company_response IS NOT NULL")
    courses = {}
    for r in sorted(typed.select("key", "ts_ms", "kafka_ts", "kafka_partition", "kafka_offset", "company_response").distinct().collect()):
        course = courses.setdefault(r.key, [])
        if not course or course[-1] != r.company_response:
            course.append(r.company_response)
    contained = Counter(x for c in courses.values() for x in {tuple(c[i] for i in places) for n in range(1, len(c) + 1) for places in combinations(range(len(c)), n)})
    expected = {(x, n) for x, n in contained.items() if n >= 5 and 100 * n >= len(courses)}
    got = plans.response_courses(spark, d).collect()
    assert {(tuple(r.responses), r.complaints) for r in got} == expected and len(got) == len(expected) > 0
    assert all(r.share == r.complaints / len(courses) for r in got)
