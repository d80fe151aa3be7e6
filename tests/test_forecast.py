"""The complaint forecast: its accuracy on the last known month, and that it knows nothing of the days it forecasts."""

from __future__ import annotations

import datetime as dt
from complaintlens.plans import reports as plans
from tests.conftest import duck, sf_dir

LAST = dt.date(2024, 3, 1)


def test_forecast_beats_the_mean_of_each_issue(spark):
    d = sf_dir("sf0.1")
    rows = plans.complaint_forecast(spark, d).collect()
    days = {dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(60)}
    counts = duck(d).execute(f"SELECT issue, received, count(*) FROM (SELECT issue, {plans.RECEIVED_DAY_SQL} AS received FROM complaints) WHERE issue IS NOT NULL AND received BETWEEN DATE '2022-09-01' AND DATE '2024-03-01' GROUP BY ALL").fetchall()
    known = {(issue, day): n for issue, day, n in counts}
    issues = {issue for issue, _ in known}
    assert {(r.issue, r.day) for r in rows} == {(i, day) for i in issues for day in days} and len(rows) == len(issues) * len(days)
    assert all(r.complaints == (known.get((r.issue, r.day), 0) if r.day <= LAST else None) and r.expected >= 0 for r in rows)
    before = (dt.date(2024, 2, 1) - dt.date(2022, 9, 1)).days
    for issue in issues:
        tested = [r for r in rows if r.issue == issue and r.day <= LAST]
        mean = sum(n for (i, day), n in known.items() if i == issue and day < dt.date(2024, 2, 1)) / before
        if sum(r.complaints for r in tested) >= 100:
            assert sum((r.expected - r.complaints) ** 2 for r in tested) < sum((mean - r.complaints) ** 2 for r in tested)
