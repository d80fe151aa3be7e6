"""Misspelt names and change points against trying every pair and every way to cut."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from complaintlens.operators.companies import best_cuts, company_change_points, company_misspellings
from complaintlens.plans import reports
from tests.conftest import sf_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def near_pairs(companies):
    rows = {}
    for c in companies:
        if c is not None:
            name = " ".join(c.split()).lower()
            rows[name] = rows.get(name, 0) + 1
    return {(a, b, distance(a, b), rows[a], rows[b]) for a, b in combinations(sorted(rows), 2) if abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2}


def test_misspellings_equal_comparing_all_names(spark):
    rng = random.Random(1)
    # Names made up for the test, with one to three errors each.
    names = [None, "", " ", "a", "B", "ab", "É", "日本", "日本 銀行", "日 銀行", "\U0001f600x", "x"]
    for base in ("Harbor Lane Bank", "Northern  Union", "Ünited Créditx"):
        for _ in range(40):
            name = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(name))
                name[at : at + rng.randint(0, 1)] = rng.choice(["", "e", " ", "É"])
            names.append("".join(name))
    df = spark.createDataFrame([(n,) for n in names], "company string")
    found = [tuple(r) for r in company_misspellings(df).collect()]
    assert len(found) == len(set(found)) and set(found) == near_pairs(names)


def test_misspellings_in_stored_complaints(spark):
    d = sf_dir("sf0.001")
    companies = [r[0] for r in spark.read.parquet(f"{d}/complaints.parquet").select("company").collect()]
    assert {tuple(r) for r in reports.company_misspellings(spark, d).collect()} == near_pairs(companies)


def cuts_by_trying_all(series, price):
    n, found = len(series), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            parts = [(sum(series[a:b]), b - a) for a, b in zip(edges, edges[1:])]
            found.append((sum(s * math.log(s / m) for s, m in parts if s) - price * k, k, cuts))
    best = max(value for value, _, _ in found)
    return list(min((k, cuts) for value, k, cuts in found if value >= best - 1e-9)[1])


def test_cuts_equal_trying_all():
    rng = np.random.default_rng(2)
    series = np.concatenate([rng.poisson(rng.choice([0, 1, 5, 40], (150, 9))), np.repeat(rng.poisson(20, (50, 3)), 3, 1), np.zeros((1, 9), int)])
    for price in (0.0, 1.0, 10.0):
        assert best_cuts(series.astype(float), price) == [cuts_by_trying_all(s, price) for s in series.tolist()]


def test_planted_shifts_are_found(spark):
    day = dt.date(2022, 9, 5)
    # Made up for the test: 3 complaints a week, 12 from the 30th week on, and a steady company.
    rows = [("Bank", f"{day + dt.timedelta(weeks=w, days=i % 7)}T12:00:00") for w in range(77) for i in range(3 if w < 30 else 12)]
    rows += [("Steady", f"{day + dt.timedelta(weeks=w)}T12:00:00-05:00") for w in range(77)] + [("Bank", "2022-09-04T12:00:00")] * 50 + [(None, rows[0][1]), ("Bank", None), ("Bank", "junk")]
    df = spark.createDataFrame(rows, "company string, date_received string")
    assert [tuple(r) for r in company_change_points(df).collect()] == [("Bank", day + dt.timedelta(weeks=30), 3.0, 12.0)]
    assert company_change_points(df.limit(0)).count() == 0
