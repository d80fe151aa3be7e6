"""Hard negatives against a comparison of all rows, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from complaintlens.llm.hard_negatives import cover_tree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, asks int"


def mined_by_comparison(rows, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, *_ in rows if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, q, label in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), j, l) for j, v, l in usable if j != i)
        for ps, p, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and 30 * -ps <= 100 * -r[0] <= 90 * -ps][:negatives]
            out |= {(i, p, rank, j, -ps, -s) for rank, (s, j, _) in enumerate(fits, 1)}
    return out


def made_up_rows(n, seed):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = []
    for i in range(n):
        spread = rng.choice([0, 0.05, 0.5])
        v = [float(np.float32(x + rng.gauss(0, spread))) for x in rng.choice(middles)]
        rows.append((i, v, rng.choice([0, 1, 1, 1, 2]), "x", 1))
    return rows


def test_equals_comparing_all_rows(spark):
    rows = made_up_rows(1500, 1)
    rows += [(5000, None, 1, "x", 1), (5010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "x", 1), (5020, [float("nan")] * 6, 1, "x", 1), (5030, [float("inf")] * 6, 1, "x", 1)]
    rows += [(5040, rows[0][1], None, "x", 1), (None, rows[0][1], 1, "x", 1), (5050, [1.0, 1.0], 1, "x", 1), (5060, [], 2, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for block in (4096, 40):
        found = [tuple(r) for r in hard_negatives(docs, F.col("vec_id") % 10 == 0, block_anchors=block).collect()]
        assert len(found) == len(set(found)) and set(found) == mined_by_comparison(rows)


def test_nodes_cover_their_rows():
    rng = np.random.default_rng(3)
    for vectors in (rng.normal(size=(3000, 5)) * 100, np.repeat(rng.normal(size=(3, 5)), 700, 0), rng.normal(size=(3000, 64)) * 30):
        nodes, order = cover_tree(vectors, 50)
        assert sorted(order) == list(range(len(vectors)))
        longest = (vectors**2).sum(1).max()
        points = np.column_stack([vectors, np.sqrt(longest - (vectors**2).sum(1))])
        for node in nodes[nodes["end"] > nodes["begin"]]:
            rows = order[node["begin"] : node["end"]]
            while True:
                assert np.linalg.norm(points[rows] - points[node["centre"]], axis=1).max() <= node["radius"] + 1e-6
                if node["parent"] < 0:
                    break
                node = nodes[node["parent"]]


def test_without_anchors_or_rows(spark):
    docs = spark.createDataFrame(made_up_rows(30, 2), SCHEMA)
    assert hard_negatives(docs, F.lit(False)).count() == 0
    assert hard_negatives(docs.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(docs.where("label = 1"), F.lit(True)).count() == 0
