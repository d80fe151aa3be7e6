"""Near-copy search, copy groups and the review sample against direct computations."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from complaintlens.operators import sampling, similarity
from complaintlens.plans import reports as report_plans
from complaintlens.plans import review as plans
from complaintlens.operators.reports import exploratory_report
from complaintlens.plans import changes as change_plans
from complaintlens.schema import CHANGE_SCHEMA, STORED_SCHEMA
from tests.conftest import assert_matches_sql, sf_dir

WS = re.compile(r"\s+")


def _shingles(text):
    words = [w for w in WS.split(text.lower()) if w]
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def _exact_pairs(spark, d):
    rows = (
        spark.read.parquet(f"{d}/complaints.parquet")
        .where(F.col("complaint_id").isNotNull() & F.col("complaint_what_happened").isNotNull())
        .select("complaint_id", "complaint_what_happened")
        .distinct()
        .collect()
    )
    sets = {}
    for cid, t in rows:
        s = _shingles(t)
        if s:
            sets.setdefault(cid, []).append(frozenset(s))
    best = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = max(len(x & y) / len(x | y) for x in sa for y in sb)
        best[(a, b)] = j
    return best


def test_near_duplicates_against_all_pairs(spark):
    d = sf_dir("sf0.001")
    exact = _exact_pairs(spark, d)
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in plans.near_duplicate_narratives(spark, d).collect()}
    strong = [p for p, j in exact.items() if j >= 0.9]
    assert strong, "the sample should hold near copies"
    assert sum(p in got for p in strong) >= 0.95 * len(strong)
    for p, s in got.items():
        assert p[0] < p[1]
        assert exact[p] >= 0.6
        assert abs(s - exact[p]) <= 1e-9


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_duplicate_groups_against_union_find(spark):
    d = sf_dir("sf0.001")
    links = [p for p, j in _exact_pairs(spark, d).items() if j >= 0.8]
    expected = _components(links)
    got = {r["complaint_id"]: (r["group_id"], r["group_size"]) for r in plans.duplicate_narrative_groups(spark, d).collect()}
    assert got == expected


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("c", "d"), ("x", "y")], "id_a string, id_b string")
    got = {r["node"]: r["component"] for r in similarity.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_sample_takes_min_k_per_group_and_is_repeatable(spark):
    d = sf_dir("sf0.01")
    one = plans.stratified_review_sample(spark, d)
    rows = one.collect()
    per = Counter(r["issue"] for r in rows)
    base = spark.read.parquet(f"{d}/complaints.parquet").where(F.length(F.trim("complaint_what_happened")) > 0)
    sizes = {r["issue"]: r["count"] for r in base.groupBy("issue").count().collect()}
    assert per == {k: min(20, n) for k, n in sizes.items()}
    again = plans.stratified_review_sample(spark, d, seed=42).repartition(3)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in rows)


def test_sample_of_repeated_rows(spark):
    df = spark.createDataFrame([("a", "x")] * 50 + [("b", "y"), ("b", "y")], "issue string, v string").repartition(5)
    got = Counter(tuple(r) for r in sampling.stratified_sample(df, "issue", k=3).collect())
    assert got == Counter({("a", "x"): 3, ("b", "y"): 2})


def test_validation_and_report_match_sql(spark):
    for sf in ("sf0.001", "sf0.01"):
        d = sf_dir(sf)
        assert_matches_sql(report_plans.record_validation_quarantine(spark, d), report_plans.VALIDATION_SQL, d)
        counts = report_plans.exploratory_report(spark, d).where("section NOT IN ('preview', 'schema', 'complaint_id', 'narrative')")
        assert_matches_sql(counts, report_plans.REPORT_COUNTS_SQL, d)


def test_report_shows_rows_schema_id_statistics_and_narratives(spark):
    rows = [("10", "Card was charged twice", True), ("9", "", False), (None, "No answer", True)]
    columns = "complaint_id string, complaint_what_happened string, has_narrative boolean"
    rest = [f"CAST(NULL AS string) AS {c}" for c in ("company", "state", "issue", "submitted_via", "company_response", "date_received")]
    report = exploratory_report(spark.createDataFrame(rows, columns).selectExpr("*", *rest), preview_rows=2).collect()
    section = lambda name: [(r["key1"], r["key2"]) for r in report if r["section"] == name]
    assert len(section("preview")) == 2 and all(k.startswith("{") for k, _ in section("preview"))
    assert section("schema")[:3] == [("complaint_id", "string"), ("complaint_what_happened", "string"), ("has_narrative", "boolean")]
    assert {k: v for k, v in section("complaint_id") if k != "stddev"} == {"count": "2", "mean": "9.5", "min": "10", "max": "9"}
    assert sorted(k for k, _ in section("narrative")) == ["Card was charged twice", "No answer"]


def test_empty_tables_are_validated_and_parsed(spark, scratch_dir):
    for name, schema in (("complaints", STORED_SCHEMA), ("complaint_changes", CHANGE_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert report_plans.record_validation_quarantine(spark, scratch_dir).count() == 0
    assert change_plans.change_feed_parse(spark, scratch_dir).count() == 0


def test_trend_export_writes_ordered_headerless_csv(spark, scratch_dir):
    d = sf_dir("sf0.001")
    path = f"{scratch_dir}/trend.csv"
    out = report_plans.daily_trend_export(spark, d, path)
    assert_matches_sql(out, report_plans.DAILY_TREND_SQL, d, ordered=True)
    import glob

    lines = open(glob.glob(f"{path}/part-*.csv")[0]).read().splitlines()
    assert lines[0].startswith(",") and lines[1] < lines[-1]
    try:
        report_plans.daily_trend_export(spark, d, path)
        raise AssertionError("second export should fail")
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]
    star = [("s000", f"s{i:03d}") for i in range(1, 30)]
    edges = spark.createDataFrame(path + star, "id_a string, id_b string")
    got = {r["node"]: r["component"] for r in similarity.connected_components(edges).collect()}
    assert got == {**{f"p{i:03d}": "p000" for i in range(41)}, **{f"s{i:03d}": "s000" for i in range(30)}}


def test_linking_pairs_join_the_groups_of_all_pairs_with_few_comparisons(spark):
    # Texts made up for the test: a campaign of edited copies, a chain whose ends differ, and loose texts that share half.
    base = [f"w{i}" for i in range(120)]
    campaign = [base[:i] + [f"e{i}"] + base[i + 1 :] for i in range(0, 120, 2)]
    chain = [[f"c{j}" for j in range(i, i + 100)] for i in range(0, 60, 4)]
    loose = [base[:60] + [f"l{k}x{i}" for i in range(60)] for k in range(10)]
    rows = [(str(i), " ".join(words)) for i, words in enumerate(campaign + chain + loose)]
    df = spark.createDataFrame(rows, "complaint_id string, complaint_what_happened string")
    sets = similarity.shingle_sets(df)
    every = [(r.set_a, r.set_b) for r in similarity.similar_sets(sets, min_similarity=0.8).collect()]
    few = [(r.set_a, r.set_b) for r in similarity.linking_pairs(sets).collect()]
    assert set(few) <= set(every)
    assert _components(few) == _components(every)
    assert sorted({g for g in _components(few).values()}, key=lambda g: g[1])[-1][1] == len(campaign)
    assert len(every) > 1000 and len(few) < len(every) / 4


def test_copies_of_a_text_are_stored_as_one_set(spark):
    # Texts made up for the test: one in three spellings of case and spacing, one other, one too short.
    rows = [("1", "The card was charged twice"), ("2", "the card  was charged twice"), ("3", "The card was charged twice"), ("4", "no answer for weeks"), ("1", "no answer for weeks"), ("5", "too short")]
    df = spark.createDataFrame(rows, "complaint_id string, complaint_what_happened string")
    sets = similarity.shingle_sets(df)
    assert sets.count() == 2
    assert similarity.set_owners(df, sets).count() == 5
    groups = {r["complaint_id"]: (r["group_id"], r["group_size"]) for r in similarity.duplicate_groups(df).collect()}
    assert groups == {i: ("1", 4) for i in "1234"}


def test_shingles_are_hashed_for_many_texts_at_once(spark):
    # Texts made up for the test: white space of all kinds, capitals beyond ASCII, repeated runs, and too few words.
    texts = ["One\u00a0two\u2003THREE four\r\nfive", "ÉTÉ été Été été ÉTÉ", "a b c a b c a b c", "two words", " \u3000 ", "x\u0085y\tz", "a b\u200bc d"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "complaint_id string, complaint_what_happened string")
    sets = similarity.shingle_sets(df).select(F.size("sh").alias("n"), F.explode("texts").alias("text_hash"))
    found = sets.join(df.select("complaint_id", F.xxhash64("complaint_what_happened").alias("text_hash")), "text_hash").collect()
    assert {r.complaint_id: r.n for r in found} == {str(i): len(_shingles(t)) for i, t in enumerate(texts) if _shingles(t)}


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(5)
    for size in (12, 60, 900):  # Few shingles leave most bins empty.
        agree = []
        for _ in range(60):
            x = rng.integers(-(2**63), 2**63, size + size // 3)
            agree.append(np.mean(np.equal(*similarity.signatures(pa.array([x[:size].tolist(), x[size // 3 :].tolist()], pa.list_(pa.int64())), 100))))
        assert abs(np.mean(agree) - 0.5) < 0.08
