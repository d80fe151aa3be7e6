"""Benchmark search against a direct comparison of word lists, and proximity matches."""

from __future__ import annotations

import random
import re

from complaintlens.llm.decontamination import build_index, contamination, search, windows_of, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    w, hit, ids = words(text), set(), set()
    for item, t in items:
        q = words(t)
        for window in [q[i : i + 10] for i in range(max(len(q) - 10, 0) + 1)] if q else []:
            for i in range(len(w) - len(window) + 1):
                if w[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    ids.add(str(item))
    return len(w), len(hit), sorted(ids)


def test_hits_equal_a_direct_comparison(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "cat", "dog", "é", "x1", "Naïve", "run"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 14, 25]))) for i in range(1, 12)] + [(50, None), (51, "..."), (52, "ONLY the-end, of 42 words")]
    docs = [(i, text(rng.choice([0, 5, 60]))) for i in range(40)]
    docs += [(100, items[4][1].upper().replace(" ", ", ")), (101, "x " * 9 + items[8][1] + " y"), (102, None), (102, "only the end of 42 words"), (None, items[3][1])]
    docs += [(103, "only the end"), (104, "of 42 words")]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    actual = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got.collect())
    assert actual == sorted((str(i), *expected(t, items)) for i, t in docs)


def test_proximity_allows_words_to_be_off_their_place(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha beta um gamma delta"), (3, "alpha um um um um beta gamma delta")], "doc_id long, text string")
    windows = windows_of(spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id long, text string"))
    index = build_index(docs, segment_bytes=1)
    ids = index.selectExpr("segment", "doc_ids[0] AS doc_id")
    near = {(r.doc_id, r.exact) for r in search(index, windows, slack=1).join(ids, "segment").collect()}
    assert near == {(1, True), (2, False)}
    assert {r.doc_id for r in search(index, windows, block_windows=1).join(ids, "segment").collect()} == {1}


def test_clean_rows_stay_and_empty_tables_work(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "clean", "x"), (1, "clean", "x"), (1, f"a {passage} b", "x"), (None, None, None)], "doc_id long, text string, text_hash string")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(str(r.text) for r in without_benchmark(docs, bench).collect()) == ["None", "clean", "clean"]
    assert without_benchmark(docs, bench.limit(0)).count() == 4
    assert contamination(docs.limit(0), bench).count() == 0
