"""Periodic runs against a direct search by definition, and collapsed texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from complaintlens.llm.periodic_runs import collapse_runs, find_runs, repeating_stretches, run_report
from complaintlens.llm.words import words_of


def runs_by_definition(words, least_length=6, least_periods=4):
    """Every maximal stretch of each period, if no smaller period has the whole stretch."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            length = stop - start
            if length >= max(least_length, least_periods * period) and (start, length) not in runs:
                runs[start, length] = period
            start = max(stop - period + 1, start + 1)
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.choice([3, 10, 40, 120]):
        phrase = [rng.choice("aabBc") for _ in range(rng.randint(1, 6))]
        words += phrase * rng.choice([1, 1, 2, 4, 5, 9])
        words = words[: len(words) - rng.randint(0, 2)]
    return words


def test_runs_equal_those_by_definition():
    rng = random.Random(3)
    for _ in range(1500):
        words = made_up_words(rng)
        assert find_runs(words) == runs_by_definition(words)
        assert find_runs(words, 2, 2) == runs_by_definition(words, 2, 2)
    many = ["x"] * 20_000
    assert find_runs(many) == [(0, 20_000, 1)]


def test_stretches_hold_every_run():
    rng = random.Random(4)
    texts = [made_up_words(rng) for _ in range(800)]
    w = words_of(pa.array([" ".join(t) for t in texts]), fold_case=False)
    begins, ends = repeating_stretches(w)
    for text, first in zip(texts, w.first.tolist()):
        for start, length, _ in runs_by_definition(text):
            assert np.any((begins <= first + start) & (first + start + length <= ends))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_texts_and_odd_rows(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\n", " \t "]).join(made_up_words(rng)) for _ in range(300)]
    texts += [None, "", " \n", "É é " * 7, " only once ", "x " * 50_000, "Go go " * 5, "no " * 6]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a a a a a a", 1), (0, texts[0], 1)], "doc_id long, text string, runs int")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (texts[row.doc_id] if row.doc_id is not None else "a a a a a a") or "")
        expected = runs_by_definition(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert (row.n_words, [tuple(r) for r in row.runs], row.text) == (len(words), expected, collapsed(words, expected))
    assert collapse_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    text = "a b a b a b a b c d d d d d d d d e"
    row = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (2, 0, 8, 2, 4000) and tuple(row[1])[1:6] == (0, None, None, None, None)
