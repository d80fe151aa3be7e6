"""Repeated passages: what is cut, compared with a direct implementation on built texts."""

from __future__ import annotations

import random

import pyarrow as pa

from complaintlens.llm.passages import cut, sentence_starts, without_repeats
from complaintlens.llm.words import words_of

SCHEMA = "doc_id long, text string, removed string"


def sentences(rng, n):
    return [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 6) for _ in range(rng.randint(4, 40))).capitalize() + rng.choice(".!?") for _ in range(n)]


def numbers(text):
    texts = pa.array([text])
    w = words_of(texts)
    starts = [*w.starts[sentence_starts(texts, w)].tolist(), len(text.encode())]
    return [text.encode()[a:b].decode() for a, b in zip(starts, starts[1:])]


def runs(parts):
    """Three sentences, or as many more on one side as make ten words."""
    n = lambda a, b: len(" ".join(parts[a:b]).split())
    for k in range(len(parts)):
        for end in range(k + 3, len(parts) + 1):
            if n(k, end) >= 10 and (end == k + 3 or n(k, end - 1) < 10 or n(k + 1, end) < 10):
                yield k, end


def expected(docs):
    seen, out = {}, {}
    for i, text in sorted(docs):
        parts = numbers(text)
        gone = set()
        for k, end in runs(parts):
            run = " ".join(" ".join(parts[k:end]).lower().split())
            if seen.setdefault(run, (i, k)) != (i, k):
                gone |= set(range(k, end))
        out[i] = "".join(p for k, p in enumerate(parts) if k not in gone)
    return out


def test_later_copies_of_a_passage_are_cut(spark):
    rng = random.Random(3)
    passages = [" ".join(sentences(rng, 4)) for _ in range(3)]
    docs = [(i, "\n".join([" ".join(sentences(rng, 3)), rng.choice(passages), " ".join(sentences(rng, 2))])) for i in range(30)]
    docs.append((40, docs[3][1]))
    docs.append((41, passages[0] + "  " + passages[0].upper()))
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], SCHEMA)
    got = {r.document.doc_id: r.text for r in without_repeats(df).collect()}
    assert got == expected(docs)
    assert sum(p in t for t in got.values() for p in passages) == 3


def test_a_long_passage_without_punctuation_is_cut(spark):
    passage = " ".join(f"w{i}" for i in range(55))
    df = spark.createDataFrame([(1, f"Own start here.\n{passage}\nOwn end.", ""), (2, f"Another one.\n{passage}\nAnd its end.", "")], SCHEMA)
    got = {r.document.doc_id: r.text for r in without_repeats(df).collect()}
    assert got == {1: f"Own start here.\n{passage}\nOwn end.", 2: "Another one.\nAnd its end."}


def test_a_passage_is_cut_wherever_in_a_sentence_it_begins(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [words(60) for _ in range(20)]
    docs = [(20 * d + k, " ".join([*words(3 + 5 * d + k % 7), *p, *words(9)])) for d in range(3) for k, p in enumerate(passages)]
    got = {r.document.doc_id: r.text.split() for r in without_repeats(spark.createDataFrame([(*d, "") for d in docs], SCHEMA)).collect()}
    for i, text in docs:
        left = len(set(got[i]) & set(passages[i % 20]))
        assert left == 60 if i < 20 else left < 24


def test_a_passage_of_very_short_lines_is_cut(spark):
    menu = "\n".join(f"dish{i}" for i in range(40))
    df = spark.createDataFrame([(1, f"Monday\n{menu}\nBye now", ""), (2, f"Our other place\n{menu}\nSee you", "")], SCHEMA)
    got = {r.document.doc_id: r.text for r in without_repeats(df).collect()}
    assert got == {1: f"Monday\n{menu}\nBye now", 2: "Our other place\nSee you"}


def test_copies_are_cut_alike_however_the_documents_are_dealt(spark):
    rng = random.Random(12)
    passage = " ".join(sentences(rng, 5))
    docs = [(i, " ".join([*sentences(rng, 2), passage, *sentences(rng, 1), *[passage] * (i % 3 == 0)])) for i in range(40)]
    rows = [(*d, "") for d in docs] + [(*d, "") for d in docs[:5]]
    rng.shuffle(rows)
    for partitions in (1, 7):
        df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
        got = [(r.document.doc_id, r.text) for r in without_repeats(df).collect()]
        assert len(got) == 45 and dict(got) == expected(docs) and len(set(got)) == 40


def test_odd_rows(spark):
    text = "One two three four. Five six seven eight. Nine ten eleven twelve."
    rows = [(1, text, None), (1, text, None), (2, None, None), (None, text, "x"), (3, "", "x"), (4, "Short. Short. Short.", "x"), (5, "Short. Short. Short.", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((str(r.document.doc_id), r.text) for r in without_repeats(df).where("text IS NOT NULL").collect())
    assert got == [("1", ""), ("1", ""), ("3", ""), ("4", rows[5][1]), ("5", rows[6][1]), ("None", text)]
    assert without_repeats(df).count() == 7
    assert without_repeats(df.limit(0)).count() == 0
    assert cut("Ä b. C d.\n E", [1]) == "Ä b. E"
