"""Similarity join against a comparison of all pairs, on texts built with edits, copies and shared passages."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from complaintlens.llm import jaccard_join
from complaintlens.llm.jaccard_join import link, linked_classes, occurrence_search, one_of_each_group, similar_groups
from tests.conftest import stored_bytes

SCHEMA = "doc_id long, text string, n string, class string"


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def components(docs):
    sets = [shingles(t) for _, t in docs]
    of = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 80 * len(a | sets[j]):
                old, new = of[i], of[j]
                of = [new if x == old else x for x in of]
    return {frozenset(docs[k][0] for k in range(len(docs)) if of[k] == g) for g in of}


def corpus():
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    common = text(40)
    docs = []
    for _ in range(25):
        base = text(rng.choice([3, 8, 60, 150])) + (common if rng.random() < 0.5 else [])
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            docs.append((len(docs), " ".join(copy)))
    return docs + [(900, docs[5][1].upper()), (901, ""), (902, " \n"), (903, None), (904, "one two"), (905, "one  Two")]


@pytest.mark.parametrize("part_shingles", [8_000_000, 400])
def test_groups_equal_all_pairs(spark, part_shingles):
    docs = corpus()
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    found = similar_groups(df, part_shingles=part_shingles).groupBy(F.coalesce(F.col("group").cast("string"), F.concat(F.lit("alone"), "doc_id"))).agg(F.collect_list("doc_id").alias("ids"))
    assert {frozenset(r.ids) for r in found.collect()} == components(docs)


def test_occurrence_search_counts_lists():
    rng = random.Random(2)
    lists = [np.array(sorted(rng.sample(range(60), rng.choice([2, 5, 40])))) for _ in range(25)]
    counts = {k: sum(k in x for x in lists) for k in range(60)}
    for least in (1, 5, 9, 12):
        assert occurrence_search(lists, least) == {k: c for k, c in counts.items() if c >= least}


def test_occurrence_search_probes_long_lists_and_takes_a_least_number_each():
    rng = random.Random(3)
    lists = [np.array(sorted(rng.sample(range(9000), size))) for size in (5, 900, 3000, 4500, 6000, 8000)]
    counts = np.bincount(np.concatenate(lists), minlength=9000)
    each = np.array([rng.choice([2, 3, 4, 5]) for _ in range(9000)])
    for least in (2, 4, each, each - 3):
        assert occurrence_search(lists, least) == {k: counts[k] for k in range(9000) if counts[k] >= np.broadcast_to(least, 9000)[k]}


def test_searches_among_edited_copies_read_their_edits(monkeypatch):
    """Most copies have too many edits to be linked, so each is searched for; the words that all share are not read each time."""
    rng = random.Random(4)
    sets = []
    for i in range(300):
        lost = rng.sample(range(400), rng.choice([4, 60, 70]))
        sets.append(np.array(sorted(set(range(400)) - set(lost)) + [1000 * (i + 1) + x for x in range(len(lost))]))
    read = []
    search = occurrence_search
    monkeypatch.setattr(jaccard_join, "occurrence_search", lambda lists, least: read.append(sum(map(len, lists))) or search(lists, least))
    groups = link(sets, np.arange(300), np.ones(300, bool))
    linked = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    hub = next(i for i in range(300) if len(sets[i]) and np.count_nonzero(sets[i] < 400) == 396)
    assert all((groups[i] == groups[hub]) == linked(sets[i], sets[hub]) for i in range(300))
    assert len(read) > 100 and max(read) < 300 * 400 / 10


def test_shingles_of_all_classes_are_compared_in_a_few_long_rows(spark):
    rng = random.Random(6)
    sets = {c: rng.sample(range(-4000, 4000), rng.choice([1, 30, 200])) for c in range(-30, 30)}
    sets |= {100 + k: [x + 10_000 * k for x in range(50 - k)] + list(range(k)) for k in range(1, 20)}
    counts = Counter(x for s in sets.values() for x in s)
    df = spark.createDataFrame(list(sets.items()), "class long, shingles array<long>")

    shared = {c: sum(counts[x] > 1 for x in s) for c, s in sets.items()}
    assert {r["class"]: r.shared for r in jaccard_join._sharing(df, "shingles").collect()} == {c: n for c, n in shared.items() if n}

    first = {(c, x) for c, s in sets.items() for x in sorted(s, key=lambda x: (counts[x] > 1, counts[x], x))[: len(s) - jaccard_join.least_overlap(len(s)) + 1] if counts[x] > 1}
    assert {(r["class"], r.shingle) for r in jaccard_join._rarest(df).collect()} == first

    twice = df.unionByName(df)
    assert sorted(jaccard_join._sharing(twice, "shingles").collect()) == sorted(jaccard_join._sharing(df, "shingles").collect())
    assert sorted(jaccard_join._rarest(twice).collect()) == sorted(jaccard_join._rarest(df).collect())

    entries = jaccard_join._shared(df, "shingles", 4)
    assert entries.count() <= 4 * 4 < sum(shared.values()) == entries.agg(F.sum(F.size("class"))).first()[0]


def test_chains_are_followed_outside_the_largest_group():
    sets = [np.arange(i, i + 100) for i in (0, 5, 10, 200, 205, 210, 215, 500)]
    groups = link(sets, np.arange(8), np.ones(8, bool))
    assert [set(np.flatnonzero(groups == g)) for g in dict.fromkeys(groups.tolist())] == [{0, 1, 2}, {3, 4, 5, 6}, {7}]


def test_two_clusters_with_one_link_between_parts_are_one_group(spark):
    """Both clusters of a block lie in both of its parts; the only link between them goes from one part to the other."""
    hashed = spark.range(6000).select("id", F.pmod(F.xxhash64("id"), F.lit(2)).alias("part"), (F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(100)) == 0).alias("everywhere"))
    places = {}
    for r in hashed.collect():
        places.setdefault("everywhere" if r.everywhere else r.part, []).append(r.id)
    rows, blocks = [], []
    for block in range(12):
        # Sets of 300 are linked up to a distance of 33: only 20 and 53 link the clusters.
        at = {20: 1, 53: 0, 0: "everywhere", 60: "everywhere"}
        ids = {k: places[at.get(k, k % 2)].pop() for k in [*range(21), *range(53, 68)]}
        blocks.append(sorted(ids.values()))
        rows += [(i, [1000 * block + k + x for x in range(300)]) for k, i in ids.items()]
    sets = spark.createDataFrame(rows, "class long, shingles array<long>")
    found = linked_classes(sets, part_shingles=36 * 150).groupBy("group").agg(F.sort_array(F.collect_list("class")).alias("ids")).collect()
    assert sorted(r.ids for r in found) == sorted(blocks)


def test_shingles_of_the_first_filter_are_gone_when_links_are_searched(spark, monkeypatch):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(1000)), "x", "y") for i in range(200)], SCHEMA)
    before, during = stored_bytes(spark), []
    search = linked_classes
    monkeypatch.setattr(jaccard_join, "linked_classes", lambda *a: during.append(stored_bytes(spark) - before) or search(*a))
    assert similar_groups(docs).select("group").distinct().count() == 200
    # A fifth of 200,000 hashes of eight bytes would be 320,000.
    assert during[0] < 100_000


def test_full_sets_are_the_same_if_many_are_wanted(spark):
    rows = [(None if i % 7 == 0 else i % 30, " ".join(f"w{i * k % 97}" for k in range(20 + i)), i) for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, class long").withColumn("text_hash", F.xxhash64("text"))
    wanted = docs.where("class % 3 = 0").select("class", F.col("doc_id").alias("id"), F.col("text_hash").alias("h")).distinct()
    few, many = ({(r["class"], *r.shingles) for r in jaccard_join._full_sets(docs.drop("class"), wanted, n).collect()} for n in (100, 0))
    assert few == many and len(few) == 20


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text), (2, text + " more"), (2, "other words here"), (None, "no id at all"), (5, None), (6, None), (7, text), (7, text)]
    df = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    kept = one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted((str(r.doc_id), str(r.text)[:5]) for r in kept.collect()) == [("2", "other"), ("2", "w0 w1"), ("5", "None"), ("6", "None"), ("None", "no id")]
    assert one_of_each_group(df.limit(0)).count() == 0
