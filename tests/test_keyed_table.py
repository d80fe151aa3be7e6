"""Updates of a keyed table: folded rows, untouched parts, replays and interrupted updates."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlens.sources.keyed_table import KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()), T.StructField("at", T.LongType())])


def table(folder, parts=8):
    return KeyedTable(f"{folder}/t", SCHEMA, "k", lambda: [F.max_by("v", "at").alias("v"), F.max("at").alias("at")], parts)


def rows(t, spark):
    return {(r.k, r.v, r.at) for r in t.read(spark).collect()}


def test_updates_fold_and_touch_only_their_parts(spark, scratch_dir):
    t = table(scratch_dir)
    assert rows(t, spark) == set()
    first = [(f"k{i}", "old", 5) for i in range(200)]
    t.upsert(spark.createDataFrame(first, SCHEMA), 0)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch_dir}/t/data/**/*.parquet", recursive=True)}
    restarted = table(scratch_dir)
    restarted.upsert(spark.createDataFrame([("k1", "new", 9), ("k1", "older", 7), (None, "no key", 1), ("k2", "late", 1)], SCHEMA), 3)
    expected = set(first) - {("k1", "old", 5)} | {("k1", "new", 9), (None, "no key", 1)}
    assert rows(restarted, spark) == expected
    assert all(os.stat(f).st_mtime_ns == at for f, at in before.items())
    used = restarted.versions(spark)
    assert len(used) == 8 and 0 < list(used.values()).count(3) <= 3
    restarted.upsert(spark.createDataFrame([], SCHEMA), 4)
    assert rows(restarted, spark) == expected


def test_an_update_made_again_replaces_itself(spark, scratch_dir):
    t = table(scratch_dir, 2)
    t.upsert(spark.createDataFrame([("a", "1", 1), ("b", "1", 1)], SCHEMA), 0)
    t.upsert(spark.createDataFrame([("a", "wrong", 8)], SCHEMA), 1)
    t.upsert(spark.createDataFrame([("a", "2", 2)], SCHEMA), 1)
    assert rows(t, spark) == {("a", "2", 2), ("b", "1", 1)}
    # Made up for the test: an update that stopped before its versions were complete.
    os.makedirs(f"{scratch_dir}/t/versions/2")
    assert rows(t, spark) == {("a", "2", 2), ("b", "1", 1)}


def test_replaced_parts_of_this_run_are_deleted_later(spark, scratch_dir):
    t = table(scratch_dir, 1)
    for n in range(5):
        t.upsert(spark.createDataFrame([("a", str(n), n)], SCHEMA), n)
    assert rows(t, spark) == {("a", "4", 4)}
    assert len(glob.glob(f"{scratch_dir}/t/data/version=*/part=0")) == 2
