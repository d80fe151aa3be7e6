"""Joins with few matches: the same rows as a plain join, with little of the large side shuffled."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from complaintlens.llm.exchange import join_few
from complaintlens.llm.jaccard_join import one_of_each_group
from complaintlens.llm.passages import cut_texts
from complaintlens.llm.work import stored


def shuffle_files(spark):
    dirs = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {p: p.stat().st_size for d in dirs for p in Path(d.getPath()).glob("*/shuffle_*.data")}


@pytest.fixture()
def no_small_tables(spark):
    """Joins as with large tables, which Spark never broadcasts by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("n", [0, 1, 7000])
def test_join_few_is_a_left_join(spark, n):
    rows = spark.range(-3000, 20000).select(F.when(F.col("id") % 1000 != 1, F.col("id")).alias("a"), F.lit("x").alias("text"))
    few = stored(spark.range(n).select((F.col("id") * 3 - 2000).alias("b"), F.col("id").alias("value")).unionByName(spark.sql("select 4L b, -1L value").limit(n)), "few")
    got = join_few(rows, few, F.col("a") == F.col("b"), F.xxhash64("a"), F.xxhash64("b"))
    plain = rows.join(few, F.col("a") == F.col("b"), "left")
    assert got.columns == plain.columns
    assert got.exceptAll(plain).count() == plain.exceptAll(got).count() == 0


@pytest.mark.parametrize("stage, left", [(cut_texts, 300), (one_of_each_group, 299)])
def test_texts_that_stay_are_not_shuffled(spark, no_small_tables, stage, left):
    rng = random.Random(5)
    texts = [" ".join(f"{rng.getrandbits(160):040x}" for _ in range(500)) for _ in range(299)]
    docs = stored(spark.createDataFrame([*enumerate(texts), (299, texts[0])], "doc_id long, text string"), "documents")
    before = shuffle_files(spark)
    out = stage(docs)
    assert stored(out, "kept").count() == left
    new = sum(size for p, size in shuffle_files(spark).items() if p not in before)
    assert new < 0.5 * sum(map(len, texts))
