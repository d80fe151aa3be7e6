"""Sharding: every row once, gapless slots, few moves when a shard is added."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from complaintlens.llm.sharding import shard_documents, shard_of, with_slots, write_shards
from tests.conftest import sf_dir


def test_rows_are_written_once_in_random_order(spark, scratch_dir):
    rows = [(i % 700 if i % 9 else None, None if i % 50 == 0 else f"text {i % 600}", i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    placed = with_slots(write_shards(docs, f"{scratch_dir}/shards", shards=5, bucket_bytes=1000)).collect()
    assert Counter(tuple(r.document) for r in placed) == Counter(rows)
    for s in range(5):
        own = sorted((r.slot, r.document.shard) for r in placed if r.shard == s)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [i for _, i in own] != sorted(i for _, i in own)
    assert len({(r.shard, r.bucket) for r in placed}) > 10
    assert all(len({r.shard for r in placed if r.document.doc_id == i}) == 1 for i in (0, 5, None))
    assert write_shards(docs.limit(0), f"{scratch_dir}/empty").count() == 0


def test_one_more_shard_only_takes_rows(spark):
    ids = spark.range(20000).select(shard_of(F.col("id"), 24).alias("a"), shard_of(F.col("id"), 25).alias("b")).collect()
    moved = [r for r in ids if r.a != r.b]
    assert {r.b for r in moved} == {24} and 0.03 < len(moved) / len(ids) < 0.05
    assert max(Counter(r.a for r in ids).values()) < 1.2 * len(ids) / 24


def test_digests(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf_dir() + "/documents.parquet").collect()}
    got = shard_documents(spark, sf_dir()).collect()
    assert len(got) == len(texts)
    assert all(r.size == len(texts[r.doc_id].encode()) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in got)
