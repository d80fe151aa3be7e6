"""The corpus pipeline on built documents, and cleaning up of intermediate tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from complaintlens.llm.work import stored, stored_alone


def test_stages_keep_clean_documents_and_catch_the_rest(spark, scratch_dir):
    rng = random.Random(8)

    def prose(n):
        return " ".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(9)) + "." for _ in range(n))

    shared, question = prose(7), prose(4)
    clean = [prose(12) for _ in range(30)]
    rows = list(enumerate(clean))
    rows += [(100, clean[0]), (101, clean[1] + " extra"), (102, prose(6) + "\n" + shared), (103, prose(6) + "\n" + shared), (104, prose(5) + " " + question), (105, "too short"), (106, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(30), 102, 103}
    assert shared in left[102].text and shared not in left[103].text and left[103].n_chars == len(left[103].text)
    assert all(left[i].text == t for i, t in enumerate(clean))
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(left)


def test_tables_on_the_way_are_deleted(spark):
    inner = []

    def make():
        inner.append(stored(spark.range(5), "inner"))
        return inner[0].selectExpr("id * 2 AS id")

    out = stored_alone(make, "outer")
    assert sorted(r.id for r in out.collect()) == [0, 2, 4, 6, 8]
    assert not any(os.path.exists(f.removeprefix("file://")) for f in inner[0].inputFiles())
