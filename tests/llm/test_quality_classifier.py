"""Quality classifier: array traversal against Spark's own predictions, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from complaintlens.llm.quality_classifier import FEATURES, features_of, flatten, is_held_out, score, score_documents, train, with_features
from tests.conftest import sf_dir


def test_flat_trees_score_like_the_model(spark):
    rng = random.Random(1)
    rows = [([rng.random(), rng.random()], 0.0) for _ in range(400)]
    rows = [(x, float(x[0] + x[1] ** 2 > 0.9)) for x, _ in rows]
    df = spark.createDataFrame(rows, "features array<float>, label double").select(array_to_vector("features").alias("features"), "label")
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(df)
    expected = [r.p[1] for r in model.transform(df).select(vector_to_array("probability").alias("p")).collect()]
    assert np.allclose(flatten(model).probability(np.array([x for x, _ in rows], np.float32)), expected)


def test_held_out_accuracy(spark):
    scored = score_documents(spark, sf_dir("sf0.01")).join(spark.read.parquet(sf_dir("sf0.01") + "/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.93 * len(scored)


def test_odd_texts_and_tables(spark):
    assert not features_of(pa.array([None, "", "  "], pa.string()))[:2].any()
    x = dict(zip(FEATURES, features_of(pa.array(["x", "AB cd\nAB cd AB cd"]))[1].tolist()))
    assert round(x["upper"] * 17) == 6 and round(x["distinct_words"] * 6) == 2 and round(x["repeated_triples"] * 4) == 2
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (None, "some text", 1)], "doc_id long, text string, score int")
    featured = with_features(docs)
    assert [r.score for r in score(featured, train(featured.limit(0).selectExpr("features", "1 AS label"))).collect()] == [0.5] * 3
    assert score(featured.limit(0), train(featured.selectExpr("features", "1 AS label"))).count() == 0
    assert featured.where(is_held_out(featured.doc_id)).count() in (0, 2)
