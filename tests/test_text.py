"""Text jobs: SQL statements, a direct MurmurHash3 implementation, and held-out accuracy."""

from __future__ import annotations

import math
import struct
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from complaintlens.operators import models, text
from complaintlens.plans import text as plans
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (plans.keyword_label, plans.KEYWORD_LABEL_SQL, False),
    (plans.tokenize, plans.TOKENS_SQL, False),
    (plans.train_test_split, plans.SPLIT_SQL, False),
    (plans.top_terms, plans.TOP_TERMS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, job, sql, ordered, sf):
    d = sf_dir(sf)
    assert_matches_sql(job(spark, d), sql, d, ordered=ordered)


def test_labels_and_tokens_edge_cases(spark):
    values = ["DEFRAUDED", "not fraud", "unauthorised", "", None]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "complaint_id string, complaint_what_happened string")
    got = [r[0] for r in df.select(text.keyword_label(text.text_or_empty())).collect()]
    assert got == [1, 1, 0, 0, 0]
    values = ["a\n\nb", " lead", "Fraud, ", "", "   ", "x y z"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "complaint_id string, complaint_what_happened string")
    got = [r["tokens"] for r in text.tokens(df).orderBy("complaint_id").collect()]
    assert got == [["a", "", "b"], ["", "lead"], ["fraud,"], [""], [], ["x y", "z"]]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit written out in plain Python, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4 :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str) -> int:
    return murmur3_32(token.encode("utf-8")) % (1 << 18)


def test_bucket_of_fraud():
    assert bucket("fraud") == 6590


def _python_tf(tokens):
    return dict(Counter(bucket(t) for t in tokens))


def test_hashing_tf_matches_direct_hash(spark):
    d = sf_dir("sf0.001")
    toks = {r["complaint_id"]: r["tokens"] for r in plans.tokenize(spark, d).where(F.col("complaint_id").isNotNull()).collect()}
    got = {r["complaint_id"]: r["tf"] for r in plans.hashing_tf(spark, d).where(F.col("complaint_id").isNotNull()).collect()}
    for cid, t in toks.items():
        assert {k: v for k, v in got[cid].items()} == {k: float(v) for k, v in _python_tf(t).items()}


def test_tf_idf_matches_direct_formula(spark):
    d = sf_dir("sf0.001")
    rows = plans.tokenize(spark, d).select("complaint_id", "tokens", text.is_training(F.col("complaint_id")).alias("train")).collect()
    train = [r for r in rows if r["train"]]
    n = len(train)
    df = Counter(b for r in train for b in set(_python_tf(r["tokens"])))
    expected = Counter()
    for r in rows:
        tf = _python_tf(r["tokens"])
        expected[(r["complaint_id"], tuple(sorted((b, round(c * math.log((n + 1) / (df[b] + 1)), 9)) for b, c in tf.items())))] += 1
    got = Counter(
        (r["complaint_id"], tuple(sorted((b, round(v, 9)) for b, v in r["tfidf"].items()))) for r in plans.tf_idf(spark, d).collect()
    )
    assert got == expected


def test_classifier_beats_majority(spark):
    report = plans.narrative_classifier_job(spark, sf_dir("sf0.01")).first()
    preds = plans.predict_narratives(spark, sf_dir("sf0.01"))
    assert preds.count() == report["test_rows"]
    majority = max(report["test_positives"], report["test_rows"] - report["test_positives"]) / report["test_rows"]
    assert report["accuracy"] >= majority
    assert report["train_rows"] + report["test_rows"] == spark.read.parquet(f"{sf_dir('sf0.01')}/complaints.parquet").count()


def test_empty_test_side_gives_null_accuracy(spark):
    rows = spark.createDataFrame([("1", "fraud", 1, True), ("2", "fine", 0, True)], "complaint_id string, text string, label int, train boolean")
    model = text.fit_classifier(rows)
    r = text.accuracy_report(rows, text.predict(model, rows)).first()
    assert (r["train_rows"], r["test_rows"], r["accuracy"]) == (2, 0, None)


def test_issue_classifier_beats_most_common_issue(spark):
    out = plans.issue_classifier(spark, sf_dir("sf0.01"))
    rows = out.collect()
    counts = Counter(r["issue"] for r in rows)
    acc = sum(r["issue"] == r["predicted_issue"] for r in rows) / len(rows)
    assert acc > 1.5 * max(counts.values()) / len(rows)


def test_topic_clusters_cover_every_narrative(spark):
    d = sf_dir("sf0.001")
    clusters = plans.narrative_topic_clusters(spark, d).collect()
    with_text = spark.read.parquet(f"{d}/complaints.parquet").where(F.length(F.trim("complaint_what_happened")) > 0).count()
    assert sum(r["size"] for r in clusters) == with_text
    assert all(0 < len(r["top_terms"]) <= 10 for r in clusters)


def test_stop_words_are_dropped_in_order(spark):
    d = sf_dir("sf0.001")
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    expected = Counter((r["complaint_id"], tuple(t for t in r["tokens"] if t not in stop)) for r in plans.tokenize(spark, d).collect())
    got = Counter((r["complaint_id"], tuple(r["tokens"])) for r in plans.remove_stop_words(spark, d).collect())
    assert got == expected and sum(map(len, got)) > 0


def test_cross_validation_equals_fits_by_hand(spark):
    df = spark.read.parquet(f"{sf_dir('sf0.001')}/complaints.parquet")
    (got,) = models.cross_validate_classifier(spark, df, reg_params=(0.01,), max_iters=(3,)).collect()
    rows = text.labelled(df).where("train").withColumn("fold", F.pmod(F.xxhash64(F.lit(42), "complaint_id"), F.lit(3)))
    shares = []
    for fold in range(3):
        model = text.classifier_pipeline(3, 0.01).fit(rows.where(F.col("fold") != fold))
        right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        shares.append(model.transform(rows.where(F.col("fold") == fold)).agg(right).first()[0])
    assert (got["reg_param"], got["max_iter"], got["folds"]) == (0.01, 3, 3)
    assert math.isclose(got["mean_accuracy"], sum(shares) / 3, abs_tol=1e-6)


def test_jobs_without_training_rows(spark, scratch_dir):
    df = spark.read.parquet(f"{sf_dir('sf0.001')}/complaints.parquet")
    test_side = df.where(~text.is_training(F.col("complaint_id")))
    for name, rows in {"empty": df.limit(0), "test": test_side}.items():
        rows.write.parquet(f"{scratch_dir}/{name}/complaints.parquet")
        folder, n = f"{scratch_dir}/{name}", rows.count()
        assert {v for r in plans.tf_idf(spark, folder).collect() for v in r["tfidf"].values()} <= {0.0}
        assert plans.tf_idf(spark, folder).count() == plans.predict_narratives(spark, folder).count() == n
        report = plans.narrative_classifier_job(spark, folder).first()
        assert (report["train_rows"], report["test_rows"]) == (0, n) and (report["accuracy"] is None) == (n == 0)
        assert (plans.issue_classifier(spark, folder).count() > 0) == (n > 0)
        assert plans.classifier_cross_validation(spark, folder).count() == 0
    assert plans.narrative_topic_clusters(spark, f"{scratch_dir}/empty").count() == 0


def test_keywords_are_a_parameter(spark):
    d = sf_dir("sf0.001")
    assert plans.keyword_label(spark, d, ("",)).where("label = 0").count() == 0
