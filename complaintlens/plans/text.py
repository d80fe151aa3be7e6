"""Narrative text jobs: labels, tokens, hashed features, the split, models and term reports.

The ``*_SQL`` constants state results in DuckDB SQL over a view named
``complaints`` where plain SQL can; hashed features and fitted models are
checked in the tests against a direct implementation and held-out accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import models, text
from complaintlens.sources.tables import complaints as _complaints
from complaintlens.sources.tables import spread


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored complaints, spread over the cores for per-row text work."""
    return spread(_complaints(spark, data_dir))


def keyword_label(spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = text.FRAUD_KEYWORDS) -> DataFrame:
    """complaint_id and 1 if the narrative holds one of the keywords, else 0."""
    return complaints(spark, data_dir).select("complaint_id", text.keyword_label(text.text_or_empty(), keywords).alias("label"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokens(complaints(spark, data_dir)).select("complaint_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """complaint_id and the narrative's tokens without standard English stop words."""
    toks = text.tokens(complaints(spark, data_dir)).select("complaint_id", "tokens")
    return text.stop_words_remover("tokens", "filtered").transform(toks).select("complaint_id", F.col("filtered").alias("tokens"))


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = text.term_frequencies(complaints(spark, data_dir))
    return tf.select("complaint_id", text.sparse_to_map("tf").alias("tf"))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts weighted by IDF fitted on the training rows; every row is weighted."""
    return text.tf_idf(complaints(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = complaints(spark, data_dir).groupBy("complaint_id").agg(F.count(F.lit(1)).alias("rows"))
    side = F.when(text.is_training(F.col("complaint_id")), "train").otherwise("test")
    return counted.select("complaint_id", "rows", side.alias("split"))


def predict_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = text.labelled(complaints(spark, data_dir))
    return text.predict(text.fit_classifier(rows), rows)


def narrative_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, fit on the 70 % side, score the rest and report held-out accuracy."""
    rows = text.labelled(complaints(spark, data_dir))
    model = text.fit_classifier(rows)
    return text.accuracy_report(rows, text.predict(model, rows))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_terms(complaints(spark, data_dir), 100)


def classifier_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cross_validate_classifier(spark, complaints(spark, data_dir))


def issue_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.issue_classifier(complaints(spark, data_dir))


def narrative_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.topic_clusters(complaints(spark, data_dir))


KEYWORD_LABEL_SQL = """
SELECT complaint_id,
       CAST(contains(lower(coalesce(complaint_what_happened, '')), 'fraud')
            OR contains(lower(coalesce(complaint_what_happened, '')), 'unauthorized') AS INTEGER) AS label
FROM complaints
"""

# Lower-case, split at each of space, tab, newline, vertical tab, form feed and carriage return,
# dropping trailing empty tokens ('' alone gives ['']).
TOKENS_SQL = r"""
SELECT complaint_id,
       CASE WHEN coalesce(complaint_what_happened, '') = '' THEN ['']
            WHEN rtrim(lower(complaint_what_happened), e' \t\n\x0B\f\r') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(rtrim(lower(complaint_what_happened), e' \t\n\x0B\f\r'), '[ \t\n\x0B\f\r]') END AS tokens
FROM complaints
"""

SPLIT_SQL = """
SELECT complaint_id, count(*) AS rows,
       CASE WHEN CAST(('0x' || substr(md5('42:' || coalesce(complaint_id, '')), 1, 8)) AS UBIGINT) % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM complaints GROUP BY complaint_id
"""

TOP_TERMS_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS rid, complaint_what_happened AS x FROM complaints WHERE has_narrative),
t AS (SELECT rid, unnest(string_split_regex(lower(coalesce(x, '')), '[ \t\n\x0B\f\r]')) AS token FROM d),
c AS (SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS documents FROM t WHERE token <> '' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences, documents
FROM c ORDER BY occurrences DESC, token LIMIT 100
"""
