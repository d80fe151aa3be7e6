"""Narrative text features and the fraud-keyword classifier.

Everything runs on Spark ML's JVM transformers: ``Tokenizer`` (lower-case,
split at each ASCII white-space character), ``StopWordsRemover`` (the
standard English list, ignoring case), ``HashingTF`` (MurmurHash3 x86
32-bit, seed 42, 2^18 buckets), ``IDF`` and ``LogisticRegression``. Labels
and the train/test split are plain column expressions, so they stay inside
whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT = "complaint_what_happened"
NUM_FEATURES = 1 << 18
FRAUD_KEYWORDS = ("fraud", "unauthorized")
SPLIT_SEED = 42
TRAIN_PERCENT = 70


def text_or_empty(text: str = TEXT) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def keyword_label(text: Column, keywords: tuple[str, ...] = FRAUD_KEYWORDS) -> Column:
    """1 when the lower-cased text contains any keyword as a substring, else 0."""
    lowered = F.lower(text)
    hit = F.lit(False)
    for k in keywords:
        hit = hit | lowered.contains(k.lower())
    return hit.cast("int")


def is_training(key: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """Reproducible split keyed on the id: the first 8 hex digits of md5('<seed>:' || id), mod 100.

    Rows with the same id always land on the same side, whatever the
    partitioning or the number of runs.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key, F.lit(""))))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket < train_percent


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False, locale="en_US")


def hashing_tf(input_col: str = "filtered", output_col: str = "raw_features", num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def tokens(df: DataFrame, text: str = TEXT) -> DataFrame:
    """``tokens`` of each row's narrative (NULL read as '')."""
    return tokenizer().transform(df.withColumn("text", text_or_empty(text))).drop("text")


def sparse_to_map(vector_col: str) -> Column:
    """A sparse ML vector as ``map<int, double>`` of its stored entries (explicit zeros kept)."""
    entries = F.unwrap_udt(vector_col)
    return F.map_from_arrays(entries["indices"], entries["values"])


def term_frequencies(df: DataFrame, text: str = TEXT, num_features: int = NUM_FEATURES) -> DataFrame:
    """``tf`` vector: counts of every token (empty ones included) in hashed buckets."""
    return hashing_tf("tokens", "tf", num_features).transform(tokens(df, text))


def fit_idf(train: DataFrame, input_col: str = "tf", output_col: str = "tfidf"):
    """IDF weights ln((n + 1) / (df + 1)) fitted on the training rows only."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0).fit(train)


def tf_idf(df: DataFrame) -> DataFrame:
    """complaint_id and ``tfidf``, the narrative's term counts weighted by IDF fitted on the training rows.

    Without training rows every weight is ln(1 / 1), which is 0.
    """
    tf = term_frequencies(df).select("complaint_id", "tf", is_training(F.col("complaint_id")).alias("train"))
    train = tf.where("train")
    if train.isEmpty():
        return tf.select("complaint_id", F.transform_values(sparse_to_map("tf"), lambda bucket, count: F.lit(0.0)).alias("tfidf"))
    return fit_idf(train).transform(tf).select("complaint_id", sparse_to_map("tfidf").alias("tfidf"))


def classifier_pipeline(max_iter: int = 10, reg_param: float = 0.001, num_features: int = NUM_FEATURES) -> Pipeline:
    """Tokenize, drop stop words, hash, weight by IDF, then logistic regression on ``label``."""
    return Pipeline(
        stages=[
            tokenizer("text", "tokens"),
            stop_words_remover("tokens", "filtered"),
            hashing_tf("filtered", "raw_features", num_features),
            IDF(inputCol="raw_features", outputCol="features", minDocFreq=0),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param),
        ]
    )


def labelled(df: DataFrame, keywords: tuple[str, ...] = FRAUD_KEYWORDS) -> DataFrame:
    """Narrow rows for training: id, text ('' for NULL), keyword label and split side."""
    return df.select(
        "complaint_id",
        text_or_empty().alias("text"),
        keyword_label(text_or_empty(), keywords).alias("label"),
        is_training(F.col("complaint_id")).alias("train"),
    )


def fit_classifier(rows: DataFrame, max_iter: int = 10, reg_param: float = 0.001) -> PipelineModel | None:
    """Fit the pipeline on the training side of ``labelled`` rows; without such rows there is no model."""
    train = rows.where("train")
    return None if train.isEmpty() else classifier_pipeline(max_iter, reg_param).fit(train)


def predict(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """complaint_id, label and prediction for the test side of ``labelled`` rows; without a model the prediction is 0."""
    test = rows.where(~F.col("train"))
    scored = test.withColumn("prediction", F.lit(0.0)) if model is None else model.transform(test)
    return scored.select("complaint_id", "label", "prediction")


def accuracy_report(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: train_rows, test_rows, test_positives and held-out accuracy (NULL without test rows)."""
    train_rows = rows.agg(F.count_if("train")).scalar()
    scored = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("label") == 1).alias("test_positives"),
        F.try_divide(F.count_if(F.col("label") == F.col("prediction")), F.count(F.lit(1))).alias("accuracy"),
    )
    return scored.select(train_rows.alias("train_rows"), "test_rows", "test_positives", "accuracy")


def top_terms(df: DataFrame, n: int = 100, text: str = TEXT, flag: str = "has_narrative") -> DataFrame:
    """The ``n`` tokens with most occurrences in flagged narratives, with their document counts.

    Each row emits every token occurrence tagged 0 and each distinct token
    tagged 1, in one explode; one aggregation then yields occurrences and
    documents, partially aggregated on every task so frequent words such as
    'the' never concentrate on one reducer. Ranking needs only the top ``n``.
    """
    toks = tokens(df.where(F.col(flag)), text).select(F.filter("tokens", lambda t: t != "").alias("t"))
    tagged = F.concat(
        F.transform("t", lambda x: F.struct(x.alias("token"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct("t"), lambda x: F.struct(x.alias("token"), F.lit(1).alias("doc"))),
    )
    # explode_outer plus a NULL test: a plain explode would let the optimizer
    # infer a non-empty filter and push the tokenizing below the spread.
    counted = (
        toks.select(F.explode_outer(tagged).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy(F.col("e.token").alias("token"))
        .agg(F.count_if(F.col("e.doc") == 0).alias("occurrences"), F.count_if(F.col("e.doc") == 1).alias("documents"))
    )
    top = counted.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())).cast("int")
    return top.select(rank.alias("rank"), "token", "occurrences", "documents")
