"""Further narrative models: issue prediction, topic clusters and tuning by cross-validation.

All fits use Spark ML estimators on hashed term features, so model state
is a fixed-size vector per class or cluster, never a vocabulary gathered
on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.operators.reports import text_has_content
from complaintlens.operators.text import (
    TEXT,
    classifier_pipeline,
    hashing_tf,
    is_training,
    labelled,
    stop_words_remover,
    text_or_empty,
    tokenizer,
)

#: Added to each word bucket's count. There are 262,144 buckets, so a count of one each would outweigh the words themselves.
SMOOTHING = 0.001


def issue_rows(df: DataFrame) -> DataFrame:
    """Rows with narrative text and a known issue: id, text, issue and split side."""
    return df.where(text_has_content(F.col(TEXT)) & F.col("issue").isNotNull()).select(
        "complaint_id", F.col(TEXT).alias("text"), "issue", is_training(F.col("complaint_id")).alias("train")
    )


def fit_issue_model(rows: DataFrame, smoothing: float = SMOOTHING) -> PipelineModel | None:
    """A model that turns ``text`` into ``predicted_issue``, fitted on ``issue_rows``; without rows there is none."""
    if rows.isEmpty():
        return None
    indexer = StringIndexer(inputCol="issue", outputCol="label", handleInvalid="keep").fit(rows)
    pipeline = Pipeline(
        stages=[
            tokenizer("text", "tokens"),
            stop_words_remover("tokens", "filtered"),
            hashing_tf("filtered", "features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    labels = IndexToString(inputCol="prediction", outputCol="predicted_issue", labels=indexer.labels)
    return PipelineModel([*pipeline.fit(indexer.transform(rows)).stages, labels])


def issue_classifier(df: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Predict each test row's issue from its narrative with multinomial naive Bayes.

    Naive Bayes is fitted in one aggregation pass over the training rows;
    the label index is learnt from training issues only, so predictions are
    always issues seen in training. Without training rows they are null.
    """
    rows = issue_rows(df)
    model = fit_issue_model(rows.where("train"), smoothing)
    if model is None:
        return rows.select("complaint_id", "issue", F.lit(None).cast("string").alias("predicted_issue"))
    return model.transform(rows.where(~F.col("train"))).select("complaint_id", "issue", "predicted_issue")


def topic_clusters(
    df: DataFrame, k: int = 8, top_n: int = 10, seed: int = 42, max_iter: int = 20, num_features: int = 1 << 16
) -> DataFrame:
    """Cluster narratives by their L2-normalised TF-IDF vectors with k-means.

    Returns one row per cluster: its size and its ``top_n`` most frequent
    non-stop-word tokens. Top terms come from an aggregation over (cluster,
    token) pairs of the assigned rows, so no vocabulary is collected. The
    hashed space is smaller than the classifier's: k-means keeps k dense
    centers of that size and ships them to every task each iteration. Without
    narratives there are no clusters.
    """
    rows = df.where(text_has_content(F.col(TEXT))).select(text_or_empty().alias("text"))
    if rows.isEmpty():
        return df.sparkSession.createDataFrame([], "cluster int, size long, top_terms array<string>")
    features = Pipeline(
        stages=[
            tokenizer("text", "tokens"),
            stop_words_remover("tokens", "filtered"),
            hashing_tf("filtered", "tf", num_features),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0),
            Normalizer(inputCol="tfidf", outputCol="features"),
        ]
    ).fit(rows)
    vectors = features.transform(rows).select("filtered", "features")
    assigned = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors).transform(vectors)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    terms = (
        assigned.select("cluster", F.explode_outer(F.filter("filtered", lambda t: t != "")).alias("token"))
        .where(F.col("token").isNotNull())
        .groupBy("cluster", "token")
        .count()
    )
    w = Window.partitionBy("cluster").orderBy(F.col("count").desc(), F.col("token").asc())
    top = (
        terms.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= top_n)
        .groupBy("cluster")
        .agg(F.sort_array(F.collect_list(F.struct("r", "token"))).alias("t"))
        .select("cluster", F.transform("t", lambda x: x["token"]).alias("top_terms"))
    )
    return sizes.join(top, "cluster", "left").select(F.col("cluster").cast("int"), "size", "top_terms")


def cross_validate_classifier(
    spark: SparkSession,
    df: DataFrame,
    reg_params: tuple[float, ...] = (0.001, 0.01, 0.1),
    max_iters: tuple[int, ...] = (10, 20),
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Mean k-fold accuracy of the fraud-keyword classifier per (regParam, maxIter) on the training split.

    A row's fold follows from its complaint id, so copies of one complaint
    never lie on both sides; rows without an id share a fold. Only the grid's
    few metrics reach the driver; the folds are fitted with Spark ML on the
    executors. There are no results if a fold is empty.
    """
    rows = labelled(df).where("train")
    # Tokens and hashed counts do not depend on the fold, so they are
    # computed once; each fold fits only the IDF weights and the model.
    full = classifier_pipeline()
    featurize = Pipeline(stages=full.getStages()[:3])
    fold = F.pmod(F.xxhash64(F.lit(seed), "complaint_id"), F.lit(folds)).cast("int")
    features = featurize.fit(rows).transform(rows).select("label", "raw_features", fold.alias("fold"))
    schema = "reg_param double, max_iter int, mean_accuracy double, folds int"
    if features.select("fold").distinct().count() < folds:
        return spark.createDataFrame([], schema)
    idf, lr = full.getStages()[3:]
    pipeline = Pipeline(stages=[idf, lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(lr.maxIter, list(max_iters)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    cv = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds, foldCol="fold", parallelism=len(grid)
    )
    model = cv.fit(features)
    out = [
        (float(m[lr.regParam]), int(m[lr.maxIter]), float(a), folds)
        for m, a in zip(grid, model.avgMetrics)
    ]
    return spark.createDataFrame(out, schema)
