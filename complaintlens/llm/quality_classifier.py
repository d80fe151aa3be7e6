"""Quality scores from gradient-boosted trees over document statistics.

The trees are grown by Spark's histogram-based GBTClassifier on the labelled
documents. For scoring they are laid out as flat arrays, and numpy moves all
documents of a batch through one level of all trees at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.words import slices, text_bytes, words_of
from complaintlens.llm.work import stored
from complaintlens.sources.tables import read_table

#: Byte classes whose share of a text is a feature.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence": b".?",
    "comma": b",;:",
    "exclaim": b"!",
    "symbol": b"#*$%&|<>=+~^_\\@{}[]",
    "line": b"\n",
    "blank": b" \t",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = [*CLASSES, "log_words", "word_length", "long_words", "distinct_words", "repeated_triples"]


def features_of(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null or empty text has zeros."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    out = np.zeros((len(offsets) - 1, len(FEATURES)), np.float32)
    if not len(data):
        return out
    text = np.repeat(np.arange(len(out)), np.diff(offsets))
    kinds = np.zeros(256, np.int64)
    for k, chars in enumerate(CLASSES.values(), 1):
        kinds[list(chars)] = k
    width = len(CLASSES) + 1
    counts = np.bincount(text * width + kinds[data], minlength=len(out) * width).reshape(len(out), width)
    out[:, : len(CLASSES)] = counts[:, 1:] / size[:, None]
    w = words_of(texts)
    n, of = w.counts, w.text_of
    each = np.maximum(n, 1)
    length = w.ends - w.starts

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        keyed = np.unique((hashes >> np.uint64(24)) | (of.astype(np.uint64) << np.uint64(40)))
        return np.bincount((keyed >> np.uint64(40)).astype(np.int64), minlength=len(n))

    triples = w.hashes[:-2] ^ (w.hashes[1:-1] << np.uint64(1)) ^ (w.hashes[2:] << np.uint64(2))
    inside = of[:-2] == of[2:]
    runs = np.maximum(n - 2, 0)
    columns = [
        np.log1p(n),
        np.bincount(of, length, len(n)) / each,
        np.bincount(of, length > 12, len(n)) / each,
        distinct(w.hashes, of) / each,
        1 - distinct(triples[inside], of[:-2][inside]) / np.maximum(runs, 1) * (runs > 0) - (runs == 0),
    ]
    out[:, len(CLASSES) :] = np.stack(columns, axis=1)
    return out


def with_features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the features of its whole text, one row for each row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = features_of(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "features"])

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(compute, "doc_id long, features array<float>")


@dataclass
class Forest:
    """Trees of one depth as arrays of (tree, node): the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        node = np.zeros((len(x), len(self.feature)), np.int64)
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-2 * self.value[trees, node].sum(axis=1)))


def flatten(model: GBTClassificationModel) -> Forest:
    """The model's trees as arrays. A leaf above the last level is repeated down to it, so every path has the same length."""
    depth = max(t.depth for t in model.trees)
    shape = (len(model.trees), 2 ** (depth + 1) - 1)
    forest = Forest(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape), depth)
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        waiting = [(0, 0, tree._call_java("rootNode"))]
        while waiting:
            at, level, node = waiting.pop()
            inner = node.getClass().getSimpleName() == "InternalNode"
            if inner:
                forest.feature[t, at], forest.threshold[t, at] = node.split().featureIndex(), node.split().threshold()
            else:
                forest.value[t, at] = weight * node.prediction()
            if level < depth:
                waiting += [(2 * at + 1, level + 1, node.leftChild() if inner else node), (2 * at + 2, level + 1, node.rightChild() if inner else node)]
    return forest


def train(labelled: DataFrame, trees: int = 20, depth: int = 4, seed: int = 7) -> Forest:
    """Fit on rows with features and a label of 0 or 1.

    The rows are laid out anew by size, so that small training sets do not run as many tiny tasks.
    With one label only, every score is that label; with no rows, every score is one half.
    """
    rows = stored(labelled.select("features", F.col("label").cast("double").alias("label")).hint("rebalance"), "quality-training")
    labels = [r.label for r in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        sure = {0.0: -20.0, 1.0: 20.0}.get(labels[0] if labels else None, 0.0)
        return Forest(np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.full((1, 1), sure), 0)
    vectors = rows.select(array_to_vector("features").alias("features"), "label")
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=seed)
    return flatten(classifier.fit(vectors))


def score(featured: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the probability of good quality, to rows with features."""

    @F.pandas_udf("double")
    def probability(features):
        import pandas as pd

        return pd.Series(forest.probability(np.stack(features.to_numpy()))) if len(features) else pd.Series([], dtype=float)

    return featured.withColumn("score", probability("features"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    featured = stored(with_features(read_table(spark, data_dir, "documents")), "quality-features")
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    learned = featured.where(~is_held_out(F.col("doc_id"))).join(labels, "doc_id")
    scored = score(featured, train(learned))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
