"""Mine hard negatives for training embeddings: rows of other labels that score almost as high as true partners.

A score is the inner product of two vectors of whole numbers, so it is exact.
The vectors are kept in cover trees, one for every few thousand rows. Each
vector gets one more component that brings all of a tree to the same length; on
that sphere, the nearest vectors are those with the highest inner products. A
node covers its rows within a radius, which bounds every score below it from
both sides.

A search goes down level by level and drops the nodes whose bounds lie outside
its window of scores. Of the leaves left, it opens the most promising first and
stops when none can beat what it has. Scores in opened leaves are computed
exactly, so the result is that of comparing all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.work import new_folder, stored
from complaintlens.sources.tables import spread

NODES = np.dtype([("parent", "<i4"), ("centre", "<i4"), ("radius", "<f8"), ("begin", "<i4"), ("end", "<i4")])
TREE = "size long, ids binary, labels binary, vectors binary, nodes binary"
FOUND = "search int, found array<struct<down: long, id: long>>"
NONE = -(1 << 62)
#: Larger components count as this, so that no score leaves the range of a long.
MOST = 1 << 26


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(vector, lambda x: F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), F.floor(scale * x.cast("double")).cast("double"))))
    return F.when(finite, scaled)


def matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), width)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def cover_tree(vectors: np.ndarray, leaf_rows: int = 128, least_gain: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Nodes in order of their levels, and the rows in the order in which leaves hold them.

    Each level halves the radius: centres are picked until every row of a node
    lies close enough to one. Where centres gather fewer than ``least_gain``
    rows each, the rest lie too far apart for the level and fill leaves as they
    are. ``radius`` is the true distance of a node's furthest row.
    """
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(lengths.max(initial=0) - lengths)])

    def distances(centre: int, rows: np.ndarray) -> np.ndarray:
        away = points[rows] - points[centre]
        return np.sqrt(np.einsum("ij,ij->i", away, away))

    nodes, order, placed = [], [], 0
    level = [(-1, 0, np.arange(len(vectors)))]
    while level:
        below = []
        for parent, centre, rows in level:
            away = distances(centre, rows)
            radius = float(away.max(initial=0))
            number = len(nodes)
            if len(rows) <= leaf_rows:
                nodes.append((parent, centre, radius, placed, placed + len(rows)))
                order.append(np.sort(rows))
                placed += len(rows)
                continue
            nodes.append((parent, centre, radius, 0, 0))
            rest, picked, gathered = rows, 0, 0
            while len(rest) and radius and (picked < 16 or gathered >= least_gain * picked):
                away = distances(rest[0], rest)
                near = away <= radius / 2
                below.append((number, rest[0], rest[near]))
                picked, gathered, rest = picked + 1, gathered + int(near.sum()), rest[~near]
            below += [(number, rest[a], rest[a : a + leaf_rows]) for a in range(0, len(rest), leaf_rows)]
        level = below
    return np.array(nodes, NODES), np.concatenate(order) if order else np.zeros(0, np.int64)


def build_trees(rows: DataFrame, tree_rows: int = 8192) -> DataFrame:
    """The stored cover trees of all ``rows`` (id, label and vector, none of them null)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def tree() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).sort_by("id").combine_chunks()
            waiting.clear()
            vectors = matrix(table["vector"].chunk(0))
            nodes, order = cover_tree(vectors)
            ids, labels = table["id"].to_numpy()[order], table["label"].to_numpy()[order]
            # Nodes name their centres by place in the leaves.
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            nodes["centre"] = place[nodes["centre"]]
            blobs = [x.tobytes() for x in (ids, labels, vectors[order], nodes)]
            return pa.RecordBatch.from_arrays([pa.array([len(order)]), *[pa.array([b], pa.binary()) for b in blobs]], ["size", "ids", "labels", "vectors", "nodes"])

        for batch in batches:
            while batch.num_rows:
                room = tree_rows - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in waiting) == tree_rows:
                    yield tree()
        if waiting:
            yield tree()

    return stored(rows.select("id", "label", "vector").mapInArrow(build, TREE), "cover-trees")


@dataclass
class Searches:
    """Searches for the best ``count`` partners: each has an anchor (a row of the other arrays) and a window of scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    count: int


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the whole-number rows of ``a`` and ``b``."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def search_tree(tree: dict, s: Searches, scores: np.ndarray, ids: np.ndarray) -> None:
    """Put the tree's rows that belong to the best of each search into ``scores`` and ``ids``, which are in order."""
    nodes = np.frombuffer(tree["nodes"], NODES)
    tree_ids, labels = np.frombuffer(tree["ids"], np.int64), np.frombuffer(tree["labels"], np.int64)
    vectors = np.frombuffer(tree["vectors"], np.float64).reshape(tree["size"], -1)
    width = max(vectors.shape[1], s.vectors.shape[1])
    vectors, anchors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, s.vectors))
    own = np.einsum("ij,ij->i", anchors, anchors)[:, None]
    longest = np.einsum("ij,ij->i", vectors, vectors).max()

    leaves, bounds = [], []
    first, last, alive = 0, 1, np.ones((len(s.anchor), 1), bool)
    while first < len(nodes):
        level = nodes[first:last]
        middle, radius = anchors @ vectors[level["centre"]].T, level["radius"]
        away = np.sqrt(np.maximum(own + longest - 2 * middle, 0))
        # From the triangle inequality on the sphere and from that on the vectors alone; the last term covers rounding.
        room = 1 + 1e-9 * (own + longest)
        upper = np.minimum((own + longest - np.maximum(away - radius, 0) ** 2) / 2, middle + np.sqrt(own) * radius) + room
        lower = np.maximum((own + longest - (away + radius) ** 2) / 2, middle - np.sqrt(own) * radius) - room
        upper, lower = upper[s.anchor], lower[s.anchor]
        if first:
            alive = alive[:, level["parent"] - before]
        alive = alive & (upper >= np.maximum(s.least, scores[:, -1])[:, None]) & (lower <= s.most[:, None])
        ends = np.flatnonzero(level["end"] > level["begin"])
        leaves.append(level[ends])
        bounds.append(np.where(alive[:, ends], upper[:, ends], -np.inf))
        before = first
        first, last = last, last + int(np.isin(nodes["parent"][last:], np.arange(first, last)).sum())
    leaf, bound = np.concatenate(leaves), np.concatenate(bounds, axis=1)

    order = np.argsort(-bound, axis=1)
    at, step = 0, 1
    while at < len(leaf):
        turn = order[:, at : at + step]
        best = np.take_along_axis(bound, turn, 1)
        row, column = np.nonzero((best > -np.inf) & (best >= scores[:, -1:]))
        if not len(row):
            return
        opened = turn[row, column]
        by_leaf = np.argsort(opened, kind="stable")
        for rows in np.split(row[by_leaf], np.flatnonzero(np.diff(opened[by_leaf])) + 1):
            begin, end = leaf[opened[by_leaf[0]]][["begin", "end"]].tolist()
            by_leaf = by_leaf[len(rows) :]
            anchor, same = np.unique(s.anchor[rows], return_inverse=True)
            score = products(anchors[anchor], vectors[begin:end])
            fits = (labels[begin:end] == s.labels[anchor][:, None]) == s.same_label
            score = np.where(fits & (tree_ids[begin:end] != s.ids[anchor][:, None]), score, NONE)[same]
            score[(score < s.least[rows, None]) | (score > s.most[rows, None]) | (score < scores[rows, -1:])] = NONE
            some = (score > NONE).any(axis=1)
            rows, score = rows[some], score[some]
            top = np.argsort(-score, axis=1, kind="stable")[:, : s.count]
            both = np.concatenate([scores[rows], np.take_along_axis(score, top, 1)], axis=1)
            both_ids = np.concatenate([ids[rows], tree_ids[begin:end][top]], axis=1)
            keep = np.lexsort((both_ids, -both))[:, : s.count]
            scores[rows], ids[rows] = np.take_along_axis(both, keep, 1), np.take_along_axis(both_ids, keep, 1)
        at, step = at + step, 2 * step


def best_partners(trees: DataFrame, searches: Searches) -> pa.Table:
    """search (its number) and found (down, the score's negative, and id; best first) of every search that finds something.

    Each task keeps the best of all its trees, so it returns one row a search.
    """
    context = trees.sparkSession.sparkContext
    sent = context.broadcast(searches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = sent.value
        scores, ids = np.full((len(s.anchor), s.count), NONE), np.zeros((len(s.anchor), s.count), np.int64)
        for batch in batches:
            for tree in batch.to_pylist():
                search_tree(tree, s, scores, ids)
        found = scores > NONE
        ends = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(-scores[found]), pa.array(ids[found])], ["down", "id"]))
        some = pa.array(np.flatnonzero(found[:, 0]))
        yield pa.RecordBatch.from_arrays([some.cast(pa.int32()), lists.take(some)], ["search", "found"])

    # A few tasks a core: the partial results grow with the cluster, not with the number of trees.
    tasks = trees.coalesce(4 * context.defaultParallelism).mapInArrow(search, FOUND)
    best = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, searches.count)
    try:
        return tasks.groupBy("search").agg(best.alias("found")).toArrow()
    finally:
        sent.destroy()


def _pairs(found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Search, place in its list from 0, id and score of everything found."""
    lists = found["found"].combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays(lists.chunks)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    search = np.repeat(found["search"].to_numpy(), sizes)
    place = np.arange(len(search)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = lists.flatten()
    return search, place, values.field("id").to_numpy(), -values.field("down").to_numpy()


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    block_anchors: int = 4096,
) -> DataFrame:
    """The best negatives for every anchor and each of its best positives.

    Components become ``floor(scale * x)``. An anchor's positives are the rows
    of its label with the highest scores; a positive's negatives are the rows
    of other labels whose score lies between ``least_percent`` and
    ``most_percent`` of its own. Ties go to the smaller id. Anchors are
    searched for in blocks of a set size, which bounds what is sent to the
    tasks and what comes back.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null id, label or vector, or a component that
    is null or not finite, take no part. Rows with an anchor's id are not its
    partners; other repeated rows count one by one. A shorter vector ends in
    zeros. Without anchors or partners there are no rows.
    """
    spark = rows.sparkSession
    usable = spread(rows.select(F.col(vec_id).cast("long").alias("id"), F.xxhash64(label).alias("label"), whole_numbers(F.col(vector), scale).alias("vector"), is_anchor.alias("asks"), F.col(label).isNotNull().alias("labelled")))
    usable = stored(usable.where("labelled AND id IS NOT NULL AND vector IS NOT NULL").drop("labelled"), "whole-vectors")
    trees = build_trees(usable)
    anchors = usable.where("asks").drop("asks")
    blocks = -(-anchors.count() // block_anchors)
    folder = new_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels, vectors = table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"].chunk(0))
        every = np.arange(len(ids))
        anyhow = np.full(len(ids), 1 << 62)
        anchor, _, positive, score = _pairs(best_partners(trees, Searches(ids, labels, vectors, every, -anyhow, anyhow, True, positives)))
        windows = Searches(ids, labels, vectors, anchor, -(-least_percent * score // 100), most_percent * score // 100, False, negatives)
        pair, place, negative, found = _pairs(best_partners(trees, windows))
        columns = [ids[anchor[pair]], positive[pair], (place + 1).astype(np.int32), negative, score[pair], found]
        result = pa.table(dict(zip(["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"], columns)))
        spark.createDataFrame(result).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
