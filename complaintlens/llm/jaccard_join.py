"""Exact similarity join of documents on their word shingles, as groups of linked documents.

Two documents are linked when the Jaccard index of their sets of five-word
shingles is at least 0.8. Equal sets are folded into one class first. Two exact
filters then discard almost all classes without comparing any pair:

* Linked sets share shingles among their lowest hashes, so a class with too
  few shingles there that any other class has is linked with nothing.
* With the rarest shingles first, linked sets share one of their first fifth.
  Classes joined by such shingles form blocks, and links never leave a block.

Inside a block, a T-occurrence search finds the sets that share at least T
shingles with a given one: the short inverted lists are counted, the long ones
only probed by binary search (DivideSkip). A shingle that most sets of a block
have gets a list of the sets without it, so a search among thousands of edited
copies of a text reads their edits, not their texts. A class is searched for
only while it lies outside the block's largest group, which is enough to find
every group, so thousands of near copies take a few searches instead of all
pairs. A block too large for one task is searched in parts.

Both filters compare shingles of all classes. These entries go to the tasks as
long arrays, dealt by shingle, so Spark never handles a row per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.exchange import dealt, flat, join_few
from complaintlens.llm.words import mix, shingle_hashes, slices, words_of
from complaintlens.llm.work import all_stored_alone, stored, stored_alone
from complaintlens.operators.similarity import connected_components
from complaintlens.sources.tables import read_table

#: Linked sets have 100 * shared >= LEAST_PERCENT * union.
LEAST_PERCENT = 80
#: The first filter asks for this many percent of a set's shingles among its lowest hashes to occur elsewhere.
SHARED_PERCENT = 5
#: Inverted lists up to this length are counted, since probing one would take longer.
COUNTED_LENGTH = 4096
#: Texts hashed at once: working arrays of this size stay in the processor's cache.
SLICE_BYTES = 1 << 18
#: Entries (a shingle of a class) that one task counts at once.
ENTRIES_AT_ONCE = 2_000_000
#: In a block of few sets all pairs are compared, by one product of matrices with at most this many cells.
MATRIX_CELLS = 2_000_000


def least_overlap(n):
    """Shingles that a set of ``n`` shares at least with any set linked to it."""
    return -(-n * LEAST_PERCENT // 100)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, one text after another, and where each text's begin."""
    hashes, text = shingle_hashes(words_of(texts))
    order = np.argsort(hashes)
    # Small numbers are sorted much faster.
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list of the first ``counts[i]`` values from ``begins[i]`` for each i."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) + np.repeat(begins - ends[:-1], counts)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[at].view(np.int64)))


def with_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n (set size), class (a hash of the set) and lowest (the hashes that the first filter compares)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                hashes, first = shingle_sets(part.column("text"))
                n = np.diff(first)
                sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(mix(hashes))])
                classes = mix((sums[first[1:]] - sums[first[:-1]]) ^ n.astype(np.uint64))
                lowest = np.where(n > 0, n - least_overlap(n) + np.maximum(1, n * SHARED_PERCENT // 100), 0)
                columns = [part.column("doc_id"), part.column("text_hash"), pa.array(n), pa.array(classes.view(np.int64)), _lists(hashes, first[:-1], lowest)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n", "class", "lowest"])

    return docs.mapInArrow(compute, "doc_id long, text_hash long, n long, class long, lowest array<long>")


def _one_of_each_class(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The first row of each class, so that a very common text is not sent once for every copy."""
    first = np.unique(batch.column("class").to_numpy(), return_index=True)[1]
    return batch if len(first) == batch.num_rows else batch.take(pa.array(np.sort(first)))


def _shared(sets: DataFrame, shingles: str, buckets: int) -> DataFrame:
    """(bucket, class, n, classes, shingle): lists of all entries whose shingle occurs in more than one class, dealt by class.

    ``sets`` has class and, in the column ``shingles``, distinct shingles; n is their number and ``classes`` that of the shingle's classes.
    Rows of one class have equal shingles and count once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_one_of_each_class, batches):
            lists = batch.column(shingles)
            n = lists.value_lengths().to_numpy().astype(np.int32)
            entries = lists.flatten().to_numpy()
            yield dealt(entries, buckets, {"class": np.repeat(batch.column("class").to_numpy(), n), "n": np.repeat(n, n), "shingle": entries})

    def count(table: pa.Table) -> pa.Table:
        owner, n, shingle = flat(table, "class", "n", "shingle")
        order = np.argsort(shingle)
        equal = np.diff(shingle[order]) == 0
        order = order[np.append(equal, False) | np.append(False, equal)] if len(order) else order
        order = order[np.lexsort((owner[order], shingle[order]))]
        new = np.diff(shingle[order], prepend=~shingle[order[:1]]) != 0
        order = order[new | (np.diff(owner[order], prepend=~owner[order[:1]]) != 0)]
        begins = np.flatnonzero(np.diff(shingle[order], prepend=~shingle[order[:1]]))
        sizes = np.diff(begins, append=len(order))
        classes = np.zeros(len(shingle), np.int32)
        classes[order] = np.repeat(sizes, sizes)
        # In the order of arrival, entries of a class stand together and take less space.
        order = np.flatnonzero(classes > 1)
        classes = classes[order]
        return pa.Table.from_batches([dealt(owner[order], buckets, {"class": owner[order], "n": n[order], "classes": classes, "shingle": shingle[order]})])

    sent = sets.select("class", shingles).mapInArrow(deal, "bucket int, class array<long>, n array<int>, shingle array<long>")
    return sent.groupBy("bucket").applyInArrow(count, "bucket int, class array<long>, n array<int>, classes array<int>, shingle array<long>")


def _buckets(sets: DataFrame, shingles: str) -> int:
    """How many buckets the entries of ``sets`` need."""
    total = sets.agg(F.sum(F.size(shingles)).alias("entries")).first()["entries"] or 0
    return max(sets.sparkSession.sparkContext.defaultParallelism, -(-total // ENTRIES_AT_ONCE))


def _sharing(sets: DataFrame, shingles: str) -> DataFrame:
    """class and shared: how many of its ``shingles`` other classes have, if any."""

    def count(table: pa.Table) -> pa.Table:
        classes, shared = np.unique(flat(table, "class")[0], return_counts=True)
        return pa.table({"class": classes, "shared": shared})

    return _shared(sets, shingles, _buckets(sets, shingles)).select("bucket", "class").groupBy("bucket").applyInArrow(count, "class long, shared long")


def _rarest(sets: DataFrame) -> DataFrame:
    """(class, shingle): those of the first fifth of each class's shingles, the rarest first, that other classes have."""

    def choose(table: pa.Table) -> pa.Table:
        owner, n, classes, shingle = flat(table, "class", "n", "classes", "shingle")
        order = np.lexsort((shingle, classes, owner))
        owner, n, shingle = owner[order], n[order], shingle[order]
        begins = np.flatnonzero(np.diff(owner, prepend=~owner[:1]))
        shared = np.diff(begins, append=len(owner))
        # The shingles of no other class come first in the order; the rest of the first fifth is compared.
        prefix = n[begins] - least_overlap(n[begins]) + 1 - (n[begins] - shared)
        chosen = np.arange(len(owner)) - np.repeat(begins, shared) < np.repeat(prefix, shared)
        return pa.table({"class": owner[chosen], "shingle": shingle[chosen]})

    return _shared(sets, "shingles", _buckets(sets, "shingles")).groupBy("bucket").applyInArrow(choose, "class long, shingle long")


def _full_sets(docs: DataFrame, wanted: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """class and all shingles for the ``wanted`` classes, each read from one document (id, h); again if its row is repeated.

    The wanted keys are broadcast if they are few; else the texts that have them are shuffled, but no others.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_one_of_each_class, batches):
            for part in slices(batch, "text", SLICE_BYTES):
                hashes, first = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("class"), _lists(hashes, first[:-1], np.diff(first))], ["class", "shingles"])

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h"))
    if wanted.count() <= broadcast_rows:
        texts = docs.join(F.broadcast(wanted), same)
    else:
        texts = join_few(docs, wanted, same, F.xxhash64("doc_id", "text_hash"), F.xxhash64("id", "h")).where("h IS NOT NULL")
    return texts.select("class", "text").mapInArrow(compute, "class long, shingles array<long>")


def occurrence_search(query: list[np.ndarray], least: int | np.ndarray) -> dict[int, int]:
    """Numbers that occur in at least ``least`` of the sorted lists, with their number of occurrences.

    ``least`` may differ between numbers: then it has one value for each, from 0 on.

    DivideSkip: a number in ``least`` lists is in ``least - len(long)`` short
    ones at least, whichever lists count as long.
    """
    lists = sorted(query, key=len)
    n_long = max(0, min(sum(len(x) > COUNTED_LENGTH for x in lists), int(np.min(least)) - 1))
    short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
    counts = np.bincount(np.concatenate(short) if short else np.zeros(0, np.int64), minlength=np.size(least))
    least = np.broadcast_to(least, len(counts))
    found = np.flatnonzero(counts >= least - n_long)
    for left, probed in enumerate(long, 1 - n_long):
        at = np.minimum(np.searchsorted(probed, found), len(probed) - 1)
        counts[found] += probed[at] == found
        found = found[counts[found] >= least[found] + left]
    return dict(zip(found.tolist(), counts[found].tolist()))


class Groups:
    """Disjoint groups of numbers that only ever merge."""

    def __init__(self, groups: np.ndarray):
        _, first, group = np.unique(groups, return_index=True, return_inverse=True)
        self.parent = first[group].tolist()
        self.size = np.bincount(first[group], minlength=len(groups)).tolist()
        self.largest = int(np.argmax(self.size)) if len(groups) else -1

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def merge(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            a, b = (a, b) if self.size[a] >= self.size[b] else (b, a)
            self.parent[b] = a
            self.size[a] += self.size[b]
            if self.size[a] > self.size[self.largest]:
                self.largest = a


def _link_all(sizes: np.ndarray, owner: np.ndarray, shingle: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """``groups`` joined by all links between few sets. Entries: set number ``owner``, ``shingle`` number."""
    has = np.zeros((len(sizes), shingle.max() + 1), np.float32)
    has[owner, shingle] = 1
    shared = (has @ has.T).astype(np.int64)
    joined = Groups(groups)
    for a, b in np.argwhere(np.triu((100 + LEAST_PERCENT) * shared >= LEAST_PERCENT * (sizes[:, None] + sizes), 1)).tolist():
        joined.merge(a, b)
    return np.unique([joined.find(q) for q in range(len(sizes))], return_inverse=True)[1]


def link(sets: list[np.ndarray], groups: np.ndarray, asks: np.ndarray, settled: int | None = None) -> np.ndarray:
    """Join the ``groups`` of linked sets, searching for sets that ask until all that are left lie in one group.

    That is the largest group here or, if only a part of a block is searched,
    the one that set number ``settled`` is in, or none for -1: all parts have
    to leave out the same group, so that every link between groups has an end
    that is searched for.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    if len(sets) * len(counts) <= MATRIX_CELLS and len(sets) <= 100:
        return _link_all(sizes, owner, shingle, groups)
    postings = np.split(owner[np.argsort(shingle, kind="stable")], np.cumsum(counts)[:-1])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    joined = Groups(groups)
    # Shingles that most sets have are listed with the sets that lack them.
    usual = 2 * counts > len(sets)
    n_usual = np.count_nonzero(usual)
    lacks = np.ones((n_usual, len(sets)), bool)
    lacks[(np.cumsum(usual) - 1)[shingle[usual[shingle]]], owner[usual[shingle]]] = False
    n_lacking = lacks.sum(axis=0)
    without = np.split(np.nonzero(lacks)[1], np.cumsum(lacks.sum(axis=1))[:-1])

    def search(q: int) -> None:
        own = shingle[begins[q] : begins[q + 1]]
        own = own[counts[own] > 1]
        if len(own) < least_overlap(int(sizes[q])):
            return
        lists = [postings[s] for s in own[~usual[own]]] + [without[s] for s in np.flatnonzero(lacks[:, q])]
        # Of the usual shingles, another set shares those that q has, less those that it lacks itself, plus those that both lack.
        shared = n_usual - n_lacking[q] - n_lacking
        needed = -(-LEAST_PERCENT * (sizes[q] + sizes) // (100 + LEAST_PERCENT))
        for other in occurrence_search(lists, needed - shared):
            joined.merge(q, other)

    waiting = np.flatnonzero(asks).tolist()
    if settled is None:
        # Which group is the largest may change on the way, so sets left out for it are looked at again at the end.
        left = []
        for q in waiting:
            if joined.find(q) == joined.largest:
                left.append(q)
            else:
                search(q)
        waiting, settled = left, joined.largest
    for q in waiting:
        if settled < 0 or joined.find(q) != joined.find(settled):
            search(q)
    return np.unique([joined.find(q) for q in range(len(sets))], return_inverse=True)[1]


def _search_blocks(rows: DataFrame) -> DataFrame:
    """(u, v): a link from each class to the lowest class of its group in its block. Rows: block, part, class, known, asks, largest, shingles.

    ``largest`` is the known group that is not searched for in any part of the block; if null, each part chooses its own.
    """

    def search(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        classes = block["class"].to_numpy()
        known, largest = block["known"].to_numpy(), block["largest"][0].as_py()
        _, groups = np.unique(known, return_inverse=True)
        sets = np.split(block["shingles"].combine_chunks().flatten().to_numpy(), np.cumsum(pc.list_value_length(block["shingles"]).to_numpy())[:-1])
        member = None if largest is None else next(iter(np.flatnonzero(known == largest).tolist()), -1)
        groups = link(sets, groups, block["asks"].to_numpy(), member)
        lowest = np.full(groups.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, groups, classes)
        return pa.table({"u": classes, "v": lowest[groups]})

    return rows.groupBy("block", "part").applyInArrow(search, "u long, v long")


def linked_classes(sets: DataFrame, part_shingles: int = 8_000_000) -> DataFrame:
    """class and group (its lowest class) of all classes that are linked with another. ``sets``: class and all shingles, perhaps repeated."""
    first = stored(_rarest(sets), "rare-shingles")
    hubs = stored(first.groupBy("shingle").agg(F.min("class").alias("hub"), F.count(F.lit(1)).alias("rows")).where("rows > 1"), "block-hubs")
    blocks = connected_components(first.join(hubs, "shingle").select("class", "hub").where("class != hub").distinct(), "class", "hub")
    blocks = stored(blocks.select("node", F.col("component").alias("block")), "classes-of-blocks")
    placed = stored(join_few(sets, blocks, F.col("class") == F.col("node"), F.col("class"), F.col("node")).where("block IS NOT NULL").drop("node"), "blocks")

    totals = placed.groupBy("block").agg(F.sum(F.size("shingles")).alias("total"))
    parts = F.ceil(F.col("total") / part_shingles).cast("long")
    divided = placed.join(totals.select("block", parts.alias("parts")), "block")
    own = divided.withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")))
    # In a block of several parts, a few classes are in all of them, so that the parts' groups meet.
    common = divided.where((F.col("parts") > 1) & (F.pmod(F.xxhash64(F.lit(1), "class"), F.col("parts") * 50) == 0))
    common = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = own.unionByName(common).dropDuplicates(["block", "part", "class"]).withColumns({"known": F.col("class"), "asks": F.lit(True), "largest": F.lit(None).cast("long")})
    links = stored(_search_blocks(rows), "links").where("u != v")
    large = stored(own.where("parts > 1"), "large-blocks")
    if large.isEmpty():
        return links.select(F.col("u").alias("class"), F.col("v").alias("group")).unionByName(links.select(F.col("v").alias("class"), F.col("v").alias("group")).distinct())

    # Links between parts are left: one end of each lies outside its block's largest group and is searched for in every part.
    known = connected_components(links, "u", "v")
    grouped = large.join(known.withColumnRenamed("node", "class"), "class", "left").withColumn("known", F.coalesce("component", "class")).drop("component")
    sizes = grouped.groupBy("block", "known").agg(F.count(F.lit(1)).alias("rows")).groupBy("block").agg(F.max_by("known", F.struct("rows", "known")).alias("largest"))
    grouped = stored(grouped.join(sizes, "block"), "grouped-blocks")
    askers = grouped.where("known != largest")
    target = F.struct(F.col("part").alias("part"), F.col("from").alias("from"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asked = grouped.withColumn("from", every).select("block", target.alias("part"), "class", "known", F.lit(False).alias("asks"), "largest", "shingles")
    asking = askers.withColumnRenamed("part", "from").withColumn("part", every)
    asking = asking.select("block", target.alias("part"), "class", "known", F.lit(True).alias("asks"), "largest", "shingles")
    both = asked.unionByName(asking).groupBy("block", "part", "class").agg(
        F.first("known").alias("known"), F.max("asks").alias("asks"), F.first("largest").alias("largest"), F.first("shingles").alias("shingles")
    )
    more = stored(_search_blocks(both), "links-between-parts").where("u != v")
    return connected_components(links.unionByName(more), "u", "v").select(F.col("node").alias("class"), F.col("component").alias("group"))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part_shingles: int = 8_000_000) -> DataFrame:
    """doc_id, text_hash, n_shingles and group for every row of ``docs``; linked documents share a group.

    Words are lower-cased (A-Z) runs without white space. A text of fewer than
    five words is one shingle; one without words, or null, is alone in its
    group (a null group). Repeated rows and rows that share an id are compared
    like any others.
    """
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def compared() -> list[DataFrame]:
        sets = stored(with_sets(narrow), "shingle-sets")
        classes = sets.where("n > 0").groupBy("class").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.first("n").alias("n"))
        common = _sharing(sets, "lowest")
        enough = F.col("shared") >= F.greatest(F.lit(1), F.floor(F.col("n") * SHARED_PERCENT / 100))
        wanted = classes.join(common, "class").where(enough).select("class", F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("h"))
        return [sets.drop("lowest"), _full_sets(narrow, stored(wanted, "compared-classes"))]

    sets, full = all_stored_alone(compared, ["classes-of-documents", "compared-sets"])
    groups = stored(linked_classes(full, part_shingles), "linked-classes")
    return sets.join(groups, "class", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("group", "class")).alias("group")
    )


def _all_but_first(groups: DataFrame) -> DataFrame:
    """id and h (the text's hash) of the documents of each group but the first."""
    one = F.struct("doc_id", "text_hash")
    several = groups.where("group IS NOT NULL").groupBy("group").agg(F.min(one).alias("first"), F.max(one).alias("last")).where(~F.col("first").eqNullSafe(F.col("last")))
    later = groups.join(stored(several.select("group", "first"), "groups-of-several"), "group").where(~one.eqNullSafe(F.col("first")))
    return later.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("h")).distinct()


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the lowest id of each group of similar documents, and all without words, unchanged.

    Rows equal in id and text are one document.
    """
    dropped = stored_alone(lambda: _all_but_first(stored_alone(lambda: similar_groups(docs), "groups")), "dropped-copies")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("key_id"), F.xxhash64("text").alias("key_hash"))
    same = F.col("key_id").eqNullSafe(F.col("id")) & (F.col("key_hash") == F.col("h"))
    return join_few(rows, dropped, same, F.xxhash64("key_id", "key_hash"), F.xxhash64("id", "h")).where("h IS NULL").select("document.*")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of shingles and the lowest id of the documents linked with it, itself included."""
    groups = stored_alone(lambda: similar_groups(read_table(spark, data_dir, "documents")), "groups")
    lowest = stored(groups.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("lowest")), "lowest-ids")
    return groups.join(lowest, "group", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
