"""Near-copied narratives: MinHash with banding, exact verification, and groups of copies.

A narrative's shingles are its distinct runs of three consecutive words
(lower-cased, split at Unicode white space). Similarity is the Jaccard
index of two shingle sets.

Plan, all on executors:

1. Distinct texts, then distinct shingle sets, each stored once with 64-bit
   hashes for its shingles; ``set_key`` is a hash of them. Exact copies (the
   commonest duplicates) are handled once, and ids only meet the key.
2. A one-permutation MinHash signature per distinct set: every shingle is
   hashed once into one of ``bands * rows`` bins, and each bin keeps its
   minimum. Each set is one row, so no shingle is shuffled.
3. Candidate pairs share a whole band (equi-join on band hash). The banding
   ``(1 - (1 - J^rows)^bands)`` makes pairs with J >= 0.8 candidates with
   probability above 0.99999 at the defaults, and pairs with J <= 0.1 almost
   never, so the join does not emit all pairs of a popular bucket of
   unrelated texts.
4. Candidates are verified with the exact Jaccard index of their sets.
5. Set pairs expand back to id pairs; ids sharing one set are pairs with J = 1.

Groups are connected components of the pairs at or above a threshold,
found by minimum-label propagation with pointer jumping on the edge list,
with the label table checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.words import mix, shingle_hashes, slices, words_of
from complaintlens.llm.work import stored
from complaintlens.session import checkpointed
from complaintlens.sources.tables import spread

TEXT = "complaint_what_happened"
#: An odd number that sets the values of a hash apart.
STEP = np.uint64(0x9E3779B97F4A7C15)


#: White space beyond ASCII.
SPACES = "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def shingle_hashes_of(texts: pa.Array) -> pa.ListArray:
    """For each lower-cased text, the distinct hashes of its runs of three words in ascending order; none under three words."""
    words = words_of(texts, fold_case=False)
    hashes, text = shingle_hashes(words, 3)
    long = words.counts[text] >= 3
    hashes, text = hashes[long].view(np.int64), text[long]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    ends = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[new]))


def shingle_sets(df: DataFrame, id_col: str = "complaint_id", text: str = TEXT) -> DataFrame:
    """(set_key, sh, texts) for each distinct shingle set of the rows with an id and a text of at least three words.

    ``sh`` holds a hash of each shingle and ``texts`` one of each text with
    this set. Only distinct texts are split. Spark lower-cases them and turns all
    white space into blanks; words and shingles are then hashed many texts at
    once. The result is stored: the later steps read it several times.
    """
    texts = df.where(F.col(id_col).isNotNull() & F.col(text).isNotNull()).select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("t"))
    # As many tasks as the rows came in: small tables would otherwise be split and hashed by one task.
    texts = texts.repartition(max(1, df.rdd.getNumPartitions()), "text_hash")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t", 1 << 18):
                yield pa.RecordBatch.from_arrays([part.column("text_hash"), shingle_hashes_of(part.column("t"))], ["text_hash", "sh"])

    plain = F.translate(F.lower("t"), SPACES, " " * len(SPACES)).alias("t")
    hashed = texts.groupBy("text_hash").agg(F.first("t").alias("t")).select("text_hash", plain).mapInArrow(compute, "text_hash long, sh array<long>")
    sets = hashed.withColumn("set_key", F.xxhash64("sh")).groupBy("set_key").agg(F.first("sh").alias("sh"), F.collect_set("text_hash").alias("texts"))
    return stored(sets, "narrative-sets").where(F.size("sh") > 0)


def set_owners(df: DataFrame, sets: DataFrame, id_col: str = "complaint_id", text: str = TEXT) -> DataFrame:
    """Distinct (id, set_key): the ids of ``df`` and the ``sets`` of their texts."""
    ids = df.where(F.col(id_col).isNotNull() & F.col(text).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    keys = sets.select("set_key", F.explode("texts").alias("text_hash"))
    return stored(ids.join(keys, "text_hash").select("id", "set_key").distinct(), "narrative-owners")


def signatures(lists: pa.ListArray, k: int) -> np.ndarray:
    """The ``k`` values of each set: the least of the shingles that fall into each bin, or one made of all others for an empty bin."""
    shingles = lists.flatten().to_numpy()
    place = np.repeat(np.arange(len(lists)) * k, lists.value_lengths().to_numpy()) + shingles % k
    least = np.full(len(lists) * k, np.iinfo(np.uint64).max)
    np.minimum.at(least, place, mix(shingles.view(np.uint64)))
    full = (np.bincount(place, minlength=len(least)) > 0).reshape(-1, k)
    least = least.reshape(-1, k)
    out = least.copy()
    steps = np.arange(1, k + 1, dtype=np.uint64) * STEP
    for i in range(k):
        empty = np.flatnonzero(~full[:, i])
        others = mix(least[empty] + steps[i])
        out[empty, i] = np.where(full[empty], others, np.iinfo(np.uint64).max).min(axis=1)
    return out


def band_buckets(sets: DataFrame, bands: int = 25, rows: int = 4) -> DataFrame:
    """(set_key, band, bucket) for every distinct shingle set that shares the bucket, by one-permutation MinHash.

    Each shingle's hash picks one of ``bands * rows`` bins
    and a second hash of it is the value, and each bin keeps its minimum. A
    short text leaves bins empty. Such a bin takes the minimum of the other
    bins' values hashed with its own number, so it compares texts as a full one
    does, and no band rests on fewer than ``rows`` comparisons. A band is
    ``rows`` consecutive bins, and its bucket is the hash of their values.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = signatures(batch.column("sh"), bands * rows).reshape(-1, rows)
            bucket = np.zeros(len(values), np.uint64)
            for i in range(rows):
                bucket = mix(bucket * STEP + values[:, i])
            band = np.tile(np.arange(bands, dtype=np.int32), batch.num_rows)
            keys = np.repeat(batch.column("set_key").to_numpy(), bands)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(band), pa.array(bucket.view(np.int64))], ["set_key", "band", "bucket"])

    banded = stored(spread(sets.select("set_key", "sh")).mapInArrow(compute, "set_key long, band int, bucket long"), "narrative-buckets")
    shared = banded.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").drop("sets")
    return stored(banded.join(shared, ["band", "bucket"]).select("set_key", "band", "bucket"), "shared-buckets")


def _verified(candidates: DataFrame, distinct_sets: DataFrame, min_similarity: float) -> DataFrame:
    """The candidate pairs (set_a, set_b) with exact Jaccard >= ``min_similarity``, and that similarity."""
    sa, sb = distinct_sets.alias("sa"), distinct_sets.alias("sb")
    with_sets = candidates.join(sa, F.col("set_a") == F.col("sa.set_key")).join(sb, F.col("set_b") == F.col("sb.set_key"))
    inter = F.size(F.array_intersect("sa.sh", "sb.sh"))
    jaccard = inter / (F.size("sa.sh") + F.size("sb.sh") - inter)
    return with_sets.select("set_a", "set_b", jaccard.alias("similarity")).where(F.col("similarity") >= min_similarity)


def similar_sets(sets: DataFrame, bands: int = 25, rows: int = 4, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of distinct shingle sets (set_a < set_b) with exact Jaccard >= ``min_similarity``."""
    distinct_sets = sets.select("set_key", "sh")
    banded = band_buckets(sets, bands, rows)
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.set_key") < F.col("b.set_key")))
        .select(F.col("a.set_key").alias("set_a"), F.col("b.set_key").alias("set_b"))
        .dropDuplicates()
    )
    return _verified(candidates, distinct_sets, min_similarity)


def linking_pairs(sets: DataFrame, bands: int = 25, rows: int = 4, min_similarity: float = 0.8) -> DataFrame:
    """Enough of the pairs that ``similar_sets`` finds to join the same sets into groups.

    Every set is compared with one set of each of its buckets first, which
    joins most edited copies of a text. Then only sets of different groups are
    compared, and of these only pairs with an end outside the bucket's largest
    group, so the comparisons don't grow with the square of a campaign.
    """
    distinct_sets = sets.select("set_key", "sh")
    banded = band_buckets(sets, bands, rows)
    hubs = banded.groupBy("band", "bucket").agg(F.min("set_key").alias("set_a"), F.max("set_key").alias("last")).where("set_a != last")
    with_hub = banded.join(hubs, ["band", "bucket"]).where("set_key != set_a").select("set_a", F.col("set_key").alias("set_b")).distinct()
    first = stored(_verified(with_hub, distinct_sets, min_similarity), "hub-pairs")

    groups = connected_components(first, "set_a", "set_b").withColumnRenamed("node", "set_key")
    grouped = banded.join(groups, "set_key", "left").select("band", "bucket", "set_key", F.coalesce("component", "set_key").alias("group"))
    sizes = grouped.groupBy("band", "bucket", "group").agg(F.count(F.lit(1)).alias("sets"))
    mixed = sizes.groupBy("band", "bucket").agg(F.max_by("group", F.struct("sets", "group")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    open_sets = stored(grouped.join(mixed, ["band", "bucket"]), "mixed-buckets")
    outside = open_sets.where("group != largest").select("band", "bucket", F.col("set_key").alias("x"), F.col("group").alias("own"))
    across = outside.join(open_sets, ["band", "bucket"]).where("own != group").select(F.least("x", "set_key").alias("set_a"), F.greatest("x", "set_key").alias("set_b"))
    return first.unionByName(_verified(across.distinct(), distinct_sets, min_similarity))


def near_duplicate_pairs(
    df: DataFrame, bands: int = 25, rows: int = 4, min_similarity: float = 0.6, id_col: str = "complaint_id", text: str = TEXT
) -> DataFrame:
    """Pairs of different ids (id_a < id_b) whose narratives have Jaccard >= ``min_similarity``.

    An id with several stored texts takes the largest similarity over them.
    """
    sets = shingle_sets(df, id_col, text)
    ids = set_owners(df, sets, id_col, text)
    pairs = similar_sets(sets, bands, rows, min_similarity)
    ia, ib = ids.alias("ia"), ids.alias("ib")
    across = (
        pairs.join(ia, F.col("set_a") == F.col("ia.set_key"))
        .join(ib, F.col("set_b") == F.col("ib.set_key"))
        .select(F.col("ia.id").alias("x"), F.col("ib.id").alias("y"), "similarity")
    )
    same = ia.join(ib, (F.col("ia.set_key") == F.col("ib.set_key")) & (F.col("ia.id") < F.col("ib.id"))).select(
        F.col("ia.id").alias("x"), F.col("ib.id").alias("y"), F.lit(1.0).alias("similarity")
    )
    both = across.unionByName(same).where(F.col("x") != F.col("y"))
    ordered = both.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
    return ordered.groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity"))


def connected_components(edges: DataFrame, src: str = "id_a", dst: str = "id_b") -> DataFrame:
    """(node, component) with component the smallest node id of its connected component.

    Each round sends every node's label across its edges and keeps the
    minimum, then lets every node take its label's own label (pointer
    jumping), which shortens the remaining paths so the rounds grow with the
    logarithm of the components' diameter. It stops when no label changes.
    Each round's labels are checkpointed to the shared checkpoint folder.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).dropDuplicates()
    both = checkpointed(both)
    labels = checkpointed(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")).withColumnRenamed("u", "node"))
    while True:
        sent = both.join(labels.withColumnRenamed("node", "u"), "u").select(F.col("v").alias("node"), "label")
        spread_labels = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        a, b = spread_labels.alias("a"), spread_labels.alias("b")
        jumped = a.join(b, F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")
        )
        updated = checkpointed(jumped)
        changed = updated.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") < F.col("o.label")).limit(1).count()
        labels = updated
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def duplicate_groups(df: DataFrame, threshold: float = 0.8, bands: int = 25, rows: int = 4) -> DataFrame:
    """complaint_id, group_id (smallest id of its group) and group_size for every linked id.

    Components are found on a graph of distinct shingle sets: similar sets are
    joined, and so are the sets of an id with several texts. A text copied by
    many complaints is one node of it and never expands into pairs of them.
    """
    sets = shingle_sets(df)
    owners = set_owners(df, sets)
    several = owners.groupBy("id").agg(F.min("set_key").alias("set_a"), F.max("set_key").alias("last")).where("set_a != last")
    same_id = owners.join(several, "id").where("set_key != set_a").select("set_a", F.col("set_key").alias("set_b"))
    edges = linking_pairs(sets, bands, rows, threshold).select("set_a", "set_b").unionByName(same_id)
    groups = connected_components(edges, "set_a", "set_b").withColumnRenamed("node", "set_key")
    ids = owners.join(groups, "set_key", "left").select(F.col("id").alias("complaint_id"), F.coalesce("component", "set_key").alias("group")).distinct()
    sizes = ids.groupBy("group").agg(F.min("complaint_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size >= 2")
    return ids.join(sizes, "group").select("complaint_id", "group_id", "group_size")
