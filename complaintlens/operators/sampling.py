"""Seeded per-group samples for manual review.

Every row gets a pseudo-random key from a hash of the seed and the row's
content, so the same seed draws the same rows whatever the partitioning.
The ``k`` smallest keys of each group are found in two steps: first within
(group, salt) cells, where the salt spreads a group holding a large share of
the rows over many tasks, then within each group over at most
``k * salts`` survivors. Both steps are exact, so the draw does not depend
on the salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, group: str, k: int = 20, seed: int = 42, salts: int = 64) -> DataFrame:
    """Exactly min(k, n) rows of every ``group`` value (NULL its own group), drawn at random by ``seed``.

    Copies of a row share a key, so the draw is the same multiset whichever
    copies are picked, and a row can be drawn at most as often as it occurs.
    The salt is the input partition, which spreads even a group made of one
    heavily repeated row over many tasks.
    """
    cols = df.columns
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), F.lit(salts))
    )
    order = [F.col("_key"), *[F.col(c).asc_nulls_first() for c in cols]]
    local = keyed.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order))).where(F.col("_r") <= k)
    final = local.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("_r") <= k)
    return final.select(*cols)
