"""Ways to bring rows of a large table together that send little of it through shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in one of Spark's bitmaps.
BITMAP_BITS = 32768
#: Bits for each key: about one in so many rows without a match is shuffled in vain.
BITS_PER_KEY = 16


def dealt(keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with lists of the ``columns`` of all entries whose key falls into it."""
    bucket = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    ends = pa.array(np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.int32))
    lists = {name: pa.ListArray.from_arrays(ends, pa.array(values[order])) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(buckets, dtype=np.int32)), **lists})


def flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The values of all lists in each of the columns."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def join_few(rows: DataFrame, few: DataFrame, same: Column, key: Column, few_key: Column) -> DataFrame:
    """``rows`` left-joined with the stored table ``few`` where ``same`` holds, shuffling little more than the rows that match.

    ``key`` and ``few_key`` are 64-bit hashes, equal for rows that match. Bitmaps
    of the keys of ``few`` are broadcast, a few bytes for each; rows whose bit is
    not set have no match and stay where they are.
    """
    bits = BITMAP_BITS * max(1, -(-few.count() * BITS_PER_KEY // BITMAP_BITS))
    place = F.pmod(few_key, F.lit(bits))
    maps = few.groupBy(F.bitmap_bucket_number(place).alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    place = F.pmod(key, F.lit(bits))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    is_set = F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    looked_up = rows.join(F.broadcast(maps), F.bitmap_bucket_number(place) == F.col("_map"), "left")
    alone = looked_up.where(~is_set).select(*rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema])
    return alone.unionByName(looked_up.where(is_set).select(*rows.columns).join(few, same, "left"))
