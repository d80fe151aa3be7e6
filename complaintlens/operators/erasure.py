"""Remove narratives that may no longer be kept from the batch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators.changes import change_order, parse_changes
from complaintlens.schema import STORED_COLUMNS, STORED_SCHEMA
from complaintlens.session import checkpointed
from complaintlens.sources.store import replace_batches

WITHDRAWN = "Consent withdrawn"


def withdrawn_ids(messages: DataFrame) -> DataFrame:
    """``id`` of every complaint whose last valid change deletes it or says that its consumer withdrew consent."""
    withdrawn = (F.col("op") == "d") | F.col("consumer_consent_provided").eqNullSafe(WITHDRAWN)
    order = F.when(F.col("reason").isNull(), change_order())
    return parse_changes(messages).groupBy(F.col("key").alias("id")).agg(F.max_by(withdrawn, order).alias("withdrawn")).where("withdrawn").select("id")


def erase_narratives(spark: SparkSession, store: str, ids: DataFrame) -> list[int]:
    """Empty the narratives of the complaints ``ids`` in the batch store and return the batches written anew.

    Ids are compared without the spaces around them; rows without an id stay
    as they are. Only batches that still hold such a narrative are replaced, so
    a second run writes nothing. Replaced files are deleted.
    """
    ids = checkpointed(ids.where("id != ''").select("id").distinct())
    stored = spark.read.schema(STORED_SCHEMA).parquet(store)
    own_id = F.trim("complaint_id")
    filled = F.col("complaint_what_happened").isNotNull() | ~F.col("has_narrative").eqNullSafe(False)
    batches = sorted(r.batch_id for r in stored.where(filled).join(ids, own_id == F.col("id"), "left_semi").select("batch_id").distinct().collect())
    if batches:
        rows = stored.where(F.col("batch_id").isin(batches)).join(ids, own_id == F.col("id"), "left")
        erased = {"complaint_what_happened": F.lit(None).cast("string"), "has_narrative": F.lit(False)}
        columns = [F.when(F.col("id").isNotNull(), erased[c]).otherwise(F.col(c)).alias(c) if c in erased else F.col(c) for c in STORED_COLUMNS]
        replace_batches(rows.select(*columns), store)
    return batches
