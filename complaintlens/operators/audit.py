"""Compare the records that the search API served with the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.operators.changes import parse_changes
from complaintlens.operators.ingest import explode_records, parse_responses
from complaintlens.schema import RECORD_FIELDS
from complaintlens.session import checkpointed

COMPARED_FIELDS = tuple(f for f in RECORD_FIELDS if f != "complaint_id")

#: Both sides are cut into buckets of this length, so that no task has to hold all that concerns one complaint.
BUCKET_US = 86_400_000_000


def field_hashes() -> Column:
    """A hash of each compared field, null where the field is null."""
    return F.array(*[F.when(F.col(f).isNotNull(), F.xxhash64(f)) for f in COMPARED_FIELDS])


def fetched_record_audit(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per fetched record: whether it equals the version that was valid when it was requested.

    The version is the last valid change of the record's complaint up to that
    time. It is looked for among the changes of the same time bucket first; if
    there is none, it is the last one of an earlier bucket, found over one row
    per complaint and bucket. Fields travel as hashes, so no narrative is
    shuffled. Records without an id have no version.

    Returns request_id, pos, complaint_id, version_ms, result (``unknown``,
    ``deleted``, ``same`` or ``different``) and the differing fields.
    """
    parsed = parse_responses(responses).withColumn("hits", F.when(F.col("ok"), F.col("hits")))
    request = F.struct("request_id", "pos", field_hashes().alias("fields"))
    requests = checkpointed(explode_records(parsed, ("requested_at", "request_id")).select("complaint_id", F.unix_micros("requested_at").alias("at"), request.alias("request")))
    # The order comes first, so the greatest struct is the last change. Invalid messages have none.
    change = F.struct("ts_ms", "kafka_ts", "kafka_partition", "kafka_offset", "op", field_hashes().alias("fields"))
    changes = checkpointed(parse_changes(messages).select(F.col("key").alias("complaint_id"), (F.col("ts_ms") * 1000).alias("at"), F.when(F.col("reason").isNull(), change).alias("change")))

    known = requests.where("complaint_id IS NOT NULL").unionByName(changes.where("change IS NOT NULL"), allowMissingColumns=True)
    events = known.withColumn("bucket", F.floor(F.col("at") / BUCKET_US))
    before = Window.partitionBy("complaint_id", "bucket").orderBy("at", F.col("request").isNotNull(), "change")
    asked = events.withColumn("own", F.last("change", ignorenulls=True).over(before)).where("request IS NOT NULL").drop("change")
    earlier = Window.partitionBy("complaint_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = events.groupBy("complaint_id", "bucket").agg(F.max("change").alias("last"))
    carried = buckets.select("complaint_id", "bucket", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    versioned = asked.join(carried, ["complaint_id", "bucket"]).select("complaint_id", "request", F.coalesce("own", "carried").alias("version"))
    rows = versioned.unionByName(requests.where("complaint_id IS NULL").select("complaint_id", "request"), allowMissingColumns=True)

    differs = [F.when(~F.col("request.fields")[i].eqNullSafe(F.col("version.fields")[i]), F.lit(f)) for i, f in enumerate(COMPARED_FIELDS)]
    exists = F.col("version").isNotNull() & (F.col("version.op") != "d")
    compared = rows.withColumn("differing", F.when(exists, F.array_compact(F.array(*differs))))
    result = F.when(F.col("version").isNull(), "unknown").when(~exists, "deleted").when(F.size("differing") == 0, "same").otherwise("different")
    return compared.select("request.request_id", "request.pos", "complaint_id", F.col("version.ts_ms").alias("version_ms"), result.alias("result"), "differing")
