"""The complaint change feed: typed changes, quarantine and merge into the store.

A message is valid when its value is one JSON object with ``op`` 'c', 'u'
or 'd', an integer ``ts_ms`` (source commit time, epoch milliseconds) and,
unless the op is 'd', an object ``after`` holding the full record. Rows
with equal (kafka_partition, kafka_offset) are replays of one message.

A key's messages are ordered by (ts_ms, kafka_ts, kafka_partition,
kafka_offset); the last valid one decides the key's state, so late and
out-of-order messages land where their commit time puts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions.json_records import get, is_object, parse_document, record_columns, strict_integer, strict_string
from complaintlens.operators.ingest import only_where
from complaintlens.operators.quality import latest_records
from complaintlens.schema import RECORD_FIELDS
from complaintlens.session import checkpointed

MESSAGE_KEY = ("kafka_partition", "kafka_offset")

#: The years 1 to 9999. A commit time beyond them, such as one in nanoseconds, is malformed.
EARLIEST_MS, LATEST_MS = -62_135_596_800_000, 253_402_300_799_999


def change_order() -> Column:
    """Order of a key's messages: commit time, then arrival, then position."""
    return F.struct("ts_ms", "kafka_ts", "kafka_partition", "kafka_offset")


def parse_changes(messages: DataFrame) -> DataFrame:
    """Typed view of every message: reason (NULL when valid), op, ts_ms, event_time and the 19 fields.

    Replays are not removed here; see ``distinct_messages``.
    """
    value = F.col("value")
    # Parsed once into its own column; the checks below refer to it many times.
    messages = messages.withColumn("_v", parse_document(value))
    v = F.col("_v")
    op = strict_string(v, "op")
    ts = strict_integer(v, "ts_ms")
    ts = F.when(ts.between(EARLIEST_MS, LATEST_MS), ts)
    after = get(v, "$.after")
    valid = is_object(v) & op.isin("c", "u", "d") & ts.isNotNull() & ((op == "d") | is_object(after))
    valid = F.coalesce(valid, F.lit(False))
    reason = F.when(value.isNull(), "tombstone").when(v.isNull(), "bad_json").when(~valid, "bad_shape")
    staged = messages.select(
        "kafka_partition",
        "kafka_offset",
        "key",
        "kafka_ts",
        "value",
        reason.alias("reason"),
        F.when(valid, op).alias("op"),
        F.when(valid, ts).alias("ts_ms"),
        F.when(valid & (op != "d"), after).alias("_after"),
    )
    return staged.select(
        "kafka_partition",
        "kafka_offset",
        "key",
        "kafka_ts",
        "value",
        "reason",
        "op",
        "ts_ms",
        F.timestamp_millis("ts_ms").alias("event_time"),
        *record_columns(F.col("_after")),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset); replayed rows are exact copies."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def typed_changes(messages: DataFrame) -> DataFrame:
    """One row per distinct message with reason, op, event_time and the record fields."""
    return parse_changes(distinct_messages(messages)).select(
        "kafka_partition", "kafka_offset", "key", "kafka_ts", "reason", "op", "event_time", *RECORD_FIELDS
    )


def last_change_per_key(changes: DataFrame) -> DataFrame:
    """Per key, the deciding valid message: op, ts_ms and record fields of the greatest order.

    ``max_by`` aggregates partially on every task, so a key with many
    changes does not pile up on one reducer.
    """
    payload = F.struct("op", "ts_ms", *RECORD_FIELDS).alias("p")
    # Invalid messages get a NULL order, which max_by and max skip; a Filter
    # here would be pushed below the JSON parse and repeat it.
    order = F.when(F.col("reason").isNull(), change_order())
    return (
        changes.groupBy("key")
        .agg(F.max_by(payload, order).alias("p"), F.max(order).alias("order"))
        .where(F.col("order").isNotNull())
        .select("key", "p.*", "order")
    )


def merge_changes(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Current complaint table: the latest stored version per id with the change feed applied.

    Deletes remove the id; creates and updates set all 19 fields from the
    message (complaint_id = key) and keep the stored batch_id (NULL for new
    ids). Ids without valid messages keep their stored row with NULL
    ``last_ts_ms``. Both sides arrive hash-partitioned on the id from their
    own aggregations, so the full outer join adds no shuffle.
    """
    base = latest_records(stored)
    last = last_change_per_key(parse_changes(distinct_messages(messages)))
    b = base.alias("b")
    c = last.alias("c")
    joined = b.join(c, F.col("b.complaint_id") == F.col("c.key"), "full")
    changed = F.col("c.key").isNotNull()
    cols = []
    for name in RECORD_FIELDS:
        src = F.col("c.key") if name == "complaint_id" else F.col(f"c.{name}")
        cols.append(F.when(changed, src).otherwise(F.col(f"b.{name}")).alias(name))
    return joined.where(~changed | (F.col("c.op") != "d")).select(
        *cols, F.col("b.batch_id").alias("batch_id"), F.when(changed, F.col("c.ts_ms")).alias("last_ts_ms")
    )


def current_state(winners: DataFrame) -> DataFrame:
    """Rows of keys whose deciding change is a create or update, as the current table."""
    return winners.where(F.col("op") != "d").select(
        *[F.col("key").alias("complaint_id") if n == "complaint_id" else F.col(n) for n in RECORD_FIELDS],
        F.col("ts_ms").alias("last_ts_ms"),
    )


def quarantined(messages: DataFrame) -> DataFrame:
    """Tombstones and malformed messages as consumed, each once, with their reason."""
    columns = ["kafka_partition", "kafka_offset", "key", "value", "kafka_ts", "reason"]
    return only_where(parse_changes(distinct_messages(messages)), F.col("reason").isNotNull(), columns)


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: its range of offsets, distinct messages, replayed rows, missing offsets and gaps.

    Every offset also announces the one after it. An offset that nothing
    announces begins a run, and there is one gap less than there are runs. So
    gaps are found by aggregation alone, however many rows a partition has.
    """
    at = F.col("kafka_offset")
    announced = F.explode(F.array(F.struct(at.alias("at"), F.lit(1).alias("n")), F.struct((at + 1).alias("at"), F.lit(0).alias("n"))))
    offsets = messages.select("kafka_partition", announced.alias("o")).groupBy("kafka_partition", "o.at").agg(
        F.sum("o.n").alias("copies"), F.min("o.n").alias("own")
    )
    present = offsets.where(F.col("copies") > 0).groupBy("kafka_partition").agg(
        F.min("at").alias("first_offset"),
        F.max("at").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("copies") - 1).alias("replayed_rows"),
        F.count_if(F.col("own") == 1).alias("runs"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return present.select(
        "kafka_partition", "first_offset", "last_offset", "messages", "replayed_rows", missing.alias("missing"), (F.col("runs") - 1).alias("gaps")
    )


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar day of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def complaint_history(messages: DataFrame) -> DataFrame:
    """Every version of every complaint with the time from which and until which it held.

    Of a complaint's valid messages with one commit time the last to arrive
    counts. A version ends with the complaint's next change; deletions end
    versions and start none. The next change is looked up within the day, and
    for a day's last one among the days' first changes, so no task has to
    hold all changes of a complaint.
    """
    parsed = parse_changes(messages).withColumn("day", utc_day_of_millis(F.col("ts_ms")))
    fields = [f for f in RECORD_FIELDS if f != "complaint_id"]
    valid = only_where(parsed, F.col("reason").isNull(), ["key", "day", "ts_ms", "kafka_ts", "kafka_partition", "kafka_offset", "op", *fields])
    counting = valid.groupBy("key", "day", "ts_ms").agg(
        F.max_by(F.struct("op", *fields), F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("p")
    )
    counting = checkpointed(counting)
    next_day = F.lead("first_ms").over(Window.partitionBy("key").orderBy("day"))
    days = counting.groupBy("key", "day").agg(F.min("ts_ms").alias("first_ms")).select("key", "day", next_day.alias("next_day_ms"))
    in_day = F.lead("ts_ms").over(Window.partitionBy("key", "day").orderBy("ts_ms"))
    versions = counting.withColumn("next_ms", in_day).join(days, ["key", "day"]).where(F.col("p.op") != "d")
    return versions.select(
        *[F.col("key").alias(f) if f == "complaint_id" else F.col(f"p.{f}") for f in RECORD_FIELDS],
        "p.op",
        F.col("ts_ms").alias("from_ms"),
        F.coalesce("next_ms", "next_day_ms").alias("to_ms"),
    )


def open_complaints_daily(messages: DataFrame) -> DataFrame:
    """Complaints that existed, and those still in progress, at the end of each UTC day with a change.

    A complaint's changes are reduced to its state at the end of each of its
    days. Only the differences to its day before are added up per day, and
    the running total over the days gives the backlog.
    """
    parsed = parse_changes(messages)
    state = F.struct((F.col("op") != "d").alias("exists"), ((F.col("op") != "d") & F.col("company_response").eqNullSafe("In progress")).alias("waits"))
    order = F.when(F.col("reason").isNull(), change_order())
    ends = parsed.groupBy("key", utc_day_of_millis(F.col("ts_ms")).alias("day")).agg(F.max_by(state, order).alias("s")).where(F.col("s").isNotNull())
    before = Window.partitionBy("key").orderBy("day")

    def change(flag: str) -> Column:
        now = F.col(f"s.{flag}").cast("int")
        return (now - F.lag(now, 1, 0).over(before)).alias(flag)

    daily = ends.select("day", change("exists"), change("waits")).groupBy("day").agg(F.sum("exists").alias("exists"), F.sum("waits").alias("waits"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", F.sum("exists").over(so_far).alias("complaints"), F.sum("waits").over(so_far).alias("in_progress"))
