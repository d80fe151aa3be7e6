"""The change feed as a stream: one streaming pass, several incremental outputs.

The streaming pass reads landed messages, drops those that an earlier
micro-batch has stored (a replay repeats the arrival time, so only that range
of the stored messages is compared) and writes per micro-batch:

* ``messages``: every distinct message, typed (the log the views read);
* ``late``: valid messages that reached the topic more than ``late_after``
  after their commit time (the rows an event-time watermark would drop);
* ``quarantine``: tombstones and malformed messages with their reason.

On request it also keeps two tables up to date while it runs, of which a
micro-batch rewrites only the parts that its keys belong to:

* ``current``: the deciding change of every key;
* ``changes``: every change once, with its earliest copy and their number.

The other query functions below are views over the messages: they aggregate
what the stream appended, so late and out-of-order changes count where
their commit time puts them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlens.operators.changes import MESSAGE_KEY, change_order, current_state, distinct_messages, parse_changes, utc_day_of_millis
from complaintlens.operators.profiles import fill_days
from complaintlens.schema import CHANGE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA
from complaintlens.sources.keyed_table import KeyedTable
from complaintlens.streaming.runner import read_epochs, read_stream, run_available, write_epoch

MESSAGE_SCHEMA = T.StructType(
    list(CHANGE_SCHEMA.fields)
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
    + list(RECORD_SCHEMA.fields)
)

LATE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("delay_seconds", T.DoubleType()),
    ]
)

_PLACE = [T.StructField("kafka_ts", T.TimestampType()), T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())]

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("last", T.StructType([T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()), *RECORD_SCHEMA.fields])),
        T.StructField("order", T.StructType([T.StructField("ts_ms", T.LongType()), *_PLACE])),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change", T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])),
        T.StructField("first", T.StructType(_PLACE)),
        T.StructField("copies", T.LongType()),
    ]
)


@dataclass
class ChangeStreamTables:
    """Folders the change stream writes below ``root``."""

    root: str

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @cached_property
    def current(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/current", CURRENT_SCHEMA, "key", lambda: [F.max_by("last", "order").alias("last"), F.max("order").alias("order")])

    @cached_property
    def changes(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/changes", CHANGES_SCHEMA, "change", lambda: [F.min("first").alias("first"), F.sum("copies").alias("copies")])

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def late_messages(typed: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Valid messages whose arrival trails their commit time by more than ``late_after_s`` seconds."""
    delay = F.unix_micros("kafka_ts").cast("double") / 1e6 - F.col("ts_ms").cast("double") / 1e3
    return typed.where(F.col("reason").isNull()).select(
        "kafka_partition", "kafka_offset", "key", "op", "event_time", "kafka_ts", delay.alias("delay_seconds")
    ).where(F.col("delay_seconds") > late_after_s)


def new_messages(batch: DataFrame, tables: ChangeStreamTables, epoch_id: int) -> DataFrame:
    """The messages of a micro-batch that no earlier one has stored, each once.

    Replays are exact copies, so only stored messages of the batch's own range
    of arrival times are read. The batch's own output is left out: after a
    failure the same micro-batch comes again.
    """
    once = distinct_messages(batch)
    first, last = batch.agg(F.min("kafka_ts"), F.max("kafka_ts")).first()
    if first is None:
        return once
    stored = read_epochs(batch.sparkSession, tables.messages, T.StructType([*MESSAGE_SCHEMA, T.StructField("epoch", T.LongType())]))
    earlier = stored.where((F.col("epoch") != epoch_id) & F.col("kafka_ts").between(first, last))
    return once.join(earlier.select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti")


def run_change_stream(
    spark: SparkSession,
    source: str,
    root: str,
    late_after_s: float = 3600.0,
    max_files_per_trigger: int | None = 1000,
    keep: tuple[str, ...] = (),
) -> ChangeStreamTables:
    """Run the streaming pass over everything landed in folder ``source`` and return its output folders.

    ``keep`` names the tables to keep up to date: ``current``, ``changes``. A
    table is complete only if every run with the same ``root`` keeps it.
    Replayed messages are dropped however late they come; see ``new_messages``.

    Calling it again with the same ``root`` resumes from the checkpoint and
    processes only messages landed since.
    """
    tables = ChangeStreamTables(root)
    stream = read_stream(spark, source, CHANGE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        typed = parse_changes(new_messages(batch, tables, epoch_id)).select(*MESSAGE_SCHEMA.fieldNames()).persist()
        try:
            write_epoch(typed, tables.messages, epoch_id)
            write_epoch(late_messages(typed, late_after_s), tables.late, epoch_id)
            write_epoch(typed.where(F.col("reason").isNotNull()).select("kafka_partition", "kafka_offset", "key", "kafka_ts", "value", "reason"), tables.quarantine, epoch_id)
            if "current" in keep:
                tables.current.upsert(typed.where("reason IS NULL").select("key", F.struct("op", "ts_ms", *RECORD_FIELDS).alias("last"), change_order().alias("order")), epoch_id)
            if "changes" in keep:
                first = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
                tables.changes.upsert(typed.select(F.struct("key", "value").alias("change"), first.alias("first"), F.lit(1).cast("long").alias("copies")), epoch_id)
        finally:
            typed.unpersist()

    run_available(stream, handle, tables.checkpoint)
    return tables


def messages(spark: SparkSession, tables: ChangeStreamTables) -> DataFrame:
    return read_epochs(spark, tables.messages, MESSAGE_SCHEMA)


def distinct_changes(msgs: DataFrame) -> DataFrame:
    """One row per change (equal key and value), the copy with the smallest (kafka_ts, partition, offset), and copies."""
    first = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    return msgs.groupBy("key", "value").agg(
        F.min_by(F.struct(*MESSAGE_SCHEMA.fieldNames()), first).alias("m"), F.count(F.lit(1)).alias("copies")
    ).select("m.*", "copies")


def dedup_view(spark: SparkSession, tables: ChangeStreamTables) -> DataFrame:
    """The kept ``changes``: the earliest copy of each, and how many there are."""
    return tables.changes.read(spark).select("first.kafka_partition", "first.kafka_offset", "change.key", "change.value", "first.kafka_ts", "copies")


def late_view(spark: SparkSession, tables: ChangeStreamTables) -> DataFrame:
    return read_epochs(spark, tables.late, LATE_SCHEMA)


def current_view(spark: SparkSession, tables: ChangeStreamTables) -> DataFrame:
    """The kept ``current`` complaints; deleted keys are absent."""
    return current_state(tables.current.read(spark).select("key", "last.*"))


def daily_change_counts(spark: SparkSession, tables: ChangeStreamTables) -> DataFrame:
    """Per (UTC day of commit time, op): distinct changes and distinct complaints."""
    valid = distinct_changes(messages(spark, tables)).where(F.col("reason").isNull())
    return valid.groupBy(utc_day_of_millis(F.col("ts_ms")).alias("day"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("key").alias("complaints")
    )


def company_sliding_counts(spark: SparkSession, tables: ChangeStreamTables, length: str = "7 days", slide: str = "1 day") -> DataFrame:
    """Distinct complaints created or updated per company in sliding event-time windows."""
    valid = messages(spark, tables).where(F.col("reason").isNull() & F.col("op").isin("c", "u"))
    w = F.window("event_time", length, slide)
    return valid.groupBy(w.alias("w"), "company").agg(F.count_distinct("key").alias("complaints")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "company", "complaints"
    )


def change_sessions(spark: SparkSession, tables: ChangeStreamTables, gap_ms: int = 86_400_000) -> DataFrame:
    """Per key, runs of changes less than ``gap_ms`` apart; a session ends that long after its last change.

    Spark joins changes exactly one gap apart, so its gap is a millisecond shorter.
    """
    valid = distinct_changes(messages(spark, tables)).where(F.col("reason").isNull())
    s = F.session_window("event_time", f"{gap_ms - 1} milliseconds")
    return valid.groupBy("key", s.alias("s")).agg(
        F.count(F.lit(1)).alias("changes"), F.sort_array(F.collect_set("op")).alias("ops")
    ).select("key", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("INTERVAL 1 MILLISECOND")).alias("session_end"), "changes", "ops")


def spike_alerts(spark: SparkSession, tables: ChangeStreamTables, factor: float = 2.0, days: int = 7) -> DataFrame:
    """Per arrival day on a gap-free calendar: changes, mean of the previous ``days`` days, and the alert flag.

    The windows run over one row per calendar day.
    """
    changes = distinct_changes(messages(spark, tables)).select(utc_day_of_millis(F.unix_millis("kafka_ts")).alias("day"))
    daily = changes.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    filled = fill_days(daily).withColumnRenamed("n", "changes")
    w = Window.orderBy("day")
    prior = F.coalesce(F.sum("changes").over(w.rowsBetween(-days, -1)), F.lit(0)) / F.lit(float(days))
    position = F.row_number().over(w)
    return filled.select(
        "day", "changes", prior.alias("baseline"), ((position > days) & (F.col("changes") > factor * prior)).alias("alert")
    )

