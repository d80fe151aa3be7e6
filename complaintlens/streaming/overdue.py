"""Alerts on complaints that are still in progress when their response is due.

Every complaint has keyed state: its changes up to the due time and what was
last reported. A timer in event time goes off when the stream has passed the
due time, so a complaint that nobody touches alerts too. A message that arrives
late can still change the state at the due time; then the alert is raised or
withdrawn after the fact. Reports are numbered, and the alert table keeps the
last one of each complaint.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from complaintlens.operators.changes import parse_changes
from complaintlens.schema import CHANGE_SCHEMA
from complaintlens.sources.keyed_table import KeyedTable
from complaintlens.streaming.runner import read_stream, run_available, timed_state

DUE_AFTER_MS = 15 * 86_400_000
CHANGE = "ts_ms long, kafka_us long, kafka_partition int, kafka_offset long, op string, waits boolean, company string"
REPORT_SCHEMA = (
    T.StructType()
    .add("complaint_id", "string")
    .add("report", "long")
    .add("overdue", "boolean")
    .add("created_ms", "long")
    .add("due_ms", "long")
    .add("company", "string")
)


class OverdueComplaints(StatefulProcessor):
    """Reports a complaint when its due time has passed in the stream, and again whenever the answer changes."""

    def __init__(self, due_after_ms: int = DUE_AFTER_MS):
        self.due_after_ms = due_after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.changes = handle.getListState("changes", CHANGE)
        self.told = handle.getValueState("told", REPORT_SCHEMA)

    def _report(self, key: tuple, changes: list[tuple], now_ms: int) -> Iterator[Row]:
        created = min((c[0] for c in changes if c[4] == "c"), default=None)
        if created is None:
            return
        due = created + self.due_after_ms
        if due > now_ms:
            self.handle.registerTimer(due)
            return
        last = max((c for c in changes if c[0] <= due), key=lambda c: c[:4])
        told = self.told.get()
        overdue = last[4] != "d" and last[5]
        answer = (overdue, created, due, last[6]) if overdue else (False, None, None, None)
        if answer == (tuple(told)[2:] if told else (False, None, None, None)):
            return
        report = (key[0], (told[1] if told else 0) + 1, *answer)
        self.told.update(report)
        yield Row(**dict(zip(REPORT_SCHEMA.fieldNames(), report)))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = {tuple(c) for c in self.changes.get()} if self.changes.exists() else set()
        changes = known | {tuple(r)[1:] for r in rows}
        # An earlier creation only moves the due time forward, so later changes never count again.
        due = min((c[0] for c in changes if c[4] == "c"), default=float("inf")) + self.due_after_ms
        kept = [c for c in changes if c[0] <= due]
        if set(kept) != known:
            self.changes.put(kept)
        yield from self._report(key, kept, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._report(key, [tuple(c) for c in self.changes.get()], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def alert_table(root: str, parts: int = 16) -> KeyedTable:
    values = REPORT_SCHEMA.fieldNames()[2:]
    return KeyedTable(f"{root}/alerts", REPORT_SCHEMA, "complaint_id", lambda: [F.max("report").alias("report"), *[F.max_by(c, "report").alias(c) for c in values]], parts)


def watched_changes(messages: DataFrame) -> DataFrame:
    """The valid changes with what the alerts need of them; the stream's time is their commit time.

    The time column is left out afterwards: Spark would drop late rows by it,
    and they count here.
    """
    waits = F.coalesce(F.col("company_response") == "In progress", F.lit(False))
    typed = parse_changes(messages).withColumn("valid", F.col("reason").isNull()).withWatermark("event_time", "0 seconds")
    return typed.where("valid").select(
        "key", "ts_ms", F.unix_micros("kafka_ts").alias("kafka_us"), "kafka_partition", "kafka_offset", "op", waits.alias("waits"), "company"
    )


def run_overdue_stream(
    spark: SparkSession, source: str, root: str, due_after_ms: int = DUE_AFTER_MS, max_files_per_trigger: int | None = 1000, parts: int = 16
) -> str:
    """Follow all messages landed in ``source`` since the last run with the same ``root`` and keep its alert table."""
    table = alert_table(root, parts)
    reports = watched_changes(read_stream(spark, source, CHANGE_SCHEMA, max_files_per_trigger)).groupBy("key").transformWithState(
        OverdueComplaints(due_after_ms), REPORT_SCHEMA, "Update", "EventTime"
    )
    with timed_state(spark):
        run_available(reports, table.upsert, f"{root}/_checkpoint", output_mode="update")
    return root


def overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand: complaint_id, created_ms, due_ms and company."""
    return alert_table(root).read(spark).where("overdue").select("complaint_id", "created_ms", "due_ms", "company")
