"""How soon a complaint is fetched from the search API after it changed at the source.

Changes and fetched pages arrive as two streams. Every complaint keeps its
changes and fetches of the last 30 days in keyed state, where each side finds
the other. What comes when its partners may have left the state goes to a side
table; the complaints named there are matched anew over all their rows when the
result is read, so late rows count like any others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from complaintlens.operators.changes import parse_changes
from complaintlens.operators.ingest import explode_records, parse_responses
from complaintlens.schema import CHANGE_SCHEMA, RESPONSE_SCHEMA
from complaintlens.sources.keyed_table import KeyedTable
from complaintlens.streaming.runner import read_epochs, read_stream, run_available, timed_state, write_epoch

#: A fetch answers the changes of so many days before it.
WITHIN_MS = 30 * 86_400_000

#: Times are in epoch microseconds. ``changed`` is null in the rows that pass on a fetch.
EVENT_SCHEMA = T.StructType().add("complaint_id", "string").add("changed", "long").add("fetched", "long").add("late", "boolean")
FETCH_SCHEMA = T.StructType().add("complaint_id", "string").add("fetched", "long")
LATE_SCHEMA = T.StructType().add("complaint_id", "string")
MATCH_SCHEMA = T.StructType().add("change", T.StructType().add("complaint_id", "string").add("changed", "long")).add("fetched", "long")


def changes_at(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """complaint_id and ``at`` of every valid creation and update; the stream's time runs ``delay`` behind the latest."""
    typed = parse_changes(messages).withColumn("counts", F.col("op").isin("c", "u"))
    typed = typed.withWatermark("event_time", delay) if delay else typed
    return typed.where("counts").select(F.col("key").alias("complaint_id"), (F.col("ts_ms") * 1000).alias("at"))


def fetches_at(responses: DataFrame, delay: str | None = None) -> DataFrame:
    """complaint_id and ``at`` of every record with an id in a successful response."""
    timed = responses.withWatermark("requested_at", delay) if delay else responses
    parsed = parse_responses(timed.withColumn("at", F.unix_micros("requested_at"))).withColumn("hits", F.when(F.col("ok"), F.col("hits")))
    return explode_records(parsed, ("at",)).where("complaint_id IS NOT NULL").select("complaint_id", "at")


def first_fetches(changes: DataFrame, fetches: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """complaint_id, changed and the first fetch at or after each distinct change, null if none follows in time.

    One pass over each complaint's rows, latest first, in which every change sees the fetch just passed.
    """
    rows = changes.select("complaint_id", "at", F.lit(None).cast("long").alias("fetched")).unionByName(fetches.select("complaint_id", "at", F.col("at").alias("fetched")))
    later = Window.partitionBy("complaint_id").orderBy(F.desc("at"), F.col("fetched").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.distinct().withColumn("next", F.last("fetched", ignorenulls=True).over(later)).where("fetched IS NULL")
    return seen.select("complaint_id", F.col("at").alias("changed"), F.when(F.col("next") - F.col("at") <= within_ms * 1000, F.col("next")).alias("fetched"))


class Refetches(StatefulProcessor):
    """Reports each change with its first fetch so far, and again when an earlier one arrives, and passes on the fetches."""

    def __init__(self, within_ms: int = WITHIN_MS):
        self.within_ms = within_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.changes = handle.getListState("changes", "at long")
        self.fetches = handle.getListState("fetches", "at long")

    def _keep(self, state, times: set[int], now_ms: int) -> list[int]:
        kept = [t for t in times if t // 1000 + self.within_ms >= now_ms]
        if kept:
            state.put([(t,) for t in kept])
        elif state.exists():
            state.clear()
        return kept

    def _store(self, changes: set[int], fetches: set[int], now_ms: int) -> None:
        kept = self._keep(self.changes, changes, now_ms) + self._keep(self.fetches, fetches, now_ms)
        if kept:
            self.handle.registerTimer(min(kept) // 1000 + self.within_ms + 1)

    def _stored(self, state) -> set[int]:
        return {t for (t,) in state.get()} if state.exists() else set()

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        now_ms = timerValues.getCurrentWatermarkInMs()
        new = {(r.at, r.is_fetch) for r in rows}
        old_changes, old_fetches = self._stored(self.changes), self._stored(self.fetches)
        new_changes = {t for t, is_fetch in new if not is_fetch} - old_changes
        new_fetches = {t for t, is_fetch in new if is_fetch} - old_fetches
        changes, fetches = old_changes | new_changes, sorted(old_fetches | new_fetches)
        self._store(changes, set(fetches), now_ms)
        for changed in changes:
            at = bisect_left(fetches, changed)
            first = fetches[at] if at < len(fetches) and fetches[at] - changed <= self.within_ms * 1000 else None
            if changed in new_changes or first in new_fetches:
                yield Row(complaint_id=key[0], changed=changed, fetched=first, late=changed // 1000 + self.within_ms < now_ms)
        for fetched in new_fetches:
            yield Row(complaint_id=key[0], changed=None, fetched=fetched, late=fetched // 1000 < now_ms)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self._store(self._stored(self.changes), self._stored(self.fetches), timerValues.getCurrentWatermarkInMs())
        yield from ()

    def close(self) -> None:
        pass


def match_table(root: str, parts: int = 16) -> KeyedTable:
    return KeyedTable(f"{root}/matches", MATCH_SCHEMA, "change", lambda: [F.min("fetched").alias("fetched")], parts)


def run_refetch_stream(
    spark: SparkSession, changes: str, responses: str, root: str, delay: str = "3 days", max_files_per_trigger: int | None = 1000, parts: int = 16
) -> str:
    """Match all that landed in the folders ``changes`` and ``responses`` since the last run with the same ``root``.

    Rows up to ``delay`` behind the latest of their stream are sure to find their partners in the state.
    """
    table = match_table(root, parts)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            write_epoch(batch.where("changed IS NULL").select("complaint_id", "fetched"), f"{root}/fetches", epoch_id)
            write_epoch(batch.where("late").select("complaint_id").distinct(), f"{root}/late", epoch_id)
            table.upsert(batch.where("changed IS NOT NULL").select(F.struct("complaint_id", "changed").alias("change"), "fetched"), epoch_id)
        finally:
            batch.unpersist()

    changed = changes_at(read_stream(spark, changes, CHANGE_SCHEMA, max_files_per_trigger), delay).withColumn("is_fetch", F.lit(False))
    fetched = fetches_at(read_stream(spark, responses, RESPONSE_SCHEMA, max_files_per_trigger), delay).withColumn("is_fetch", F.lit(True))
    events = changed.unionByName(fetched).groupBy("complaint_id").transformWithState(Refetches(), EVENT_SCHEMA, "Update", "EventTime")
    with timed_state(spark):
        run_available(events, handle, f"{root}/_checkpoint", output_mode="update")
    return root


def refetch_delays(spark: SparkSession, root: str) -> DataFrame:
    """complaint_id, ts_ms, fetched_at and delay_seconds of every change, late ones included."""
    matches = match_table(root).read(spark).select("change.*", "fetched")
    late = read_epochs(spark, f"{root}/late", LATE_SCHEMA).distinct()
    fetches = read_epochs(spark, f"{root}/fetches", FETCH_SCHEMA).withColumnRenamed("fetched", "at")
    anew = first_fetches(matches.withColumnRenamed("changed", "at").join(late, "complaint_id", "left_semi"), fetches.join(late, "complaint_id", "left_semi"))
    rows = matches.join(late, "complaint_id", "left_anti").unionByName(anew)
    return rows.select(
        "complaint_id",
        F.expr("changed div 1000").alias("ts_ms"),
        F.timestamp_micros("fetched").alias("fetched_at"),
        ((F.col("fetched") - F.col("changed")) / 1e6).alias("delay_seconds"),
    )
