"""Bulk loads of landed API pages into the batch store.

A load covers the 30-day windows of a received-date range. Each page
(batch_id, frm) takes the hits of its latest successful request; a window
fails when one of its pages has no successful request. Windows before the
earliest failed one are stored; the failed window and later ones are not,
and the load then ends with the failure message, like a serial load that
stops at the first error.

Bodies are parsed once. The parsed requests are kept on the executors until
the load is done; what decides about pages and windows are narrow columns of
them, so no body is shuffled. Only one status row per window reaches the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.functions.dates import DEFAULT_END, DEFAULT_START, WINDOW_DAYS, date_windows, window_plan
from complaintlens.operators.ingest import WINDOW_FAILURE, explode_records, page_status, parse_responses, window_totals
from complaintlens.operators.quality import record_digest
from complaintlens.schema import STORED_COLUMNS, STORED_SCHEMA
from complaintlens.session import checkpointed
from complaintlens.sources import store as sinks

log = logging.getLogger(__name__)


class BulkLoadError(RuntimeError):
    """A window of the load could not be fetched; earlier windows were stored."""


#: A list of request ids up to this length is sent to every task.
BROADCAST_ROWS = 1_000_000


@dataclass
class LoadPlan:
    windows: list[tuple[int, object, object]]
    stored: list[int] = field(default_factory=list)
    empty: list[int] = field(default_factory=list)
    failure: str | None = None
    #: The parsed requests, kept until ``release``.
    requests: DataFrame | None = None
    pages: DataFrame | None = None
    _older: DataFrame | None = None

    def superseded(self) -> DataFrame:
        """Ids of the successful requests whose page was fetched again later with success, which are few."""
        again = self.pages.where("successes > 1").select("batch_id", "frm", F.col("winner.request_id").alias("winner"))
        older = self.requests.where("ok").select("request_id", "batch_id", "frm").join(again, ["batch_id", "frm"]).where("request_id != winner")
        self._older = older.select("request_id").persist()
        return F.broadcast(self._older) if self._older.count() <= BROADCAST_ROWS else self._older

    def records(self) -> DataFrame:
        """Raw records of the stored windows (id-less ones included), with batch_id."""
        kept = self.requests.where(F.col("ok") & F.col("batch_id").isin(self.stored)).join(self.superseded(), "request_id", "left_anti")
        return explode_records(kept, ("batch_id",)).select(*STORED_COLUMNS)

    def errors(self) -> DataFrame:
        return self.requests.where(~F.col("ok")).select("request_id", "batch_id", "window_start", "frm", "error_kind", "message")

    def release(self) -> None:
        """Free the parsed requests; tables derived from them have to be written before."""
        for kept in (self.requests, self._older):
            if kept is not None:
                kept.unpersist()


def plan_load(
    spark: SparkSession,
    responses: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    candidates: list[int] | None = None,
    days: int = WINDOW_DAYS,
) -> LoadPlan:
    """Decide which windows to store. ``candidates`` narrows the windows (for resumes)."""
    windows = window_plan(start, end, days)
    if candidates is not None:
        keep = set(candidates)
        windows = [w for w in windows if w[0] in keep]
    plan = LoadPlan(windows=windows)
    ids = [w[0] for w in windows]
    if not ids:
        return plan
    parsed = parse_responses(responses.where(F.col("batch_id").isin(ids)))
    columns = ["request_id", "batch_id", "window_start", "frm", "requested_at", "ok", "hits", "error_kind", "message"]
    plan.requests = parsed.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    plan.pages = page_status(plan.requests)
    status = {r["batch_id"]: r for r in window_totals(plan.pages).collect()}
    for batch_id, window_start, _ in windows:
        s = status.get(batch_id)
        if s is not None and s["failed_pages"] > 0:
            plan.failure = WINDOW_FAILURE.format(start=window_start.isoformat(), error=s["error"])
            break
        plan.stored.append(batch_id)
        if s is None or s["records"] == 0:
            plan.empty.append(batch_id)
    return plan


def window_status(
    spark: SparkSession, responses: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, days: int = WINDOW_DAYS
) -> DataFrame:
    """What a load of the range would do, per window, as a table.

    One row per window: pages landed, pages without a successful request,
    records in the pages' latest successful requests, the first error of a
    failed window, and status: 'stored', 'failed', or 'not_reached' for
    windows after the earliest failed one. Computed entirely on the
    executors, so it can run before a load to decide whether to refetch.
    """
    windows = date_windows(spark, start, end, days)
    ids = [w[0] for w in window_plan(start, end, days)]
    parsed = parse_responses(responses.where(F.col("batch_id").isin(ids)))
    per_window = window_totals(page_status(parsed))
    joined = windows.join(per_window, "batch_id", "left")
    failed = F.coalesce(F.col("failed_pages"), F.lit(0)) > 0
    first_failed = F.min(F.when(failed, F.col("batch_id"))).over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
    status = F.when(failed & (F.col("batch_id") == first_failed), "failed").when(first_failed.isNotNull(), "not_reached").otherwise("stored")
    return joined.select(
        "batch_id",
        "window_start",
        "window_end",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("failed_pages", F.lit(0)).cast("long").alias("failed_pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        status.alias("status"),
        F.when(failed, F.col("error")).alias("error"),
    )


def _finish(plan: LoadPlan, errors_path: str | None, raise_on_failure: bool) -> None:
    if errors_path and plan.requests is not None:
        sinks.replace_errors(plan.errors(), errors_path)
    plan.release()
    if plan.failure:
        if raise_on_failure:
            raise BulkLoadError(plan.failure)
        log.error("%s", plan.failure)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All stored records; none if nothing was ever stored."""
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(store).select(*STORED_COLUMNS)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], STORED_SCHEMA)
        raise


def bulk_load(
    spark: SparkSession,
    responses: DataFrame,
    store: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    errors_path: str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Store every window of the range raw and return the stored records that carry an id.

    Windows before the earliest failed one replace their partitions (empty
    windows included). Failed requests go to ``errors_path``. When a window
    failed, raises ``BulkLoadError`` after storing, or with
    ``raise_on_failure=False`` logs the message and returns what was stored.
    """
    plan = plan_load(spark, responses, start, end)
    if plan.stored:
        sinks.replace_batches(plan.records(), store, plan.empty)
    _finish(plan, errors_path, raise_on_failure)
    if not plan.stored:
        return spark.createDataFrame([], STORED_SCHEMA)
    loaded = spark.read.parquet(store).where(F.col("batch_id").isin(plan.stored) & F.col("complaint_id").isNotNull())
    log.info("bulk load stored %d windows and returns %d records", len(plan.stored), loaded.count())
    return loaded.select(*STORED_COLUMNS)


def stored_batches(spark: SparkSession, store: str) -> list[int]:
    """Batch ids that have at least one stored row (one row per batch reaches the driver)."""
    return [r[0] for r in read_store(spark, store).select("batch_id").distinct().collect()]


def resume_bulk_load(
    spark: SparkSession,
    responses: DataFrame,
    store: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    errors_path: str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load only the range's windows that have no stored rows yet; return the whole store.

    Existing partitions are not rewritten. Rerunning adds nothing.
    """
    present = set(stored_batches(spark, store))
    missing = [w[0] for w in window_plan(start, end) if w[0] not in present]
    plan = plan_load(spark, responses, start, end, candidates=missing)
    added = [b for b in plan.stored if b not in plan.empty]
    if added:
        sinks.add_batches(plan.records().where(F.col("batch_id").isin(added)), store)
    _finish(plan, errors_path, raise_on_failure)
    return read_store(spark, store)


def reload_range(
    spark: SparkSession,
    responses: DataFrame,
    store: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    errors_path: str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Replace each reloaded window's partition with fresh raw records; return the whole store.

    Windows before the earliest failed one are reloaded, emptied ones
    included; other partitions are untouched. Reloading twice gives the
    same store.
    """
    plan = plan_load(spark, responses, start, end)
    if plan.stored:
        sinks.replace_batches(plan.records(), store, plan.empty)
    _finish(plan, errors_path, raise_on_failure)
    return read_store(spark, store)


def reload_diff(spark: SparkSession, stored: DataFrame, responses: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """What reloading the range would do to each complaint of each window: add, remove, change or keep it.

    Only windows that a reload would replace are compared. Records are
    compared by digest and counted per digest first, so an id with very many
    rows, such as NULL, never gathers in one task.
    """
    plan = plan_load(spark, responses, start, end)

    def side(rows: DataFrame, is_stored: int) -> DataFrame:
        own = F.lit(is_stored).cast("long")
        return rows.select("batch_id", "complaint_id", record_digest().alias("digest"), own.alias("stored"), (1 - own).alias("landed"))

    both = side(stored.where(F.col("batch_id").isin(plan.stored)), 1).unionByName(side(plan.records(), 0))
    versions = both.groupBy("batch_id", "complaint_id", "digest").agg(F.sum("stored").alias("stored"), F.sum("landed").alias("landed"))
    compared = versions.groupBy("batch_id", "complaint_id").agg(
        F.sum("stored").alias("stored_rows"), F.sum("landed").alias("landed_rows"), F.min((F.col("stored") > 0) & (F.col("landed") > 0)).alias("same")
    )
    change = F.when(F.col("stored_rows") == 0, "added").when(F.col("landed_rows") == 0, "removed").when(F.col("same"), "same").otherwise("changed")
    try:
        return checkpointed(compared.select("batch_id", "complaint_id", "stored_rows", "landed_rows", change.alias("change")))
    finally:
        plan.release()
