"""Fraud alerts from the change feed, one per complaint.

Every micro-batch writes the alerts it finds. A complaint can alert in several
of them, and messages can arrive out of order, so readers take each
complaint's first alert; replays and retries therefore raise no second one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators.changes import parse_changes
from complaintlens.operators.text import TEXT, keyword_label
from complaintlens.schema import CHANGE_SCHEMA
from complaintlens.streaming.runner import read_epochs, read_stream, run_available, write_epoch

ALERT_SCHEMA = "complaint_id string, at struct<alerted_at: timestamp, kafka_partition: int, kafka_offset: bigint>, ts_ms bigint, company string, issue string"


def _first_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("complaint_id").agg(F.min_by(F.struct("at", "ts_ms", "company", "issue"), "at").alias("a")).select("complaint_id", "a.*")


def find_alerts(messages: DataFrame) -> DataFrame:
    """Per complaint, the first created or updated version whose narrative mentions fraud or unauthorized use."""
    typed = parse_changes(messages)
    alerting = F.col("reason").isNull() & (F.col("op") != "d") & (keyword_label(F.col(TEXT)) == 1)
    at = F.struct(F.col("kafka_ts").alias("alerted_at"), "kafka_partition", "kafka_offset")
    # Other messages get a NULL place in the order, which min_by skips; a filter would repeat the JSON parse.
    first = F.min_by(F.struct(at.alias("at"), "ts_ms", "company", "issue"), F.when(alerting, at))
    return typed.groupBy(F.col("key").alias("complaint_id")).agg(first.alias("a")).where(F.col("a").isNotNull()).select("complaint_id", "a.*")


def run_alert_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = 1000) -> str:
    """Look through all messages landed in ``source`` since the last run with the same ``root``."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(find_alerts(batch), f"{root}/alerts", epoch_id)

    run_available(read_stream(spark, source, CHANGE_SCHEMA, max_files_per_trigger), handle, f"{root}/_checkpoint")
    return root


def fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per complaint that has raised an alert, from the message that reached the topic first."""
    schema = spark.createDataFrame([], ALERT_SCHEMA).schema
    return _first_alerts(read_epochs(spark, f"{root}/alerts", schema)).select("complaint_id", "at.alerted_at", "ts_ms", "company", "issue")
