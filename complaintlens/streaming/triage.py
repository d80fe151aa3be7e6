"""Route incoming complaints by the issue that their narrative is about.

The model is trained once on the stored complaints and saved. Every run of the
stream scores new messages with the saved model and folds the predictions into
a table with one row per complaint and commit time.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlens.operators.changes import parse_changes
from complaintlens.operators.models import fit_issue_model, issue_rows
from complaintlens.operators.reports import text_has_content
from complaintlens.operators.text import TEXT, text_or_empty
from complaintlens.schema import CHANGE_SCHEMA
from complaintlens.sources.keyed_table import KeyedTable
from complaintlens.streaming.runner import read_stream, run_available

SAVED_SCHEMA = T.StructType().add("model", "string")
ROUTED_SCHEMA = (
    T.StructType()
    .add("change", T.StructType().add("complaint_id", "string").add("ts_ms", "long"))
    .add("answer", T.StructType().add("counts", "boolean").add("issue", "string").add("predicted_issue", "string"))
    .add("place", T.StructType().add("kafka_ts", "timestamp").add("kafka_partition", "integer").add("kafka_offset", "long"))
)


def _saved(spark: SparkSession, root: str) -> list[str | None]:
    """The saved model's folder, null if there was nothing to train on; no entry before the training."""
    try:
        return [r.model for r in spark.read.schema(SAVED_SCHEMA).parquet(f"{root}/trained").collect()]
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return []
        raise


def train_triage_model(complaints: DataFrame, root: str) -> None:
    """Train on all stored narratives with an issue and save the model below ``root``, unless there is one already.

    Its name is written last, so a model that was only saved in part is never used.
    """
    spark = complaints.sparkSession
    if _saved(spark, root):
        return
    model, folder = fit_issue_model(issue_rows(complaints)), None
    if model is not None:
        folder = f"{root}/models/{uuid.uuid4().hex}"
        model.save(folder)
    spark.createDataFrame([(folder,)], SAVED_SCHEMA).coalesce(1).write.parquet(f"{root}/trained")


def routed_table(root: str, parts: int = 16) -> KeyedTable:
    return KeyedTable(f"{root}/routed", ROUTED_SCHEMA, "change", lambda: [F.max_by("answer", "place").alias("answer"), F.max("place").alias("place")], parts)


def run_triage_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = 1000, parts: int = 16) -> str:
    """Score all messages landed in ``source`` since the last run with the same ``root``; the model has to be trained before."""
    (folder,) = _saved(spark, root)
    model = None if folder is None else PipelineModel.load(folder)
    table = routed_table(root, parts)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        counts = F.coalesce((F.col("op") != "d") & text_has_content(F.col(TEXT)), F.lit(False))
        # All valid messages are kept: a later one with the same commit time takes an earlier one's place.
        rows = parse_changes(batch).select("key", "ts_ms", "kafka_ts", "kafka_partition", "kafka_offset", "issue", text_or_empty().alias("text"), counts.alias("counts"))
        scored = rows.withColumn("predicted_issue", F.lit(None).cast("string")) if model is None else model.transform(rows)
        change = F.struct(F.col("key").alias("complaint_id"), "ts_ms")
        answer, place = F.struct("counts", "issue", "predicted_issue"), F.struct("kafka_ts", "kafka_partition", "kafka_offset")
        table.upsert(scored.where("ts_ms IS NOT NULL").select(change.alias("change"), answer.alias("answer"), place.alias("place")), epoch_id)

    run_available(read_stream(spark, source, CHANGE_SCHEMA, max_files_per_trigger), handle, f"{root}/_checkpoint")
    return root


def routed_complaints(spark: SparkSession, root: str) -> DataFrame:
    """complaint_id, ts_ms, the issue that the message names and the predicted one, for every version with a narrative."""
    return routed_table(root).read(spark).where("answer.counts").select("change.*", "answer.issue", "answer.predicted_issue")
