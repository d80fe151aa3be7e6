"""A current complaint table kept by polling the search API, where no change feed is at hand.

Each micro-batch lands the answers of its polls, failed ones included, and
everything later reads what landed, so no request is made twice. The records
found are folded into the current table: per complaint, its latest record and
when it was first seen. Complaints that later answers leave out stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlens.operators.ingest import explode_records, parse_responses
from complaintlens.schema import RECORD_FIELDS, RECORD_SCHEMA, RESPONSE_SCHEMA
from complaintlens.sources.api import poll_pages
from complaintlens.sources.keyed_table import KeyedTable
from complaintlens.sources.tables import spread
from complaintlens.streaming.runner import read_epochs, run_available, write_epoch

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("complaint_id", T.StringType()),
        T.StructField("record", RECORD_SCHEMA),
        T.StructField("seen", T.StructType([T.StructField("at", T.TimestampType()), T.StructField("request_id", T.LongType()), T.StructField("pos", T.IntegerType())])),
        T.StructField("first_seen_at", T.TimestampType()),
    ]
)


def _latest() -> list[Column]:
    return [F.max_by("record", "seen").alias("record"), F.max("seen").alias("seen"), F.min("first_seen_at").alias("first_seen_at")]


def seen_table(root: str, parts: int = 64) -> KeyedTable:
    return KeyedTable(f"{root}/current", SEEN_SCHEMA, "complaint_id", _latest, parts)


def seen_records(responses: DataFrame) -> DataFrame:
    """Every record of the successful answers, in the columns of the current table."""
    parsed = parse_responses(responses).withColumn("hits", F.when(F.col("ok"), F.col("hits")))
    records = explode_records(parsed, ("requested_at", "request_id"))
    seen = F.struct(F.col("requested_at").alias("at"), "request_id", "pos")
    return records.select("complaint_id", F.struct(*RECORD_FIELDS).alias("record"), seen.alias("seen"), F.col("requested_at").alias("first_seen_at"))


def run_polling(spark: SparkSession, root: str, parts: int = 64, **options: str) -> str:
    """Make the polls that are due since the last run with the same ``root``; ``options`` are those of the API source."""
    table = seen_table(root, parts)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{root}/answers", epoch_id)
        landed = spark.read.schema(RESPONSE_SCHEMA).parquet(f"{root}/answers/epoch={epoch_id}")
        table.upsert(seen_records(spread(landed)), epoch_id)

    run_available(poll_pages(spark, **options), handle, f"{root}/_checkpoint")
    return root


def answers(spark: SparkSession, root: str) -> DataFrame:
    """Every answer that was landed, in the layout of the responses table."""
    return read_epochs(spark, f"{root}/answers", RESPONSE_SCHEMA)


def current_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The latest record of every complaint, with the times at which that record and the complaint were first returned."""
    rows = seen_table(root).read(spark).where("complaint_id IS NOT NULL")
    return rows.select("record.*", F.col("seen.at").alias("seen_at"), "first_seen_at")
