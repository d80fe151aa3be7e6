"""Landed API responses as a stream: typed records and an error side output.

Each micro-batch is parsed once (persisted for the two writes) and written
to ``records`` and ``errors`` per epoch; a restart replays the uncommitted
micro-batch with the same files, so every request's records appear once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlens.operators.ingest import explode_records, parse_responses
from complaintlens.schema import RECORD_SCHEMA, RESPONSE_SCHEMA
from complaintlens.streaming.runner import read_epochs, read_stream, run_available, write_epoch

RECORDS_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("frm", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

ERRORS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("frm", T.IntegerType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def run_response_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = 1000) -> str:
    """Ingest everything landed in folder ``source``; outputs go to ``root``/records and ``root``/errors."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_responses(batch).persist()
        try:
            write_epoch(explode_records(parsed.where("ok"), ("request_id", "batch_id", "frm")), f"{root}/records", epoch_id)
            errors = parsed.where(~F.col("ok")).select(*ERRORS_SCHEMA.fieldNames())
            write_epoch(errors, f"{root}/errors", epoch_id)
        finally:
            parsed.unpersist()

    run_available(read_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger), handle, f"{root}/_checkpoint")
    return root


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/records", RECORDS_SCHEMA)


def errors(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/errors", ERRORS_SCHEMA)
