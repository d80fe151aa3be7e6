"""Exchange complaints with other tools as CSV.

Files are UTF-8 with commas and a header line. A null field is written as
nothing and an empty text as two quotes, so they stay apart. Each file holds a
bounded number of records: a quoted field may contain line breaks, so a file
can only be read by one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlens.schema import STORED_COLUMNS, STORED_SCHEMA

QUOTING = {"quote": '"', "escape": '"'}


def export_csv(complaints: DataFrame, path: str, records_per_file: int = 200_000) -> None:
    """Write the stored columns of all rows to the new folder ``path``."""
    writer = complaints.select(*STORED_COLUMNS).write.options(**QUOTING, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.option("maxRecordsPerFile", records_per_file).csv(path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``raw``: the text of every record below the header lines of the files in ``path``.

    Read as if records had one field only, all others are malformed, and Spark
    hands out the text of malformed records as it stands in the file.
    """
    one_field = spark.read.schema("field string, record string").options(**QUOTING, header=True, multiLine=True, columnNameOfCorruptRecord="record")
    return one_field.csv(path).select(F.coalesce("record", "field", F.lit("")).alias("raw"))


def parse_csv(records: DataFrame) -> DataFrame:
    """The stored columns of each record, its ``raw`` text and the ``reason`` why it is damaged, null if it isn't.

    A record is damaged if it doesn't have one field per stored column, if its
    ``batch_id`` is no integer, or if ``has_narrative`` is neither true, false
    nor null. Nothing is trimmed or repaired.
    """
    # Nothing, not a certain text, stands for null, so the text that the parser takes for null is one that nobody can have written.
    options = QUOTING | {"multiLine": "true", "lineSep": "\n", "nullValue": uuid.uuid4().hex, "columnNameOfCorruptRecord": "malformed"}
    fields = F.from_csv("raw", ", ".join(f"{c} string" for c in (*STORED_COLUMNS, "malformed")), options)
    parsed = records.select("raw", fields.alias("r")).select("raw", "r.*")
    whole = F.col("batch_id").rlike(r"\A[+-]?[0-9]+\z") & F.expr("try_cast(batch_id AS int)").isNotNull()
    reason = (
        F.when(F.col("malformed").isNotNull(), "fields")
        .when(~F.coalesce(whole, F.lit(False)), "batch_id")
        .when(~F.coalesce(F.col("has_narrative").isin("true", "false"), F.lit(True)), "has_narrative")
    )
    typed = {"batch_id": F.expr("try_cast(batch_id AS int)"), "has_narrative": F.col("has_narrative") == "true"}
    return parsed.select(*[typed.get(c, F.col(c)).alias(c) for c in STORED_COLUMNS], "raw", reason.alias("reason"))


IMPORTED_SCHEMA = T.StructType([*STORED_SCHEMA.fields, T.StructField("raw", T.StringType()), T.StructField("reason", T.StringType())])


def import_csv(spark: SparkSession, source: str, target: str) -> None:
    """Read the CSV files in ``source`` once and write them to the new folder ``target``, damaged records apart."""
    damaged = F.col("reason").isNotNull()
    parsed = parse_csv(csv_records(spark, source)).withColumns({"damaged": damaged, "raw": F.when(damaged, F.col("raw"))})
    parsed.write.partitionBy("damaged").parquet(target)


def _part(spark: SparkSession, target: str, damaged: str) -> DataFrame:
    return spark.read.schema(T.StructType([*IMPORTED_SCHEMA.fields, T.StructField("damaged", T.StringType())])).parquet(target).where(F.col("damaged") == damaged)


def imported(spark: SparkSession, target: str) -> DataFrame:
    """The undamaged records of an import."""
    return _part(spark, target, "false").select(*STORED_COLUMNS)


def rejects(spark: SparkSession, target: str) -> DataFrame:
    """The damaged records of an import: their raw text, and whether the ``fields``, ``batch_id`` or ``has_narrative`` are to blame."""
    return _part(spark, target, "true").select("raw", "reason")
