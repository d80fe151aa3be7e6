"""Structured Streaming plumbing shared by the streaming jobs.

Streams read Parquet landing folders with a fixed schema. Outputs are
written by ``foreachBatch`` into one sub-folder per micro-batch
(``epoch=<id>``) in overwrite mode. After a failure Spark replays the
micro-batch whose commit is missing with the same offsets, and the rewrite
replaces that epoch's files, so every input row lands exactly once across
stops and restarts. Readers take the union of all epochs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files landed in folder ``path`` as a stream.

    ``max_files_per_trigger`` bounds each micro-batch, so a first run over a
    large backlog proceeds in bounded steps instead of one huge batch.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def landed_table(data_dir: str, name: str) -> str:
    """Stream source for a landed table, whether it is stored as a folder of part files or as one file.

    Spark streams refuse the path of a file, but not a pattern that matches it.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> None:
    """Replace this micro-batch's part of ``table``; replays of the same epoch overwrite it."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All micro-batch parts of ``table`` (without the epoch column); empty when none were written."""
    try:
        return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


def run_available(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    timeout_s: float | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop.

    Offsets, state and commits live under ``checkpoint``; starting again
    with the same folder resumes after the last committed micro-batch.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def timed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use the state store that keyed state with timers needs; others of the session may use another."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(provider, before)
