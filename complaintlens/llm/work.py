"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from complaintlens.session import run_folder


#: Folders of the tables stored inside each running ``stored_alone``, the innermost last.
_passing: list[list[str]] = []


def _path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def new_folder(spark: SparkSession, job: str) -> str:
    """A new folder for this run, which Spark deletes when the application ends."""
    folder = run_folder(spark, job)
    files, path = _path(spark, folder)
    files.deleteOnExit(path)
    return folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table and read again, so that later steps and lost executors never compute it anew."""
    folder = new_folder(df.sparkSession, job)
    if _passing:
        _passing[-1].append(folder)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def all_stored_alone(make: Callable[[], list[DataFrame]], jobs: list[str]) -> list[DataFrame]:
    """The rows of each of ``make()`` as a stored table, without the tables that were stored on the way to them.

    Long jobs would otherwise fill the shared folder with tables that nothing reads again.
    """
    passing: list[str] = []
    _passing.append(passing)
    try:
        made = make()
    finally:
        _passing.pop()
    out = [stored(df, job) for df, job in zip(made, jobs, strict=True)]
    for folder in passing:
        files, path = _path(out[0].sparkSession, folder)
        files.delete(path, True)
    return out


def stored_alone(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """The same for one table."""
    return all_stored_alone(lambda: [make()], [job])[0]
