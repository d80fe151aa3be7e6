"""A table with one row per key that is updated in place, also while a stream runs.

Rows are dealt over parts by a hash of their key. An update reads the parts
that its keys belong to, folds the new rows into the old ones and writes these
parts anew; all others stay as they are. A small table of versions says which
writing of each part counts. It is written last, so readers see an update as a
whole or not at all, and one that was interrupted is simply made again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class KeyedTable:
    """``fold`` gives the aggregates that make one row of several with the same key.

    They have to name all other columns of ``schema``, and folding parts first
    has to give the same result, as with ``sum`` or ``max_by`` of a unique order.
    Updates are numbered; making one again with its number replaces it. The
    table keeps no history: give each writer a table of its own.
    """

    path: str
    schema: T.StructType
    key: str
    fold: Callable[[], list[Column]]
    parts: int = 64
    #: Folders written by this run that a later version has replaced; readers of that version may still use them.
    _replaced: list[str] = field(default_factory=list)
    _own: set[int] = field(default_factory=set)

    def _files(self, spark: SparkSession, folder: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

    def versions(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """The version in which each part was last written, at most one entry a part."""
        files, path = self._files(spark, f"{self.path}/versions")
        if not files.exists(path):
            return {}
        names = [int(s.getPath().getName()) for s in files.listStatus(path) if files.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
        names = [n for n in names if before is None or n < before]
        if not names:
            return {}
        return {r.part: r.version for r in spark.read.schema("part int, version long").parquet(f"{self.path}/versions/{max(names)}").collect()}

    def _folder(self, part: int, version: int) -> str:
        return f"{self.path}/data/version={version}/part={part}"

    def _read(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self._folder(p, v) for p, v in sorted(versions.items())])

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of the last finished update."""
        return self._read(spark, self.versions(spark))

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Fold ``rows`` into the table as update number ``version``; later ones have higher numbers."""
        spark = rows.sparkSession
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int").alias("part")
        new = rows.groupBy(self.key).agg(*self.fold()).select(*self.schema.fieldNames(), part).persist()
        try:
            touched = [r.part for r in new.select("part").distinct().collect()]
            if not touched:
                return
            current = self.versions(spark, version)
            old = self._read(spark, {p: current[p] for p in touched if p in current}).select("*", part)
            # Dealt by part, the rows of a key already lie together, so folding them needs no other shuffle.
            merged = old.unionByName(new).repartition("part").groupBy("part", self.key).agg(*self.fold())
            merged.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/data/version={version}")
        finally:
            new.unpersist()
        entries = [(p, v) for p, v in (current | dict.fromkeys(touched, version)).items()]
        spark.createDataFrame(entries, "part int, version long").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/{version}")
        old_entries = [f"{self.path}/versions/{v}" for v in self._own if v < version]
        self._forget(spark, [self._folder(p, current[p]) for p in touched if current.get(p) in self._own] + old_entries)
        self._own.add(version)

    def _forget(self, spark: SparkSession, replaced: list[str]) -> None:
        """Delete what the update before replaced, as far as this run wrote it."""
        for folder in self._replaced:
            files, path = self._files(spark, folder)
            files.delete(path, True)
        self._replaced = [folder for folder in replaced if folder not in self._replaced]
