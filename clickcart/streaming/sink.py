"""A keyed result table kept as numbered, immutable versions.

Each merge reads the newest complete version, combines it with new rows and
writes the next version to its own folder; a version counts as complete once
Spark has written its ``_SUCCESS`` marker. A job stopped half-way therefore
never leaves a half-merged table behind: readers keep seeing the previous
version, and rerunning the same merge rewrites the same version number with
the same content. Streaming sinks use the micro-batch id as the version, so a
replayed batch is merged onto the same base as the first attempt.

New rows are read once per merge, so a micro-batch is not computed again.
Keys are compared null-safely, so a NULL key (an unclassified channel, a
missing landing page) is a group like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="
VERSION_DIGITS = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


# Versions this table object wrote that stay on disk after a newer write: the
# newest ones, so a replayed micro-batch still finds the version it merges onto
# and a reader that just opened one can finish.
KEEP_OWN_VERSIONS = 2


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._written: set[int] = set()

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:0{VERSION_DIGITS}d}"

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        fs, jvm = _fs(self.spark, self.path)
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def latest(self, before: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, version: int | None = None) -> DataFrame:
        """The given or newest complete version; an empty table when there is none."""
        v = self.latest() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(v))

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version, then drop the older versions this object itself wrote.

        Versions written by earlier runs are never removed, so a long stream
        keeps a bounded number of its own versions on disk.
        """
        df.write.mode("overwrite").parquet(self._version_path(version))
        self._written.add(version)
        stale = sorted(v for v in self._written if v < version)[:-KEEP_OWN_VERSIONS or None]
        if stale:
            fs, jvm = _fs(self.spark, self.path)
            for v in stale:
                fs.delete(jvm.org.apache.hadoop.fs.Path(self._version_path(v)), True)
                self._written.discard(v)

    def next_version(self) -> int:
        v = self.latest()
        return 0 if v is None else v + 1

    def _base(self, version: int) -> DataFrame:
        return self.read(self.latest(before=version)) if self.latest(before=version) is not None \
            else self.spark.createDataFrame([], self.schema)

    def merge_replace(self, updates: DataFrame, keys: Sequence[str], version: int) -> None:
        """Write ``version``: the rows of ``updates`` replace base rows with equal keys."""
        base = self._base(version)
        both = base.withColumn("_new", F.lit(0)).unionByName(
            updates.select(*base.columns).withColumn("_new", F.lit(1)))
        values = F.struct(*(c for c in base.columns if c not in keys))
        merged = both.groupBy(*keys).agg(F.max_by(values, "_new").alias("_row"))
        self.write(merged.select(*keys, "_row.*").select(*base.columns), version)

    def merge_add(self, deltas: DataFrame, keys: Sequence[str], values: Sequence[str],
                  version: int) -> None:
        """Write ``version``: per key, base values plus the sum of ``deltas``."""
        base = self._base(version)
        both = base.select(*keys, *values).unionByName(deltas.select(*keys, *values))
        merged = both.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
        self.write(merged.where(" OR ".join(f"{v} != 0" for v in values)), version)
