"""Rows that micro-batches add to keys, kept as a log with now and then a summary.

Each micro-batch writes its rows to a folder of its own, so its cost depends on
its own size only, and a replayed one replaces its folder. After every few
micro-batches all rows so far are combined into one row per key. Readers start
from the newest summary and add the later folders, so neither a read nor the
next summary goes through the whole history again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.streaming.sink import VersionedTable

# Micro-batches from one summary to the next.
SUMMARY_EVERY = 16


class ChangeLog:
    """``combine`` turns rows of ``schema`` into one row per key of the same columns.

    It must give the same result when it is applied to parts first.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame],
                 every: int = SUMMARY_EVERY):
        self.spark, self.path, self.schema, self.combine, self.every = spark, path, schema, combine, every
        self.summaries = VersionedTable(spark, f"{path}/summaries", schema)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self.combine(rows).write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        if batch_id % self.every == self.every - 1:
            self.summaries.write(self.combine(self._rows(batch_id + 1)), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """One row per key from all micro-batches, or from those before a given one."""
        return self.combine(self._rows(before))

    def changes(self, batch_id: int) -> DataFrame:
        """The rows of one micro-batch, as they were written."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/changes/batch={batch_id}")

    def _rows(self, before: int | None) -> DataFrame:
        known = self.summaries.latest(before)
        later = (self.spark.read.schema(f"{self.schema}, batch bigint").parquet(f"{self.path}/changes")
                 .where(F.col("batch") > (-1 if known is None else known)))
        if before is not None:
            later = later.where(F.col("batch") < before)
        rows = later.drop("batch")
        return rows if known is None else rows.unionByName(self.summaries.read(known))
