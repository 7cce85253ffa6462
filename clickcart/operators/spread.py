"""Joins that deal the rows of one busy key to several tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of a busy key are dealt to.
PARTS = 16
# Rows are counted in groups of keys. The keys of a group with more rows than this are busy.
GROUPS, BUSY_ROWS = 1 << 16, 100_000


def key_parts(rows: DataFrame, key: str) -> Column:
    """How many parts the rows of a key are dealt to: PARTS if ``rows`` holds very many of it, else 1."""
    group = F.pmod(F.hash(key), F.lit(GROUPS))
    busy = (rows.groupBy(group.alias("_group")).count().where(F.col("count") > BUSY_ROWS)
            .agg(F.collect_list("_group")).scalar())
    return F.when(F.array_contains(busy, group), F.lit(PARTS)).otherwise(F.lit(1))


def spread_join(rows: DataFrame, few: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``few`` on ``key``, however many rows one key holds.

    A hash of the column ``by`` deals each row to one of the parts of its key, and
    the rows of ``few`` are repeated for each part. Only busy keys have more than
    one, so ``few`` hardly grows. ``how`` is ``inner`` or ``left_semi``.
    """
    parts = few.withColumn("_part", F.explode(F.sequence(F.lit(0), key_parts(rows, key) - 1)))
    dealt = rows.withColumn("_part", F.pmod(F.hash(by), key_parts(rows, key)))
    return dealt.join(parts, [key, "_part"], how).drop("_part")
