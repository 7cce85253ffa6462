"""Running totals of changes over time, for keys with any number of changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One task sums the changes of a key within such a span of time.
BLOCK = "month"


def running_totals(changes: DataFrame, keys: Sequence[str], at: str = "at", change: str = "change") -> DataFrame:
    """``keys``, ``at``, and the totals ``before`` and ``after`` the changes of each moment.

    Changes of one moment are added up first. Totals run within blocks of time,
    from what the earlier blocks of the key add up to, so a key's changes are
    never sorted in one task. Moments at which nothing changes are left out.
    """
    moments = (changes.groupBy(*keys, at).agg(F.sum(change).alias("_change")).where("_change != 0")
               .withColumn("_block", F.date_trunc(BLOCK, at).cast("date")))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (moments.groupBy(*keys, "_block").agg(F.sum("_change").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    within = Window.partitionBy(*keys, "_block").orderBy(at)
    after = F.col("_start") + F.sum("_change").over(within)
    return (moments.join(blocks, [*keys, "_block"]).withColumn("after", after)
            .select(*keys, at, (F.col("after") - F.col("_change")).alias("before"), "after"))
