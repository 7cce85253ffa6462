"""Distinct visitors over sliding windows, from one summary per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

VISITOR_DAYS_SCHEMA = "session_date date, sessions bigint, visitors binary"

# Registers of a summary, as a power of two: 16 KB a date, and a standard error of 0.8%.
REGISTER_BITS = 14


def visitor_days(sessions: DataFrame) -> DataFrame:
    """The number of sessions and a sketch of their visitors, for each date of ``sessions``."""
    return sessions.groupBy(F.to_date("created_at").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.hll_sketch_agg("user_id", REGISTER_BITS).alias("visitors"))


def rolling_visitors(days: DataFrame, length: int) -> DataFrame:
    """``session_date``, and sessions and estimated visitors of the ``length`` dates up to it, for every date.

    The calendar is cut into stretches of ``length`` dates. A window is the end
    of one stretch and the beginning of the next, so three merges a date do for
    windows of any length.
    """
    every = (days.agg(F.min("session_date").alias("first"), F.max("session_date").alias("last")).where("first IS NOT NULL")
             .select("first", F.explode(F.sequence("first", "last")).alias("session_date")))
    filled = (every.join(days, "session_date", "left")
              .withColumn("stretch", F.floor(F.datediff("session_date", "first") / length)))
    stretch = Window.partitionBy("stretch")
    up_to, onwards = stretch.orderBy("session_date"), stretch.orderBy(F.desc("session_date"))

    def merge(dates: WindowSpec) -> Column:
        return F.when(F.count("visitors").over(dates) > 0, F.hll_union_agg("visitors").over(dates))

    merged = filled.select("session_date", merge(up_to).alias("begun"), merge(onwards).alias("rest"),
                           F.coalesce("sessions", F.lit(0)).alias("sessions"))
    rest = merged.select(F.date_add("session_date", length - 1).alias("session_date"), "rest")
    # One row a date from here on.
    window = Window.orderBy("session_date").rowsBetween(1 - length, 0)
    visitors = F.hll_sketch_estimate(F.coalesce(F.hll_union("begun", "rest"), "begun", "rest"))
    return (merged.drop("rest").join(rest, "session_date", "left")
            .select("session_date", F.sum("sessions").over(window).alias("sessions"),
                    F.coalesce(visitors, F.lit(0)).alias("visitors")))
