"""Session-level facts and the period and segment roll-ups built on them.

Orders are first reduced to one row per session (count and revenue), then left
joined to the sessions, so a session with two orders counts both and orders
naming an unknown session drop out. Because every later aggregate runs over
one row per session, conditional counts replace ``COUNT(DISTINCT ...)`` and the
plan needs no ``Expand``: each aggregate combines map-side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions.columns import col

SESSION_ID = "website_session_id"


def order_rollup(orders: DataFrame) -> DataFrame:
    """One row per session holding orders: ``orders`` (count) and ``revenue`` (sum)."""
    return orders.groupBy(SESSION_ID).agg(
        F.count("order_id").alias("orders"),
        F.sum("price_usd").alias("revenue"),
    )


def session_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions with their order count (0 when none) and revenue (NULL when none)."""
    return (sessions.join(order_rollup(orders), SESSION_ID, "left")
            .withColumn("orders", F.coalesce(F.col("orders"), F.lit(0).cast("bigint"))))


def session_metrics(facts: DataFrame, by: Sequence[str | Column],
                    extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Sessions, orders and revenue per group of session facts.

    ``extra`` adds named aggregate expressions evaluated in the same pass.
    """
    aggs = [
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    ]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return facts.groupBy(*[col(c) for c in by]).agg(*aggs)


def segment_measures(segments: Mapping[str, Column], *, sessions: bool = True,
                     orders: bool = True) -> dict[str, Column]:
    """``<segment>_sessions`` and ``<segment>_orders`` aggregates for each segment."""
    out: dict[str, Column] = {}
    for name, predicate in segments.items():
        if sessions:
            out[f"{name}_sessions"] = F.count_if(predicate)
        if orders:
            out[f"{name}_orders"] = F.sum(F.when(predicate, F.col("orders"))
                                          .otherwise(F.lit(0).cast("bigint")))
    return out
