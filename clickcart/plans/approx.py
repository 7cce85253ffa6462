"""Approximate reports: distinct visitors per month and order-value and repeat-gap
quantiles, each from a fixed-size mergeable sketch per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.operators.approx import approx_distinct, approx_quantiles
from clickcart.plans.common import month_grain, tables
from clickcart.plans.retention import days_to_second_session


def approx_monthly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sessions and estimated distinct known visitors per month of session start."""
    s = tables(spark, data_dir).sessions
    return s.groupBy(*month_grain()).agg(
        F.count(F.lit(1)).alias("sessions"),
        approx_distinct("user_id").alias("approx_users"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and approximate median and 90th percentile order value per month of order."""
    o = tables(spark, data_dir).orders
    q = (o.groupBy(*month_grain())
         .agg(F.count(F.lit(1)).alias("orders"),
              approx_quantiles("price_usd", [0.5, 0.9]).alias("_q")))
    return q.select("yr", "mo", "orders", F.col("_q")[0].alias("median_order_value"),
                    F.col("_q")[1].alias("p90_order_value"))


def approx_repeat_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning new visitors of the 2014 window and approximate median and 90th
    percentile days to their first repeat session."""
    d = days_to_second_session(spark, data_dir)
    q = d.agg(F.count(F.lit(1)).alias("returners"),
              approx_quantiles("days_first_to_second_session", [0.5, 0.9]).alias("_q"))
    return q.select("returners", F.col("_q")[0].alias("median_days"),
                    F.col("_q")[1].alias("p90_days"))
