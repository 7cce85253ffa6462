"""Sales, product margin, cross-sell and refunds.

Money stays decimal through every sum; ratios and averages are computed at
the edge as double sum over count. Per-product columns are conditional
aggregates in one pass, so a product without sales in a period gives a count
of 0 and a NULL sum, never a filled-in 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions.columns import col, flag, ratio


def sales_metrics(orders: DataFrame, by: Sequence[str | Column] = (),
                  names: Mapping[str, str] | None = None) -> DataFrame:
    """Orders, revenue, margin and average order value, overall or per group.

    ``names`` renames the outputs orders/revenue/margin/average_order_value.
    """
    n = {"orders": "orders", "revenue": "revenue", "margin": "margin",
         "average_order_value": "average_order_value", **(names or {})}
    aggs = [F.count("order_id").alias(n["orders"]),
            F.sum("price_usd").alias(n["revenue"]),
            F.sum(F.col("price_usd") - F.col("cogs_usd")).alias(n["margin"])]
    grouped = orders.groupBy(*[col(c) for c in by]).agg(*aggs) if by else orders.agg(*aggs)
    if n["average_order_value"]:
        grouped = grouped.withColumn(n["average_order_value"], ratio(n["revenue"], n["orders"]))
    return grouped


def product_margin(items: DataFrame, products: Sequence[int],
                   by: Sequence[str | Column]) -> DataFrame:
    """Revenue and margin per product (``p<n>_rev``, ``p<n>_marg``) and in total."""
    margin = F.col("price_usd") - F.col("cogs_usd")
    aggs: list[Column] = []
    for p in products:
        is_p = F.col("product_id") == p
        aggs.append(F.sum(F.when(is_p, F.col("price_usd"))).alias(f"p{p}_rev"))
        aggs.append(F.sum(F.when(is_p, margin)).alias(f"p{p}_marg"))
    aggs.append(F.sum("price_usd").alias("total_revenue"))
    aggs.append(F.sum(margin).alias("total_margin"))
    return items.groupBy(*[col(c) for c in by]).agg(*aggs)


def cross_sell(orders: DataFrame, items: DataFrame, products: Sequence[int]) -> DataFrame:
    """Per primary product: orders, and orders holding each product as a non-primary item.

    Items reduce to one row of 0/1 flags per order before joining, so an item
    sold twice in one order counts once and orders without cross-sold items
    stay in the denominator.
    """
    per_order = (items.where(F.col("is_primary_item") == 0)
                 .groupBy("order_id")
                 .agg(*[F.max(flag(F.col("product_id") == p)).alias(f"_x{p}") for p in products]))
    joined = orders.select("order_id", "primary_product_id").join(per_order, "order_id", "left")
    out = joined.groupBy("primary_product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.count_if(F.col(f"_x{p}") == 1).alias(f"xsold_p{p}") for p in products])
    return out.select("*", *[ratio(f"xsold_p{p}", "total_orders").alias(f"p{p}_xsell_rt")
                             for p in products])


def refunded_item_ids(refunds: DataFrame) -> DataFrame:
    """Distinct ids of items with at least one refund row."""
    return refunds.select("order_item_id").distinct()


def refund_detail(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every item of each order with any refund, once per refund (or once with NULLs)."""
    refunded_orders = (items.select("order_id", "order_item_id")
                       .join(refunded_item_ids(refunds), "order_item_id", "left_semi")
                       .select("order_id").distinct())
    order_lines = items.join(refunded_orders, "order_id", "left_semi")
    r = refunds.select("order_item_id", "order_item_refund_id", "refund_amount_usd",
                       F.col("created_at").alias("refund_created_at"))
    return (order_lines.join(r, "order_item_id", "left")
            .select("order_id", "order_item_id",
                    F.col("price_usd").alias("price_paid_usd"), "created_at",
                    "order_item_refund_id", "refund_amount_usd", "refund_created_at"))


def refund_rates(items: DataFrame, refunds: DataFrame, products: Sequence[int],
                 by: Sequence[str | Column]) -> DataFrame:
    """Items sold (``p<n>_orders``) and share of them refunded at least once, per product."""
    flagged = items.join(refunded_item_ids(refunds).withColumn("_refunded", F.lit(True)),
                         "order_item_id", "left")
    aggs: list[Column] = []
    for p in products:
        is_p = F.col("product_id") == p
        aggs.append(F.count_if(is_p).alias(f"p{p}_orders"))
        aggs.append(F.count_if(is_p & F.col("_refunded").isNotNull()).alias(f"_r{p}"))
    out = flagged.groupBy(*[col(c) for c in by]).agg(*aggs)
    cols: list[Column] = [F.col(c) for c in out.columns[:len(by)]]
    for p in products:
        cols.append(F.col(f"p{p}_orders"))
        cols.append(ratio(f"_r{p}", f"p{p}_orders").alias(f"p{p}_refund_rt"))
    return out.select(*cols)


def net_margin_after_refunds(items: DataFrame, refunds: DataFrame,
                             by: Sequence[str | Column]) -> DataFrame:
    """Items, revenue, margin, refunded amount and margin net of refunds per group.

    Refunds are summed per item first, so the join never repeats an item's
    price; refunds naming unknown items fall away in the join.
    """
    per_item = refunds.groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("_refunded"))
    joined = items.join(per_item, "order_item_id", "left")
    out = joined.groupBy(*[col(c) for c in by]).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price_usd").alias("revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin"),
        F.coalesce(F.sum("_refunded"), F.lit(0)).cast("decimal(22,2)").alias("refunded"))
    return out.withColumn("net_margin",
                          (F.col("margin") - F.col("refunded")).cast("decimal(24,2)"))


def refund_lags(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product: refund rows, refunded items and least, mean and most days from
    sale to refund."""
    lag = F.datediff(F.to_date("refunded_at"), F.to_date("sold_at"))
    per_item = (refunds.select("order_item_id", F.col("created_at").alias("refunded_at"))
                .join(items.select("order_item_id", "product_id",
                                   F.col("created_at").alias("sold_at")),
                      "order_item_id", "inner")
                .groupBy("product_id", "order_item_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(lag).alias("total"),
                     F.min(lag).alias("least"), F.max(lag).alias("most")))
    return (per_item.groupBy("product_id")
            .agg(F.sum("n").alias("refunds"), F.count(F.lit(1)).alias("refunded_items"),
                 F.min("least").alias("min_days"),
                 ratio(F.sum("total"), F.sum("n")).alias("avg_days"),
                 F.max("most").alias("max_days")))
