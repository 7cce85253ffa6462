"""Product sales, launches, margin, cross-sell and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio, window_filter
from clickcart.operators import products as pr
from clickcart.plans.common import SESSION_ID, month_grain, tables

PRODUCT_IDS = [1, 2, 3, 4]


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, margin and average order value over all orders."""
    return pr.sales_metrics(tables(spark, data_dir).orders)


SALES_SUMMARY_SQL = """
SELECT COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS revenue,
       SUM(price_usd - cogs_usd) AS margin,
       SUM(price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT order_id), 0) AS average_order_value
FROM shop_orders
"""


def sales_by_primary_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, margin and average order value per primary product, most orders first."""
    out = pr.sales_metrics(tables(spark, data_dir).orders, ["primary_product_id"],
                           {"average_order_value": "aov"})
    return out.orderBy(F.desc("orders"))


SALES_BY_PRIMARY_PRODUCT_SQL = """
SELECT primary_product_id, COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS revenue,
       SUM(price_usd - cogs_usd) AS margin,
       SUM(price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT order_id), 0) AS aov
FROM shop_orders GROUP BY 1
"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and margin per month of the order date, before 2013-01-04."""
    o = tables(spark, data_dir).orders.where(window_filter(lt="2013-01-04"))
    return pr.sales_metrics(o, month_grain(),
                            {"orders": "number_of_sales", "revenue": "total_revenue",
                             "margin": "total_margin", "average_order_value": None})


MONTHLY_SALES_SQL = """
SELECT CAST(year(created_at) AS INT) AS yr, CAST(month(created_at) AS INT) AS mo,
       COUNT(DISTINCT order_id) AS number_of_sales, SUM(price_usd) AS total_revenue,
       SUM(price_usd - cogs_usd) AS total_margin
FROM shop_orders WHERE created_at < TIMESTAMP '2013-01-04 00:00:00'
GROUP BY 1, 2
"""


def monthly_product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and margin of each product and in total per month of item sale, sorted."""
    items = tables(spark, data_dir).items
    return pr.product_margin(items, PRODUCT_IDS, month_grain()).orderBy("yr", "mo")


MONTHLY_PRODUCT_MARGIN_SQL = (
    "SELECT CAST(year(created_at) AS INT) AS yr, CAST(month(created_at) AS INT) AS mo,\n"
    + "".join(f"  SUM(CASE WHEN product_id = {p} THEN price_usd END) AS p{p}_rev,\n"
              f"  SUM(CASE WHEN product_id = {p} THEN price_usd - cogs_usd END) AS p{p}_marg,\n"
              for p in PRODUCT_IDS)
    + "  SUM(price_usd) AS total_revenue, SUM(price_usd - cogs_usd) AS total_margin\n"
      "FROM order_items GROUP BY 1, 2\n")


def cross_sell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For orders after 2014-12-05: per primary product, how often each product was
    cross-sold, counted once per order."""
    t = tables(spark, data_dir)
    orders = t.orders.where(window_filter(gt="2014-12-05"))
    items = t.items.join(orders.select("order_id"), "order_id", "left_semi")
    return pr.cross_sell(orders, items, PRODUCT_IDS)


CROSS_SELL_MATRIX_SQL = (
    "SELECT o.primary_product_id, COUNT(DISTINCT o.order_id) AS total_orders,\n"
    + "".join(f"  COUNT(DISTINCT CASE WHEN i.product_id = {p} THEN o.order_id END) AS xsold_p{p},\n"
              for p in PRODUCT_IDS)
    + ",\n".join(f"  COUNT(DISTINCT CASE WHEN i.product_id = {p} THEN o.order_id END)::DOUBLE"
                 f" / NULLIF(COUNT(DISTINCT o.order_id), 0) AS p{p}_xsell_rt"
                 for p in PRODUCT_IDS)
    + "\nFROM shop_orders o\n"
      "LEFT JOIN order_items i ON i.order_id = o.order_id AND i.is_primary_item = 0\n"
      "WHERE o.created_at > TIMESTAMP '2014-12-05 00:00:00'\n"
      "GROUP BY 1\n")


def item_refund_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of each order with any refund, once per refund of the item."""
    t = tables(spark, data_dir)
    return pr.refund_detail(t.items, t.refunds)


ITEM_REFUND_DETAIL_SQL = """
WITH refunded_orders AS (
  SELECT DISTINCT i.order_id FROM order_items i
  JOIN order_item_refunds r ON r.order_item_id = i.order_item_id)
SELECT i.order_id, i.order_item_id, i.price_usd AS price_paid_usd, i.created_at,
       r.order_item_refund_id, r.refund_amount_usd, r.created_at AS refund_created_at
FROM order_items i
JOIN refunded_orders ro ON ro.order_id = i.order_id
LEFT JOIN order_item_refunds r ON r.order_item_id = i.order_item_id
"""


def monthly_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold per product and the share refunded at least once, per month of sale,
    items before 2014-10-15 (the refund's own date is not limited). Sorted by period."""
    t = tables(spark, data_dir)
    items = t.items.where(window_filter(lt="2014-10-15"))
    return pr.refund_rates(items, t.refunds, PRODUCT_IDS, month_grain()).orderBy("yr", "mo")


def product_launch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of session start in [2012-04-01, 2013-04-05]: orders, conversion,
    revenue per session and orders with primary product 1 and 2. Sorted by period."""
    t = tables(spark, data_dir)
    sessions = (t.sessions.where(window_filter(ge="2012-04-01", le="2013-04-05"))
                .select(SESSION_ID, "created_at"))
    per_session = t.orders.groupBy(SESSION_ID).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue"),
        F.count_if(F.col("primary_product_id") == 1).alias("p1"),
        F.count_if(F.col("primary_product_id") == 2).alias("p2"))
    facts = sessions.join(per_session, SESSION_ID, "left")
    zero = F.lit(0).cast("bigint")
    counts = facts.groupBy(*month_grain()).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("orders"), zero).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("p1"), zero).alias("product_one_orders"),
        F.coalesce(F.sum("p2"), zero).alias("product_two_orders"))
    return (counts.select("yr", "mo", "orders", ratio("orders", "sessions").alias("conv_rate"),
                          ratio("revenue", "sessions").alias("revenue_per_session"),
                          "product_one_orders", "product_two_orders")
            .orderBy("yr", "mo"))


PRODUCT_LAUNCH_TREND_SQL = """
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS conv_rate,
       SUM(o.price_usd)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS revenue_per_session,
       COUNT(DISTINCT CASE WHEN o.primary_product_id = 1 THEN o.order_id END) AS product_one_orders,
       COUNT(DISTINCT CASE WHEN o.primary_product_id = 2 THEN o.order_id END) AS product_two_orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at >= TIMESTAMP '2012-04-01 00:00:00' AND s.created_at <= TIMESTAMP '2013-04-05 00:00:00'
GROUP BY 1, 2
"""


def product_net_margin_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, revenue, margin, refunds and margin net of refunds per month of sale and
    product; every refund of an item counts, whatever its date."""
    t = tables(spark, data_dir)
    return pr.net_margin_after_refunds(t.items, t.refunds, [*month_grain(), "product_id"])


PRODUCT_NET_MARGIN_AFTER_REFUNDS_SQL = """
WITH r AS (SELECT order_item_id, SUM(refund_amount_usd) AS refunded
           FROM order_item_refunds GROUP BY 1)
SELECT CAST(year(i.created_at) AS INT) AS yr, CAST(month(i.created_at) AS INT) AS mo,
       i.product_id, COUNT(*) AS items, SUM(i.price_usd) AS revenue,
       SUM(i.price_usd - i.cogs_usd) AS margin, COALESCE(SUM(r.refunded), 0) AS refunded,
       SUM(i.price_usd - i.cogs_usd) - COALESCE(SUM(r.refunded), 0) AS net_margin
FROM order_items i LEFT JOIN r ON r.order_item_id = i.order_item_id
GROUP BY 1, 2, 3
"""


def refund_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds per product and the calendar days from item sale to refund: least,
    mean and most.

    Every refund row counts, so an item refunded twice adds two lags; refunds of
    items missing from the item table drop out. Refunds are first folded per
    item, so the per-product aggregate needs no distinct count.
    """
    t = tables(spark, data_dir)
    return pr.refund_lags(t.items, t.refunds)


REFUND_LAG_DAYS_SQL = """
WITH lags AS (
  SELECT i.product_id, r.order_item_id,
         date_diff('day', CAST(i.created_at AS DATE), CAST(r.created_at AS DATE)) AS d
  FROM order_item_refunds r JOIN order_items i ON i.order_item_id = r.order_item_id)
SELECT product_id, COUNT(*) AS refunds, COUNT(DISTINCT order_item_id) AS refunded_items,
       MIN(d) AS min_days, AVG(d)::DOUBLE AS avg_days, MAX(d) AS max_days
FROM lags GROUP BY 1
"""
