"""Audits: rows that contradict each other, counted and listed.

Each audit writes every failing row with its id and the reason, and returns the
totals worked out from that list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.plans.common import SESSION_ID, tables, write_report
from clickcart.plans.facts import job_dir

ORDER_CHECKS = ("unknown_session", "repeat_order", "wrong_total", "wrong_primary")
ITEM_CHECKS = ("unknown_order", "over_refunded")
REFUND_CHECKS = ("unknown_item",)


def failing(rows: DataFrame, key: str, usd: str, checks: dict[str, Column]) -> DataFrame:
    """(check_name, row_id, usd) for each check that a row fails."""
    names = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in checks.items())))
    return rows.select(F.explode(names).alias("check_name"), F.col(key).alias("row_id"), F.col(usd).alias("usd"))


def ledger_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order, item and refund that disagrees with the other tables."""
    t = tables(spark, data_dir)
    known = F.lit(True).alias("_known")
    primary = F.col("is_primary_item") == 1
    per_order = t.items.groupBy("order_id").agg(
        F.sum("price_usd").alias("_price"), F.sum("cogs_usd").alias("_cogs"), F.count("*").alias("_items"),
        F.count_if(primary).alias("_primaries"), F.max(F.when(primary, F.col("product_id"))).alias("_primary"))
    first = t.orders.groupBy(SESSION_ID).agg(F.min("order_id").alias("_first"))
    orders = (t.orders.join(t.sessions.select(SESSION_ID, known), SESSION_ID, "left")
              .join(first, SESSION_ID, "left").join(per_order, "order_id", "left"))
    totals = {"price_usd": "_price", "cogs_usd": "_cogs", "items_purchased": "_items"}
    wrong = [~F.col(own).eqNullSafe(F.coalesce(summed, F.lit(0))) for own, summed in totals.items()]
    one_primary = F.coalesce((F.col("_primaries") == 1) & (F.col("_primary") == F.col("primary_product_id")), F.lit(False))
    order_tests = (F.col("_known").isNull(), F.col("order_id") > F.col("_first"), wrong[0] | wrong[1] | wrong[2], ~one_primary)

    refunded = t.refunds.groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("_refunded"))
    items = (t.items.join(t.orders.select("order_id", known), "order_id", "left")
             .join(refunded, "order_item_id", "left"))
    item_tests = (F.col("_known").isNull(), F.col("_refunded") > F.col("price_usd"))
    refunds = t.refunds.join(t.items.select("order_item_id", known), "order_item_id", "left")
    return (failing(orders, "order_id", "price_usd", dict(zip(ORDER_CHECKS, order_tests)))
            .union(failing(items, "order_item_id", "price_usd", dict(zip(ITEM_CHECKS, item_tests))))
            .union(failing(refunds, "order_item_refund_id", "refund_amount_usd",
                           dict(zip(REFUND_CHECKS, (F.col("_known").isNull(),))))))


def shop_ledger_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows checked and failing, with their value, per check of sessions, orders, items and refunds.

    Writes each failing row's id with the name of its check to ``failures``.
    """
    t = tables(spark, data_dir)
    path = write_report(ledger_failures(spark, data_dir), job_dir(spark, "shop_ledger_audit", data_dir, out_dir), "failures")
    failed = (spark.read.parquet(path).groupBy("check_name")
              .agg(F.count("*").alias("rows_failed"), F.sum("usd").alias("failed_usd")))
    checked = [table.agg(F.count("*").alias("rows_checked"))
               .select(F.explode(F.array(*map(F.lit, checks))).alias("check_name"), "rows_checked")
               for table, checks in ((t.orders, ORDER_CHECKS), (t.items, ITEM_CHECKS), (t.refunds, REFUND_CHECKS))]
    return (reduce(DataFrame.union, checked).join(failed, "check_name", "left").fillna(0, ["rows_failed", "failed_usd"])
            .select("check_name", "rows_checked", "rows_failed", F.col("failed_usd").cast("decimal(22,2)").alias("failed_usd")))


SHOP_LEDGER_AUDIT_SQL = """
WITH i AS (SELECT order_id, SUM(price_usd) AS p, SUM(cogs_usd) AS c, COUNT(*) AS n,
                  COUNT(*) FILTER (is_primary_item = 1) AS k, MAX(product_id) FILTER (is_primary_item = 1) AS id
           FROM order_items GROUP BY 1),
f AS (
  SELECT 'unknown_session' AS check_name, price_usd AS usd FROM shop_orders ANTI JOIN website_sessions USING (website_session_id)
  UNION ALL
  SELECT 'repeat_order', price_usd FROM shop_orders o
  WHERE EXISTS (FROM shop_orders e WHERE e.website_session_id = o.website_session_id AND e.order_id < o.order_id)
  UNION ALL
  SELECT 'wrong_total', price_usd FROM shop_orders o LEFT JOIN i USING (order_id)
  WHERE (price_usd, cogs_usd, items_purchased) IS DISTINCT FROM (coalesce(p, 0), coalesce(c, 0), coalesce(n, 0))
  UNION ALL
  SELECT 'wrong_primary', price_usd FROM shop_orders o LEFT JOIN i USING (order_id)
  WHERE (k = 1 AND id = primary_product_id) IS NOT TRUE
  UNION ALL
  SELECT 'unknown_order', price_usd FROM order_items ANTI JOIN shop_orders USING (order_id)
  UNION ALL
  SELECT 'over_refunded', price_usd FROM order_items JOIN (
    SELECT order_item_id, SUM(refund_amount_usd) AS r FROM order_item_refunds GROUP BY 1) USING (order_item_id)
  WHERE r > price_usd
  UNION ALL
  SELECT 'unknown_item', refund_amount_usd FROM order_item_refunds ANTI JOIN order_items USING (order_item_id)),
n(check_name, rows_checked) AS (
  SELECT unnest(['unknown_session', 'repeat_order', 'wrong_total', 'wrong_primary']), COUNT(*) FROM shop_orders
  UNION ALL SELECT unnest(['unknown_order', 'over_refunded']), COUNT(*) FROM order_items
  UNION ALL SELECT 'unknown_item', COUNT(*) FROM order_item_refunds)
SELECT check_name, rows_checked, COUNT(usd) AS rows_failed, coalesce(SUM(usd), 0) AS failed_usd
FROM n LEFT JOIN f USING (check_name) GROUP BY 1, 2
"""


def payment_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reason, staff_id, rental_id, payment_id, usd) of unpaid and repeatedly paid rentals and
    of payments without a rental."""
    t = tables(spark, data_dir)
    payments = t.payment.distinct()
    paid = payments.groupBy("rental_id").agg(
        F.count("*").alias("payments"),
        (F.sum("amount") - F.min_by("amount", "payment_id")).alias("_again"))
    rates = t.inventory.join(t.film.select("film_id", "rental_rate"), "film_id").select("inventory_id", "rental_rate")
    rentals = t.rental.join(paid, "rental_id", "left").join(rates, "inventory_id", "left")
    unpaid = F.col("payments").isNull()
    no_id = F.lit(None).cast("bigint")
    flagged = (rentals.where(unpaid | (F.col("payments") > 1))
               .select(F.when(unpaid, "unpaid_rental").otherwise("repeat_paid_rental").alias("reason"), "staff_id",
                       "rental_id", no_id.alias("payment_id"),
                       F.when(unpaid, F.col("rental_rate")).otherwise(F.col("_again")).alias("usd")))
    unlinked = payments.join(t.rental.select("rental_id"), "rental_id", "left_anti")
    return flagged.union(unlinked.select(F.lit("unlinked_payment"), "staff_id", "rental_id", "payment_id", "amount"))


def rental_payment_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpaid rentals, rentals paid repeatedly and payments without a rental, per staff member.

    Writes each of those rentals and payments with its id and reason to ``findings``.
    """
    t = tables(spark, data_dir)
    path = write_report(payment_findings(spark, data_dir), job_dir(spark, "rental_payment_audit", data_dir, out_dir), "findings")
    found = spark.read.parquet(path).select("staff_id", "reason", "usd")
    none = (F.lit(None).cast("string").alias("reason"), F.lit(None).cast("decimal(22,2)").alias("usd"))
    rented = t.rental.select("staff_id", F.lit("rental").alias("reason"), none[1])
    everyone = t.staff.select("staff_id", *none).union(t.payment.select("staff_id", *none)).union(rented).union(found)

    def count(reason: str, name: str) -> Column:
        return F.count_if(F.col("reason") == reason).alias(name)

    def value(reason: str, name: str) -> Column:
        own = F.sum(F.when(F.col("reason") == reason, F.col("usd")))
        return F.coalesce(own, F.lit(0)).cast("decimal(22,2)").alias(name)

    return everyone.groupBy("staff_id").agg(
        count("rental", "rentals"), count("unpaid_rental", "unpaid_rentals"), value("unpaid_rental", "unpaid_value"),
        count("repeat_paid_rental", "repeat_paid_rentals"), value("repeat_paid_rental", "repeat_paid_amount"),
        count("unlinked_payment", "unlinked_payments"), value("unlinked_payment", "unlinked_amount"))


RENTAL_PAYMENT_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
r AS (
  SELECT rental.staff_id, rental_id, COUNT(payment_id) AS n, SUM(amount) - arg_min(amount, payment_id) AS again,
         any_value(rental_rate) AS rate
  FROM rental LEFT JOIN p USING (rental_id) LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
  GROUP BY 1, 2),
a AS (SELECT staff_id, COUNT(*) AS rentals, COUNT(*) FILTER (n = 0) AS u, SUM(rate) FILTER (n = 0) AS uv,
             COUNT(*) FILTER (n > 1) AS m, SUM(again) FILTER (n > 1) AS mv FROM r GROUP BY 1),
b AS (SELECT staff_id, COUNT(*) AS n, SUM(amount) AS v FROM p ANTI JOIN rental USING (rental_id) GROUP BY 1),
s AS (SELECT staff_id FROM staff UNION SELECT staff_id FROM rental UNION SELECT staff_id FROM payment)
SELECT s.staff_id, coalesce(rentals, 0) AS rentals, coalesce(u, 0) AS unpaid_rentals, coalesce(uv, 0) AS unpaid_value,
       coalesce(m, 0) AS repeat_paid_rentals, coalesce(mv, 0) AS repeat_paid_amount,
       coalesce(b.n, 0) AS unlinked_payments, coalesce(v, 0) AS unlinked_amount
FROM s LEFT JOIN a ON a.staff_id IS NOT DISTINCT FROM s.staff_id LEFT JOIN b ON b.staff_id IS NOT DISTINCT FROM s.staff_id
"""
