"""Sessions with a cart but no order, kept current from pageview and order streams.

Pageviews may come late and more than once, and an order may come before the
pageviews of its session or long after them. Spark remembers the ids of cart and
checkout views, so that each counts once, and all else that a row says about its
session adds up in any order: the earliest cart view, the number of cart views,
the furthest step and whether there is an order. Micro-batches log these, and a
session leaves the list as soon as an order for it is in the log.

No watermark limits the ids, as a copy of a view may come at any time; the state
store keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.sources.tables import read_table_stream
from clickcart.streaming.change_log import SUMMARY_EVERY, ChangeLog
from clickcart.streaming.start import start

SESSION_ID = "website_session_id"
CART = "/cart"
# The steps in order, with their pages.
STEPS = {"cart": [CART], "shipping": ["/shipping"], "billing": ["/billing", "/billing-2"]}

SCHEMA = f"{SESSION_ID} bigint, cart_at timestamp_ntz, cart_views bigint, step int, ordered boolean"


def session_changes(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """What each new checkout view and each order says about its session, as rows of SCHEMA."""
    url = F.col("pageview_url")
    in_cart = url == CART
    step = F.coalesce(*(F.when(url.isin(pages), n) for n, pages in enumerate(STEPS.values())))
    views = (pageviews.where(step.isNotNull()).dropDuplicates(["website_pageview_id"])
             .select(SESSION_ID, F.when(in_cart, F.col("created_at")).alias("cart_at"),
                     in_cart.cast("bigint").alias("cart_views"), step.alias("step"), F.lit(False).alias("ordered")))
    return views.unionByName(orders.select(
        SESSION_ID, F.lit(None).cast("timestamp_ntz").alias("cart_at"), F.lit(0).cast("bigint").alias("cart_views"),
        F.lit(None).cast("int").alias("step"), F.lit(True).alias("ordered")))


def per_session(changes: DataFrame) -> DataFrame:
    return changes.groupBy(SESSION_ID).agg(
        F.min("cart_at").alias("cart_at"), F.sum("cart_views").alias("cart_views"), F.max("step").alias("step"),
        F.max("ordered").alias("ordered"))


def session_log(spark: SparkSession, out_dir: str, every: int = SUMMARY_EVERY) -> ChangeLog:
    return ChangeLog(spark, f"{out_dir}/sessions", SCHEMA, per_session, every)


def run(spark: SparkSession, pageviews_path: str, orders_path: str, out_dir: str,
        max_files_per_trigger: int | None = None, available_now: bool = True, every: int = SUMMARY_EVERY):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    pageviews = read_table_stream(spark, pageviews_path, "website_pageviews", max_files_per_trigger)
    orders = read_table_stream(spark, orders_path, "shop_orders", max_files_per_trigger)
    return start(session_changes(pageviews, orders), session_log(spark, out_dir, every).add, out_dir,
                 available_now=available_now)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sessions that viewed the cart and that no order names, with the furthest step they reached."""
    names = F.array(*map(F.lit, STEPS))
    return (session_log(spark, out_dir).read().where("cart_views > 0 and not ordered")
            .select(SESSION_ID, "cart_at", "cart_views", names[F.col("step")].alias("last_step")))
