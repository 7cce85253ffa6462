"""Monthly sessions, orders and conversion kept current from two streams.

Sessions and orders arrive as separate streams, and an order may arrive long
before or after its session. A stream-stream inner join on the session id
keeps both sides in Spark's state store and emits every (session month, order)
match exactly once, as soon as both rows have been read, whatever their
arrival order; orders whose session never arrives never match. The join
output is unioned with the session stream itself, and every micro-batch adds
its per-month counts to a versioned month table, so the table equals the batch
answer over everything read so far and a restart resumes from the checkpoint
without losing or double-counting rows. Everything runs inside the JVM.

The join has no watermark, because the report must count an order however
late it comes; its state therefore holds every session id and month read so
far, which the state store keeps on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio
from clickcart.sources.tables import read_table_stream
from clickcart.streaming.sink import VersionedTable
from clickcart.streaming.start import start

RESULT_SCHEMA = "yr int, mo int, sessions bigint, orders bigint"


def monthly_deltas(sessions: DataFrame, sessions_again: DataFrame,
                   orders: DataFrame) -> DataFrame:
    """A stream of (yr, mo, sessions, orders) increments: +1 session per session row,
    +1 order per order matched to its session."""
    months = sessions.select("website_session_id", F.year("created_at").alias("yr"),
                             F.month("created_at").alias("mo"))
    matched = (months.join(orders.select("website_session_id", "order_id"),
                           "website_session_id", "inner")
               .select("yr", "mo", F.lit(0).cast("bigint").alias("sessions"),
                       F.lit(1).cast("bigint").alias("orders")))
    opened = sessions_again.select(F.year("created_at").alias("yr"),
                                   F.month("created_at").alias("mo"),
                                   F.lit(1).cast("bigint").alias("sessions"),
                                   F.lit(0).cast("bigint").alias("orders"))
    return opened.unionByName(matched)


def run(spark: SparkSession, sessions_path: str, orders_path: str, out_dir: str,
        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    table = VersionedTable(spark, f"{out_dir}/result", RESULT_SCHEMA)
    sessions = read_table_stream(spark, sessions_path, "website_sessions", max_files_per_trigger)
    sessions_again = read_table_stream(spark, sessions_path, "website_sessions",
                                       max_files_per_trigger)
    orders = read_table_stream(spark, orders_path, "shop_orders", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        per_month = batch.groupBy("yr", "mo").agg(F.sum("sessions").alias("sessions"),
                                                  F.sum("orders").alias("orders"))
        table.merge_add(per_month, ["yr", "mo"], ["sessions", "orders"], batch_id)

    return start(monthly_deltas(sessions, sessions_again, orders), merge, out_dir, available_now=available_now)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current month table with its conversion rate."""
    t = VersionedTable(spark, f"{out_dir}/result", RESULT_SCHEMA).read()
    return t.select("yr", "mo", "sessions", "orders",
                    ratio("orders", "sessions").alias("conversion_rate"))
