"""Written tables other jobs build on: the session fact table and the daily KPI table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio
from clickcart.operators.sessions import order_rollup
from clickcart.plans.common import SESSION_ID, output_root, tables
from clickcart.streaming.sink import VersionedTable


def job_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Output folder of a job for one input folder, so runs over different inputs
    never share state."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark, out_dir)}/{job}/{tag}"


def session_facts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: traffic fields, landing page, distinct pageviews, bounce
    flag, orders and revenue. Every per-session figure is a map-side-combined
    aggregate; orders naming unknown sessions fall away in the left join."""
    pv = pageviews.groupBy(SESSION_ID).agg(
        F.min_by("pageview_url", "website_pageview_id").alias("landing_page"),
        F.count_distinct("website_pageview_id").alias("pageviews"))
    sessions = sessions.select(SESSION_ID, "created_at", "user_id", "is_repeat_session",
                                 "utm_source", "utm_campaign", "http_referer", "device_type")
    zero = F.lit(0).cast("bigint")
    return (sessions.join(pv, SESSION_ID, "left")
            .join(order_rollup(orders), SESSION_ID, "left")
            .select(*sessions.columns, "landing_page",
                    F.coalesce("pageviews", zero).alias("pageviews"),
                    F.when(F.col("pageviews") == 1, 1).otherwise(0).alias("is_bounce"),
                    F.coalesce("orders", zero).alias("orders"),
                    "revenue"))


def session_facts_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the session fact table and write it, replacing any earlier build."""
    path = f"{job_dir(spark, 'session_facts', data_dir, out_dir)}/table"
    t = tables(spark, data_dir)
    session_facts(t.sessions, t.pageviews, t.orders).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SESSION_FACTS_BUILD_SQL = """
WITH pv AS (
  SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageviews,
         MIN(website_pageview_id) AS first_id
  FROM website_pageviews GROUP BY 1),
landing AS (
  SELECT DISTINCT pv.website_session_id, p.pageview_url AS landing_page
  FROM pv JOIN website_pageviews p ON p.website_pageview_id = pv.first_id),
o AS (SELECT website_session_id, COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS revenue
      FROM shop_orders GROUP BY 1)
SELECT s.website_session_id, s.created_at, s.user_id, s.is_repeat_session, s.utm_source,
       s.utm_campaign, s.http_referer, s.device_type, landing.landing_page,
       COALESCE(pv.pageviews, 0) AS pageviews,
       CASE WHEN pv.pageviews = 1 THEN 1 ELSE 0 END AS is_bounce,
       COALESCE(o.orders, 0) AS orders, o.revenue
FROM website_sessions s
LEFT JOIN pv ON pv.website_session_id = s.website_session_id
LEFT JOIN landing ON landing.website_session_id = s.website_session_id
LEFT JOIN o ON o.website_session_id = s.website_session_id
"""

# Sessions in a block of ids are kept in one folder of the updated fact table. Ids grow with time
# and are far apart: a block spans about six weeks, and what arrives concerns few blocks.
BLOCK_IDS = 500_000_000_000
ARRIVAL = datetime(2015, 3, 1)
FACTS = ["landing_page", "pageviews", "is_bounce", "orders", "revenue"]


def write_blocks(facts: DataFrame, path: str) -> None:
    """Replace the blocks that ``facts`` holds whole, and no others."""
    (facts.repartition("block").write.partitionBy("block").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def with_block(rows: DataFrame, block_ids: int) -> DataFrame:
    return rows.withColumn("block", F.floor(F.col(SESSION_ID) / block_ids))


def update_session_facts(known: Sequence[DataFrame], arrived: Sequence[DataFrame], out_dir: str,
                         block_ids: int = BLOCK_IDS) -> DataFrame:
    """Bring the fact table in ``out_dir`` up to date; returns the sessions that were added or changed.

    ``known`` are all sessions, pageviews and orders there are by now, and
    ``arrived`` the new ones among them. Blocks with a session that new rows name
    are computed anew from all of their rows, so rows that arrive again change
    nothing, and an update that stopped half-way is completed by the next one.
    """
    spark, table = known[0].sparkSession, f"{out_dir}/table"
    named = reduce(DataFrame.unionByName, (rows.select(SESSION_ID) for rows in arrived))
    # One number for each block with new rows, so a few for each year.
    blocks = F.broadcast(with_block(named, block_ids).select("block").distinct())
    concerned = (with_block(rows, block_ids).join(blocks, "block", "left_semi") for rows in known)
    with_block(session_facts(*concerned), block_ids).write.mode("overwrite").parquet(f"{out_dir}/arrived")
    new = spark.read.parquet(f"{out_dir}/arrived")
    old = spark.read.schema(new.schema).parquet(table).join(F.broadcast(new.select("block").distinct()), "block", "left_semi")
    before, after = (F.struct(*(F.col(f"{side}.{c}") for c in new.columns)) for side in ("old", "new"))
    is_new = F.col(f"old.{SESSION_ID}").isNull()
    (new.alias("new").join(old.alias("old"), SESSION_ID, "left").where(is_new | ~before.eqNullSafe(after))
     .select(SESSION_ID, F.when(is_new, "added").otherwise("changed").alias("change"), *(F.col(f"new.{c}") for c in FACTS))
     .write.mode("overwrite").parquet(f"{out_dir}/changes"))
    write_blocks(new, table)
    return spark.read.parquet(f"{out_dir}/changes")


def session_facts_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions that rows from March 2015 on added to the fact table of all earlier rows, or changed in it."""
    out = job_dir(spark, "session_facts_update", data_dir, out_dir)
    t = tables(spark, data_dir)
    known = [t.sessions, t.pageviews, t.orders]
    is_new = F.col("created_at") >= F.lit(ARRIVAL).cast("timestamp_ntz")
    first = with_block(session_facts(*(rows.where(~is_new) for rows in known)), BLOCK_IDS)
    first.repartition("block").write.partitionBy("block").mode("overwrite").parquet(f"{out}/table")
    return update_session_facts(known, [rows.where(is_new) for rows in known], out)


_FACTS_SQL = SESSION_FACTS_BUILD_SQL
for _table in ("website_sessions", "website_pageviews", "shop_orders"):
    _FACTS_SQL = _FACTS_SQL.replace(_table, f"{{source}}_{_table}")
SESSION_FACTS_UPDATE_SQL = "WITH " + ",\n".join(
    f"{source}_{table} AS (SELECT * FROM {table} WHERE {condition})"
    for source, condition in (("early", "created_at < TIMESTAMP '2015-03-01'"), ("every", "TRUE"))
    for table in ("website_sessions", "website_pageviews", "shop_orders")) + f""",
old AS MATERIALIZED ({_FACTS_SQL.format(source="early")}),
new AS MATERIALIZED ({_FACTS_SQL.format(source="every")})
SELECT n.website_session_id, CASE WHEN o.website_session_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       n.landing_page, n.pageviews, n.is_bounce, n.orders, n.revenue
FROM new n LEFT JOIN old o ON o.website_session_id = n.website_session_id
WHERE o IS DISTINCT FROM n
"""

KPI_SCHEMA = ("session_date date, sessions bigint, orders bigint, revenue decimal(22,2), "
              "conversion_rate double")


def daily_kpis(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders (dated by their session), revenue and conversion per date."""
    per_session = order_rollup(orders)
    return (sessions.select(SESSION_ID, F.to_date("created_at").alias("session_date"))
            .join(per_session, SESSION_ID, "left")
            .groupBy("session_date")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("orders"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .withColumn("conversion_rate", ratio("orders", "sessions")))


def merge_daily_kpis(spark: SparkSession, data_dir: str, out_dir: str,
                     since: datetime | None = None) -> DataFrame:
    """Recompute the dates touched since ``since`` (all dates when None) and merge them
    into the date-keyed KPI table, leaving other dates as they were.

    ``since`` is when the last merge began. A date is touched when a session of
    that date, or an order of a session of that date, lies in a file written at
    or after it, whatever dates the rows carry. Each merge writes a new complete
    version of the table, so a stop half-way leaves the previous one.
    """
    t = tables(spark, data_dir)
    sessions = t.sessions
    if since is not None:
        arrived = F.col("_metadata.file_modification_time") >= F.lit(since).cast("timestamp")
        touched_by_orders = (t.orders.where(arrived)
                             .select(SESSION_ID).distinct()
                             .join(sessions.select(SESSION_ID, "created_at"), SESSION_ID)
                             .select(F.to_date("created_at").alias("session_date")))
        touched = (sessions.where(arrived)
                   .select(F.to_date("created_at").alias("session_date"))
                   .unionByName(touched_by_orders).distinct())
        sessions = sessions.join(touched, F.to_date(sessions.created_at) == touched.session_date,
                                 "left_semi")
    updates = daily_kpis(sessions, t.orders)
    table = VersionedTable(spark, f"{out_dir}/table", KPI_SCHEMA)
    table.merge_replace(updates, ["session_date"], table.next_version())
    return table.read()


def daily_shop_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily sessions, orders, revenue and conversion, merged into the date-keyed table."""
    return merge_daily_kpis(spark, data_dir, job_dir(spark, "daily_shop_kpis", data_dir, out_dir))


DAILY_SHOP_KPIS_SQL = """
SELECT CAST(s.created_at AS DATE) AS session_date, COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders, SUM(o.price_usd) AS revenue,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS conversion_rate
FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1
"""
