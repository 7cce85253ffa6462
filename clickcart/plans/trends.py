"""Traffic and conversion trends by month, quarter, week, hour and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import (ratio, sunday_week_of_year, sunday_week_start,
                                         weekday_monday0, window_filter)
from clickcart.operators.sessions import session_metrics, session_orders
from clickcart.plans.common import SESSION_ID, month_grain, quarter_grain, tables

SESSION_COLS = [SESSION_ID, "created_at"]


def _facts(spark: SparkSession, data_dir: str, where=None, cols=SESSION_COLS) -> DataFrame:
    t = tables(spark, data_dir)
    s = t.sessions if where is None else t.sessions.where(where)
    return session_orders(s.select(*cols), t.orders)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and orders per month of session start, before 2013-01-01."""
    facts = _facts(spark, data_dir, window_filter(lt="2013-01-01"))
    return session_metrics(facts, month_grain()).select("yr", "mo", "sessions", "orders")


MONTHLY_VOLUME_SQL = """
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2013-01-01 00:00:00'
GROUP BY 1, 2
"""


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and orders per Sunday-based week before 2013-01-01.

    A week is labelled by its earliest date with a session, which is a Sunday
    only when Sunday had traffic.
    """
    facts = _facts(spark, data_dir, window_filter(lt="2013-01-01"))
    out = session_metrics(facts, [sunday_week_start().alias("_week")],
                          {"week_start_date": F.min(F.to_date("created_at"))})
    return out.select("week_start_date", "sessions", "orders")


WEEKLY_VOLUME_SQL = """
SELECT MIN(CAST(s.created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2013-01-01 00:00:00'
GROUP BY CAST(s.created_at AS DATE) - CAST(dayofweek(s.created_at) AS INTEGER)
"""


def session_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, quarter, month, date and Sunday-based week of every session."""
    s = tables(spark, data_dir).sessions
    wkday = weekday_monday0()
    return s.select(
        SESSION_ID, "created_at",
        F.hour("created_at").alias("hr"),
        wkday.alias("wkday"),
        F.when(wkday == 0, "Monday").when(wkday == 1, "Tuesday").otherwise("other_day")
        .alias("clean_weekday"),
        F.quarter("created_at").alias("qtr"),
        F.month("created_at").alias("mo"),
        F.to_date("created_at").alias("date"),
        sunday_week_of_year().alias("wk"),
    )


SESSION_CALENDAR_PARTS_SQL = """
SELECT website_session_id, created_at,
       CAST(hour(created_at) AS INT) AS hr,
       CAST(isodow(created_at) - 1 AS INT) AS wkday,
       CASE isodow(created_at) WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' ELSE 'other_day' END
           AS clean_weekday,
       CAST(quarter(created_at) AS INT) AS qtr,
       CAST(month(created_at) AS INT) AS mo,
       CAST(created_at AS DATE) AS date,
       CAST(strftime(created_at, '%U') AS INT) AS wk
FROM website_sessions
"""


def monthly_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, orders and orders per session by month of session start, before 2012-11-27."""
    facts = _facts(spark, data_dir, window_filter(lt="2012-11-27"))
    return (session_metrics(facts, month_grain())
            .select("yr", "mo", "sessions", "orders",
                    ratio("orders", "sessions").alias("conversion_rate")))


MONTHLY_CONVERSION_RATE_SQL = """
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0)
           AS conversion_rate
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY 1, 2
"""


def monthly_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and orders of gsearch traffic per month, before 2012-11-27."""
    facts = _facts(spark, data_dir,
                   window_filter(lt="2012-11-27") & (F.col("utm_source") == "gsearch"))
    return session_metrics(facts, month_grain()).select("yr", "mo", "sessions", "orders")


MONTHLY_SOURCE_VOLUME_SQL = """
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00' AND s.utm_source = 'gsearch'
GROUP BY 1, 2
"""


def quarterly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and orders per quarter over the whole history, sorted by period."""
    facts = _facts(spark, data_dir)
    return (session_metrics(facts, quarter_grain())
            .select("yr", "qtr", "sessions", "orders").orderBy("yr", "qtr"))


QUARTERLY_VOLUME_SQL = """
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(quarter(s.created_at) AS INT) AS qtr,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2
"""


def quarterly_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion, revenue per order and revenue per session per quarter, sorted by period."""
    facts = _facts(spark, data_dir)
    return (session_metrics(facts, quarter_grain())
            .select("yr", "qtr",
                    ratio("orders", "sessions").alias("session_to_order_conv_rate"),
                    ratio("revenue", "orders").alias("revenue_per_order"),
                    ratio("revenue", "sessions").alias("revenue_per_session"))
            .orderBy("yr", "qtr"))


QUARTERLY_EFFICIENCY_SQL = """
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(quarter(s.created_at) AS INT) AS qtr,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0)
           AS session_to_order_conv_rate,
       SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT o.order_id), 0) AS revenue_per_order,
       SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0)
           AS revenue_per_session
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2
"""

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average sessions per hour of day for each weekday, 2013-09-15 to 2013-11-15.

    Sessions are counted per (date, hour); each weekday column averages the
    counts of dates on that weekday that had traffic in the hour, rounded half up.
    """
    s = tables(spark, data_dir).sessions.where(
        window_filter(ge="2013-09-15", le="2013-11-15"))
    per_hour = (s.groupBy(F.to_date("created_at").alias("d"), F.hour("created_at").alias("hr"))
                .agg(F.count(F.lit(1)).alias("n")))
    wkday = F.weekday("d")
    return (per_hour.groupBy("hr")
            .agg(*[F.round(F.avg(F.when(wkday == k, F.col("n"))), 0).alias(name)
                   for k, name in enumerate(WEEKDAYS)])
            .orderBy("hr"))


HOUR_WEEKDAY_PROFILE_SQL = """
SELECT hr,
       ROUND(AVG(CASE WHEN wd = 1 THEN n END)) AS mon, ROUND(AVG(CASE WHEN wd = 2 THEN n END)) AS tue,
       ROUND(AVG(CASE WHEN wd = 3 THEN n END)) AS wed, ROUND(AVG(CASE WHEN wd = 4 THEN n END)) AS thu,
       ROUND(AVG(CASE WHEN wd = 5 THEN n END)) AS fri, ROUND(AVG(CASE WHEN wd = 6 THEN n END)) AS sat,
       ROUND(AVG(CASE WHEN wd = 7 THEN n END)) AS sun
FROM (SELECT CAST(created_at AS DATE) AS d, CAST(hour(created_at) AS INT) AS hr,
             isodow(created_at) AS wd, COUNT(DISTINCT website_session_id) AS n
      FROM website_sessions
      WHERE created_at >= TIMESTAMP '2013-09-15 00:00:00'
        AND created_at <= TIMESTAMP '2013-11-15 00:00:00'
      GROUP BY 1, 2, 3) per_hour
GROUP BY hr
"""

