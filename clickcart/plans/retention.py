"""Repeat visitors: who comes back, how soon, through which channel, and whether
repeat traffic converts better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio, window_filter
from clickcart.operators import retention as rt
from clickcart.operators.sessions import session_metrics, session_orders
from clickcart.plans.common import SESSION_ID, tables


def cohort(spark: SparkSession, data_dir: str):
    """New and repeat sessions of [2014-01-01, 2014-11-01)."""
    s = tables(spark, data_dir).sessions
    return rt.new_and_repeat(s, window_filter(ge="2014-01-01", lt="2014-11-01"))


_COHORT_CTE = """
WITH w AS (
  SELECT * FROM website_sessions
  WHERE created_at >= TIMESTAMP '2014-01-01 00:00:00' AND created_at < TIMESTAMP '2014-11-01 00:00:00'
    AND user_id IS NOT NULL),
pairs AS (
  SELECT n.user_id, n.website_session_id AS new_session_id, n.created_at AS new_session_created_at,
         r.website_session_id AS repeat_session_id, r.created_at AS repeat_session_created_at
  FROM w n LEFT JOIN w r
    ON r.user_id = n.user_id AND r.is_repeat_session = 1
   AND r.website_session_id > n.website_session_id
  WHERE n.is_repeat_session = 0),
gaps AS (
  SELECT user_id, new_session_id,
         CAST(date_diff('day', CAST(new_session_created_at AS DATE),
                        CAST(MIN(repeat_session_created_at) AS DATE)) AS INT)
             AS days_first_to_second_session
  FROM pairs WHERE repeat_session_id IS NOT NULL
  GROUP BY user_id, new_session_id, new_session_created_at)
"""


def repeat_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new session of the window with every later repeat of its user in the window."""
    new, repeat = cohort(spark, data_dir)
    return rt.repeat_pairs(new, repeat)


REPEAT_SESSION_PAIRS_SQL = _COHORT_CTE + "SELECT * FROM pairs"


def days_to_second_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days from each new session of the window to its user's first repeat."""
    new, repeat = cohort(spark, data_dir)
    return rt.days_to_first_repeat(new, repeat)


DAYS_TO_SECOND_SESSION_SQL = _COHORT_CTE + "SELECT * FROM gaps"


def time_to_repeat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, least and greatest days from a new session to its first repeat."""
    d = days_to_second_session(spark, data_dir)
    gap = F.col("days_first_to_second_session")
    return d.agg(ratio(F.sum(gap), F.count(gap)).alias("avg_days_first_to_second"),
                 F.min(gap).alias("min_days_first_to_second"),
                 F.max(gap).alias("max_days_first_to_second"))


TIME_TO_REPEAT_STATS_SQL = _COHORT_CTE + """
SELECT AVG(days_first_to_second_session)::DOUBLE AS avg_days_first_to_second,
       MIN(days_first_to_second_session) AS min_days_first_to_second,
       MAX(days_first_to_second_session) AS max_days_first_to_second
FROM gaps
"""


def repeat_visit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users new in the window by how many distinct repeat sessions followed, zero included."""
    new, repeat = cohort(spark, data_dir)
    return rt.repeat_histogram(new, repeat)


REPEAT_VISIT_HISTOGRAM_SQL = _COHORT_CTE + """
SELECT repeat_sessions, COUNT(*) AS users
FROM (SELECT user_id, COUNT(DISTINCT repeat_session_id) AS repeat_sessions
      FROM pairs GROUP BY user_id) per_user
GROUP BY 1
"""


def new_vs_repeat_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, conversion rate and revenue per session of new versus repeat sessions
    in (2014-01-01, 2014-11-08)."""
    t = tables(spark, data_dir)
    s = (t.sessions.where(window_filter(gt="2014-01-01", lt="2014-11-08"))
         .select(SESSION_ID, "is_repeat_session"))
    m = session_metrics(session_orders(s, t.orders), ["is_repeat_session"])
    return m.select("is_repeat_session", "sessions",
                    ratio("orders", "sessions").alias("conv_rate"),
                    ratio("revenue", "sessions").alias("rev_per_session"))


NEW_VS_REPEAT_CONVERSION_SQL = """
SELECT s.is_repeat_session, COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS conv_rate,
       SUM(o.price_usd)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS rev_per_session
FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at > TIMESTAMP '2014-01-01 00:00:00' AND s.created_at < TIMESTAMP '2014-11-08 00:00:00'
GROUP BY 1
"""
