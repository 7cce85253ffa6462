"""Streaming reports over a data folder, run until caught up and then read back.

Each stream keeps its checkpoint and result table in a job folder of its own
per input folder, so a rerun resumes where the last run stopped and streams
over different inputs never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcart.plans.facts import job_dir
from clickcart.sources.tables import stream_glob
from clickcart.streaming import abandoned_carts, channel_sessions, landing_bounce, monthly_conversion


def stream_monthly_conversion(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Monthly sessions, orders and conversion from session and order streams."""
    job = job_dir(spark, "stream_monthly_conversion", data_dir, out_dir)
    monthly_conversion.run(spark, stream_glob(data_dir, "website_sessions"),
                           stream_glob(data_dir, "shop_orders"), job)
    return monthly_conversion.result(spark, job)


STREAM_MONTHLY_CONVERSION_SQL = """
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS conversion_rate
FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2
"""


def stream_landing_bounce(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Sessions, bounces and bounce rate per landing page from a pageview stream."""
    job = job_dir(spark, "stream_landing_bounce", data_dir, out_dir)
    landing_bounce.run(spark, stream_glob(data_dir, "website_pageviews"), job)
    return landing_bounce.result(spark, job)


STREAM_LANDING_BOUNCE_SQL = """
WITH s AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_id,
         COUNT(DISTINCT website_pageview_id) AS n
  FROM website_pageviews GROUP BY 1),
l AS (
  SELECT DISTINCT s.website_session_id, p.pageview_url AS landing_page, s.n
  FROM s JOIN website_pageviews p ON p.website_pageview_id = s.first_id)
SELECT landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE n = 1) AS bounced_sessions,
       (COUNT(*) FILTER (WHERE n = 1))::DOUBLE / COUNT(*) AS bounce_rate
FROM l GROUP BY 1
"""


def stream_daily_channel_sessions(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Daily new and repeat sessions per channel from a session stream."""
    job = job_dir(spark, "stream_daily_channel_sessions", data_dir, out_dir)
    channel_sessions.run(spark, stream_glob(data_dir, "website_sessions"), job)
    return channel_sessions.result(spark, job)


STREAM_DAILY_CHANNEL_SESSIONS_SQL = """
SELECT CAST(created_at AS DATE) AS session_date,
       CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example',
                                                        'https://www.bsearch.example')
                 THEN 'organic search'
            WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
            WHEN utm_campaign = 'brand' THEN 'paid_brand'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
            WHEN utm_source = 'socialbook' THEN 'paid_social'
       END AS channel_group,
       COUNT(*) FILTER (WHERE is_repeat_session = 0) AS new_sessions,
       COUNT(*) FILTER (WHERE is_repeat_session = 1) AS repeat_sessions
FROM website_sessions GROUP BY 1, 2
"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions that filled a cart but never ordered, from pageview and order streams."""
    job = job_dir(spark, "stream_abandoned_carts", data_dir, out_dir)
    abandoned_carts.run(spark, stream_glob(data_dir, "website_pageviews"), stream_glob(data_dir, "shop_orders"), job)
    return abandoned_carts.result(spark, job)


STREAM_ABANDONED_CARTS_SQL = """
SELECT website_session_id, MIN(created_at) FILTER (pageview_url = '/cart') AS cart_at,
       COUNT(DISTINCT website_pageview_id) FILTER (pageview_url = '/cart') AS cart_views,
       CASE WHEN bool_or(pageview_url IN ('/billing', '/billing-2')) THEN 'billing'
            WHEN bool_or(pageview_url = '/shipping') THEN 'shipping' ELSE 'cart' END AS last_step
FROM website_pageviews
WHERE website_session_id NOT IN (SELECT website_session_id FROM shop_orders)
GROUP BY 1 HAVING COUNT(*) FILTER (pageview_url = '/cart') > 0
"""
