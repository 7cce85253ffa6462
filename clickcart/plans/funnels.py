"""Checkout funnels: step flags, step counts and click rates for chosen traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions import channels as ch
from clickcart.functions.columns import window_filter
from clickcart.operators import funnels as fn
from clickcart.operators.landing import PAGEVIEW_ID
from clickcart.operators.spread import spread_join
from clickcart.plans.common import SESSION_ID, month_grain, tables

# Checkout pages, in funnel order.
PRODUCTS = "/products"
PRODUCT_ONE = "/the-classic-cuddle-bear"
PRODUCT_TWO = "/the-sweetheart-bunny"
PRODUCT_PAGES = [PRODUCT_ONE, PRODUCT_TWO, "/the-party-panda", "/the-pocket-koala"]
CART, SHIPPING, BILLING, BILLING_2 = "/cart", "/shipping", "/billing", "/billing-2"
THANK_YOU = "/thank-you-for-your-order"
FUNNEL_URLS = ["/lander-1", PRODUCTS, PRODUCT_ONE, CART, SHIPPING, BILLING, THANK_YOU]

# Step name -> URLs, for the August 2012 gsearch nonbrand funnel.
CHECKOUT_STEPS = {
    "products_page": [PRODUCTS], "product_page": [PRODUCT_ONE], "cart_page": [CART],
    "shipping_page": [SHIPPING], "billing_page": [BILLING], "thank_you_page": [THANK_YOU],
}
SESSION_FLAG_NAMES = {
    "products_page": "product_made_it", "product_page": "product_page_made_it",
    "cart_page": "cart_made_it", "shipping_page": "shipping_made_it",
    "billing_page": "billing_made_it", "thank_you_page": "thank_you_made_it",
}
COUNT_NAMES = {
    "to_products": "product_made_it", "to_product_page": "product_page_made_it",
    "to_cart": "cart_made_it", "to_shipping": "shipping_made_it",
    "to_billing": "billing_made_it", "to_thank_you": "thank_you_made_it",
}
CLICK_RATES = {
    "lander_click_rt": ("to_products", "sessions"),
    "products_click_rt": ("to_product_page", "to_products"),
    "product_page_click_rt": ("to_cart", "to_product_page"),
    "cart_click_rt": ("to_shipping", "to_cart"),
    "shipping_click_rt": ("to_billing", "to_shipping"),
    "billing_click_rt": ("to_thank_you", "to_billing"),
}


def _gsearch_nonbrand():
    return (F.col("utm_source") == "gsearch") & (F.col("utm_campaign") == "nonbrand")


def funnel_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel pageviews (any date) of gsearch nonbrand sessions of [2012-08-05, 2012-09-05],
    each pageview once."""
    t = tables(spark, data_dir)
    sessions = t.sessions.where(_gsearch_nonbrand()
                                & window_filter(ge="2012-08-05", le="2012-09-05"))
    return (t.pageviews.where(F.col("pageview_url").isin(*FUNNEL_URLS))
            .join(sessions.select(SESSION_ID), SESSION_ID, "left_semi")
            .dropDuplicates(["website_pageview_id"]))


_FUNNEL_CTE = """
WITH fs AS (
  SELECT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at >= TIMESTAMP '2012-08-05 00:00:00' AND created_at <= TIMESTAMP '2012-09-05 00:00:00'),
fp AS (
  SELECT DISTINCT p.website_pageview_id, p.website_session_id, p.pageview_url, p.created_at
  FROM website_pageviews p JOIN fs ON fs.website_session_id = p.website_session_id
  WHERE p.pageview_url IN ('/lander-1', '/products', '/the-classic-cuddle-bear', '/cart',
                           '/shipping', '/billing', '/thank-you-for-your-order')),
flags AS (
  SELECT website_session_id,
         MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS product_made_it,
         MAX(CASE WHEN pageview_url = '/the-classic-cuddle-bear' THEN 1 ELSE 0 END) AS product_page_made_it,
         MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart_made_it,
         MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping_made_it,
         MAX(CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END) AS billing_made_it,
         MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thank_you_made_it
  FROM fp GROUP BY 1),
counts AS (
  SELECT COUNT(*) AS sessions,
         COUNT(*) FILTER (WHERE product_made_it = 1) AS to_products,
         COUNT(*) FILTER (WHERE product_page_made_it = 1) AS to_product_page,
         COUNT(*) FILTER (WHERE cart_made_it = 1) AS to_cart,
         COUNT(*) FILTER (WHERE shipping_made_it = 1) AS to_shipping,
         COUNT(*) FILTER (WHERE billing_made_it = 1) AS to_billing,
         COUNT(*) FILTER (WHERE thank_you_made_it = 1) AS to_thank_you
  FROM flags)
"""


def funnel_pageview_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each funnel pageview with a 0/1 flag per step, sorted by session and time."""
    pv = fn.pageview_step_flags(funnel_pageviews(spark, data_dir), CHECKOUT_STEPS)
    return (pv.select(SESSION_ID, "pageview_url",
                      F.col("created_at").alias("pageview_created_at"), *CHECKOUT_STEPS)
            .orderBy(SESSION_ID, "pageview_created_at"))


FUNNEL_PAGEVIEW_FLAGS_SQL = _FUNNEL_CTE + """
SELECT website_session_id, pageview_url, created_at AS pageview_created_at,
       CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END AS products_page,
       CASE WHEN pageview_url = '/the-classic-cuddle-bear' THEN 1 ELSE 0 END AS product_page,
       CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END AS cart_page,
       CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END AS shipping_page,
       CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END AS billing_page,
       CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END AS thank_you_page
FROM fp
"""


def funnel_session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each funnel session ever reached each step, in any order."""
    steps = {SESSION_FLAG_NAMES[k]: v for k, v in CHECKOUT_STEPS.items()}
    return fn.session_step_flags(funnel_pageviews(spark, data_dir), steps)


FUNNEL_SESSION_FLAGS_SQL = _FUNNEL_CTE + "SELECT * FROM flags"


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel sessions and the sessions reaching each step; one row even on empty input."""
    return fn.step_counts(funnel_session_flags(spark, data_dir), COUNT_NAMES)


FUNNEL_COUNTS_SQL = _FUNNEL_CTE + "SELECT * FROM counts"


def funnel_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-to-step click rates of the funnel, each step over the one before it."""
    counts = funnel_counts(spark, data_dir).withColumnRenamed("sessions", "total_sessions")
    rates = {k: (n, "total_sessions" if d == "sessions" else d)
             for k, (n, d) in CLICK_RATES.items()}
    return fn.step_rates(counts, rates, keep=["total_sessions"])


FUNNEL_CLICK_RATES_SQL = _FUNNEL_CTE + """
SELECT sessions AS total_sessions,
       to_products::DOUBLE / NULLIF(sessions, 0) AS lander_click_rt,
       to_product_page::DOUBLE / NULLIF(to_products, 0) AS products_click_rt,
       to_cart::DOUBLE / NULLIF(to_product_page, 0) AS product_page_click_rt,
       to_shipping::DOUBLE / NULLIF(to_cart, 0) AS cart_click_rt,
       to_billing::DOUBLE / NULLIF(to_shipping, 0) AS shipping_click_rt,
       to_thank_you::DOUBLE / NULLIF(to_billing, 0) AS billing_click_rt
FROM counts
"""

LANDING_STEPS = {
    "saw_home": ["/home"], "saw_lander": ["/lander-1"],
    "product_made_it": [PRODUCTS], "product_page_made_it": [PRODUCT_ONE],
    "cart_made_it": [CART], "shipping_made_it": [SHIPPING], "billing_made_it": [BILLING],
    "thank_you_made_it": [THANK_YOU],
}


def landing_segment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """gsearch nonbrand sessions of [2012-06-19, 2012-07-28] with step flags and the
    landing segment; sessions without pageviews stay, under 'check logic'."""
    t = tables(spark, data_dir)
    sessions = (t.sessions.where(_gsearch_nonbrand()
                                 & window_filter(ge="2012-06-19", le="2012-07-28"))
                .select(SESSION_ID))
    viewed = spread_join(t.pageviews, sessions, SESSION_ID, PAGEVIEW_ID, "left_semi")
    flags = fn.session_step_flags(viewed, LANDING_STEPS)
    joined = sessions.join(flags, SESSION_ID, "left").fillna(0, subset=list(LANDING_STEPS))
    segment = (F.when(F.col("saw_home") == 1, "saw_homepage")
               .when(F.col("saw_lander") == 1, "saw_custom_lander")
               .otherwise("check logic"))
    return joined.withColumn("segment", segment)


LANDING_COUNT_NAMES = {**{k: v for k, v in COUNT_NAMES.items() if k != "to_thank_you"},
                       "to_thankyou": "thank_you_made_it"}


def landing_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each checkout step per landing segment."""
    return fn.step_counts(landing_segment_flags(spark, data_dir), LANDING_COUNT_NAMES,
                          by=["segment"])


_LANDING_CTE = """
WITH ls AS (
  SELECT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at >= TIMESTAMP '2012-06-19 00:00:00' AND created_at <= TIMESTAMP '2012-07-28 00:00:00'),
flags AS (
  SELECT ls.website_session_id,
         MAX(CASE WHEN p.pageview_url = '/home' THEN 1 ELSE 0 END) AS saw_home,
         MAX(CASE WHEN p.pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS saw_lander,
         MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS p1,
         MAX(CASE WHEN p.pageview_url = '/the-classic-cuddle-bear' THEN 1 ELSE 0 END) AS p2,
         MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS p3,
         MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS p4,
         MAX(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS p5,
         MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS p6
  FROM ls LEFT JOIN website_pageviews p ON p.website_session_id = ls.website_session_id
  GROUP BY 1),
counts AS (
  SELECT CASE WHEN saw_home = 1 THEN 'saw_homepage' WHEN saw_lander = 1 THEN 'saw_custom_lander'
              ELSE 'check logic' END AS segment,
         COUNT(DISTINCT website_session_id) AS sessions,
         COUNT(DISTINCT CASE WHEN p1 = 1 THEN website_session_id END) AS to_products,
         COUNT(DISTINCT CASE WHEN p2 = 1 THEN website_session_id END) AS to_product_page,
         COUNT(DISTINCT CASE WHEN p3 = 1 THEN website_session_id END) AS to_cart,
         COUNT(DISTINCT CASE WHEN p4 = 1 THEN website_session_id END) AS to_shipping,
         COUNT(DISTINCT CASE WHEN p5 = 1 THEN website_session_id END) AS to_billing,
         COUNT(DISTINCT CASE WHEN p6 = 1 THEN website_session_id END) AS to_thankyou
  FROM flags GROUP BY 1)
"""

LANDING_FUNNEL_COUNTS_SQL = _LANDING_CTE + "SELECT * FROM counts"


def landing_funnel_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-to-step click rates per landing segment."""
    rates = {k: (n if n != "to_thank_you" else "to_thankyou", d)
             for k, (n, d) in CLICK_RATES.items()}
    return fn.step_rates(landing_funnel_counts(spark, data_dir), rates, keep=["segment"])


LANDING_FUNNEL_CLICK_RATES_SQL = _LANDING_CTE + """
SELECT segment,
       to_products::DOUBLE / NULLIF(sessions, 0) AS lander_click_rt,
       to_product_page::DOUBLE / NULLIF(to_products, 0) AS products_click_rt,
       to_cart::DOUBLE / NULLIF(to_product_page, 0) AS product_page_click_rt,
       to_shipping::DOUBLE / NULLIF(to_cart, 0) AS cart_click_rt,
       to_billing::DOUBLE / NULLIF(to_shipping, 0) AS shipping_click_rt,
       to_thankyou::DOUBLE / NULLIF(to_billing, 0) AS billing_click_rt
FROM counts
"""

CHANNEL_STEPS = {
    "to_products": [PRODUCTS], "to_product_page": PRODUCT_PAGES, "to_cart": [CART],
    "to_shipping": [SHIPPING], "to_billing": [BILLING, BILLING_2], "to_thank_you": [THANK_YOU],
}


def channel_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly checkout funnel per traffic channel for sessions with pageviews.

    Step flags are one aggregate per session over the whole pageview table;
    the inner join to sessions drops sessions without pageviews.
    """
    t = tables(spark, data_dir)
    flags = fn.session_step_flags(t.pageviews, CHANNEL_STEPS)
    s = t.sessions.select(SESSION_ID, "created_at", "utm_source", "utm_campaign", "http_referer")
    joined = s.join(flags, SESSION_ID, "inner")
    return fn.step_counts(joined, {k: k for k in CHANNEL_STEPS},
                          by=[*month_grain(),
                              ch.first_match(ch.PAID_BY_SOURCE_AND_CAMPAIGN_WITH_OTHER)
                              .alias("channel")])


CHANNEL_FUNNEL_BY_MONTH_SQL = """
WITH flags AS (
  SELECT website_session_id,
    MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS a,
    MAX(CASE WHEN pageview_url IN ('/the-classic-cuddle-bear', '/the-sweetheart-bunny',
                                   '/the-party-panda', '/the-pocket-koala') THEN 1 ELSE 0 END) AS b,
    MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS c,
    MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS d,
    MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS e,
    MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS f
  FROM website_pageviews GROUP BY 1)
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
  CASE WHEN s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
       WHEN s.utm_source = 'bsearch' AND s.utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
       WHEN s.utm_campaign = 'brand' THEN 'brand_search'
       WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN 'organic_search'
       WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
       ELSE 'other' END AS channel,
  COUNT(*) AS sessions,
  COUNT(*) FILTER (WHERE a = 1) AS to_products, COUNT(*) FILTER (WHERE b = 1) AS to_product_page,
  COUNT(*) FILTER (WHERE c = 1) AS to_cart, COUNT(*) FILTER (WHERE d = 1) AS to_shipping,
  COUNT(*) FILTER (WHERE e = 1) AS to_billing, COUNT(*) FILTER (WHERE f = 1) AS to_thank_you
FROM website_sessions s JOIN flags ON flags.website_session_id = s.website_session_id
GROUP BY 1, 2, 3
"""
