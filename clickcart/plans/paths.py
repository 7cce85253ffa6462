"""Product-level pathing: where visitors go after the products page and after a
product page, before and after the second product's launch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import flag, ratio, window_filter
from clickcart.operators import funnels as fn
from clickcart.operators import paths as pt
from clickcart.operators.sessions import order_rollup
from clickcart.operators.spread import spread_join
from clickcart.plans.common import SESSION_ID, month_grain, tables
from clickcart.plans.funnels import (BILLING_2, CART, PRODUCT_ONE, PRODUCT_PAGES, PRODUCT_TWO,
                                     PRODUCTS, SHIPPING, THANK_YOU)

PAGEVIEW_ID = "website_pageview_id"
URL = "pageview_url"
LAUNCH_OF_PRODUCT_TWO = "2013-01-06"


def distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URLs viewed in [2013-02-01, 2013-03-01], NULL included if present."""
    pv = tables(spark, data_dir).pageviews
    return pv.where(window_filter(ge="2013-02-01", le="2013-03-01")).select(URL).distinct()


DISTINCT_PAGES_SQL = """
SELECT DISTINCT pageview_url FROM website_pageviews
WHERE created_at >= TIMESTAMP '2013-02-01 00:00:00' AND created_at <= TIMESTAMP '2013-03-01 00:00:00'
"""


def product_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions viewing each of the first two product pages in [2013-02-01, 2013-03-01],
    their orders of any product, and the ratio."""
    t = tables(spark, data_dir)
    viewers = (t.pageviews.where(F.col(URL).isin(PRODUCT_ONE, PRODUCT_TWO)
                                 & window_filter(ge="2013-02-01", le="2013-03-01"))
               .select(URL, SESSION_ID).distinct())
    return (viewers.join(order_rollup(t.orders).select(SESSION_ID, "orders"), SESSION_ID, "left")
            .groupBy(URL)
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("orders"))
            .withColumn("viewed_product_to_order_rate", ratio("orders", "sessions")))


PRODUCT_PAGE_CONVERSION_SQL = """
SELECT p.pageview_url, COUNT(DISTINCT p.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT p.website_session_id), 0)
           AS viewed_product_to_order_rate
FROM website_pageviews p LEFT JOIN shop_orders o ON o.website_session_id = p.website_session_id
WHERE p.pageview_url IN ('/the-classic-cuddle-bear', '/the-sweetheart-bunny')
  AND p.created_at >= TIMESTAMP '2013-02-01 00:00:00' AND p.created_at <= TIMESTAMP '2013-03-01 00:00:00'
GROUP BY 1
"""


def _period():
    return (F.when(F.col("created_at") < F.lit(LAUNCH_OF_PRODUCT_TWO).cast("timestamp_ntz"),
                   "A. Pre_Product_2").otherwise("B. Post_Product_2"))


def _products_window():
    return (F.col(URL) == PRODUCTS) & window_filter(gt="2012-10-06", lt="2013-04-06")


def period_tagged_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """'/products' views in (2012-10-06, 2013-04-06), each once, tagged before or after
    the second product's launch."""
    pv = tables(spark, data_dir).pageviews
    return (pv.where(_products_window())
            .select(SESSION_ID, PAGEVIEW_ID, "created_at", _period().alias("time_period"))
            .dropDuplicates([PAGEVIEW_ID]))


PERIOD_TAGGED_PAGEVIEWS_SQL = """
SELECT DISTINCT website_session_id, website_pageview_id, created_at,
       CASE WHEN created_at < TIMESTAMP '2013-01-06 00:00:00' THEN 'A. Pre_Product_2'
            ELSE 'B. Post_Product_2' END AS time_period
FROM website_pageviews
WHERE pageview_url = '/products'
  AND created_at > TIMESTAMP '2012-10-06 00:00:00' AND created_at < TIMESTAMP '2013-04-06 00:00:00'
"""


def _next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = tables(spark, data_dir).pageviews
    anchor_rows = pt.anchors(pv, _products_window(), {"time_period": _period()})
    return pt.next_page(pv, anchor_rows, ["time_period", SESSION_ID])


def next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page after each session's first '/products' view, per launch period."""
    return _next_pages(spark, data_dir).select("time_period", SESSION_ID, "next_pageview_url")


_NEXT_PAGE_CTE = """
WITH anchors AS (
  SELECT CASE WHEN created_at < TIMESTAMP '2013-01-06 00:00:00' THEN 'A. Pre_Product_2'
              ELSE 'B. Post_Product_2' END AS time_period,
         website_session_id, MIN(website_pageview_id) AS anchor_id
  FROM website_pageviews
  WHERE pageview_url = '/products'
    AND created_at > TIMESTAMP '2012-10-06 00:00:00' AND created_at < TIMESTAMP '2013-04-06 00:00:00'
  GROUP BY 1, 2),
nexts AS (
  SELECT a.time_period, a.website_session_id, MIN(p.website_pageview_id) AS next_id
  FROM anchors a LEFT JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor_id
  GROUP BY 1, 2),
named AS (
  SELECT DISTINCT n.time_period, n.website_session_id, n.next_id, p.pageview_url AS next_pageview_url
  FROM nexts n LEFT JOIN website_pageviews p ON p.website_pageview_id = n.next_id)
"""

NEXT_PAGE_SQL = _NEXT_PAGE_CTE + """
SELECT time_period, website_session_id, next_pageview_url FROM named
"""


def next_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per launch period: sessions, those moving on, and those moving to each of the
    first two product pages, each also as a share of all sessions."""
    nexts = _next_pages(spark, data_dir)
    counts = nexts.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("next_pageview_id").isNotNull()).alias("w_next_pg"),
        F.count_if(F.col("next_pageview_url") == PRODUCT_ONE).alias("to_product_one"),
        F.count_if(F.col("next_pageview_url") == PRODUCT_TWO).alias("to_product_two"))
    return counts.select(
        "time_period", "sessions",
        "w_next_pg", ratio("w_next_pg", "sessions").alias("pct_w_next_pg"),
        "to_product_one", ratio("to_product_one", "sessions").alias("pct_to_product_one"),
        "to_product_two", ratio("to_product_two", "sessions").alias("pct_to_product_two"))


NEXT_PAGE_SUMMARY_SQL = _NEXT_PAGE_CTE + """
SELECT time_period, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE next_id IS NOT NULL) AS w_next_pg,
       (COUNT(*) FILTER (WHERE next_id IS NOT NULL))::DOUBLE / COUNT(*) AS pct_w_next_pg,
       COUNT(*) FILTER (WHERE next_pageview_url = '/the-classic-cuddle-bear') AS to_product_one,
       (COUNT(*) FILTER (WHERE next_pageview_url = '/the-classic-cuddle-bear'))::DOUBLE / COUNT(*)
           AS pct_to_product_one,
       COUNT(*) FILTER (WHERE next_pageview_url = '/the-sweetheart-bunny') AS to_product_two,
       (COUNT(*) FILTER (WHERE next_pageview_url = '/the-sweetheart-bunny'))::DOUBLE / COUNT(*)
           AS pct_to_product_two
FROM named GROUP BY 1
"""

# Steps after a product page, in funnel order; billing is the second version.
PRODUCT_FUNNEL_STEPS = {"cart": CART, "shipping": SHIPPING, "billing": BILLING_2,
                        "thankyou": THANK_YOU}


def _product_anchor_condition():
    return (F.col(URL).isin(PRODUCT_ONE, PRODUCT_TWO)
            & window_filter(gt=LAUNCH_OF_PRODUCT_TWO, lt="2013-04-10"))


def product_anchor_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product-page view of (2013-01-06, 2013-04-10) once, as an anchor."""
    pv = tables(spark, data_dir).pageviews
    return (pv.where(_product_anchor_condition())
            .select(SESSION_ID, F.col(PAGEVIEW_ID).alias("anchor_id"),
                    F.col(URL).alias("product_page_seen"))
            .dropDuplicates(["anchor_id"]))


def pages_after_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URLs viewed after a product page in (2013-01-06, 2013-04-10), plus a NULL
    row when some product-page view ends its session.

    The pages after any anchor of a session are the pages after its first
    anchor. A page was viewed after it if its highest pageview id in the session
    is higher, so one row per session and page meets the anchors. The same rows
    tell which anchors end their session. Only sessions with an anchor are
    looked at.
    """
    views = product_anchor_views(spark, data_dir)
    pv = spread_join(tables(spark, data_dir).pageviews, views.select(SESSION_ID).distinct(),
                     SESSION_ID, PAGEVIEW_ID, "left_semi")
    last_views = pv.groupBy(SESSION_ID, URL).agg(F.max(PAGEVIEW_ID).alias(PAGEVIEW_ID))
    first = views.groupBy(SESSION_ID).agg(F.min("anchor_id").alias("anchor_id"))
    later = last_views.join(first, SESSION_ID).where(F.col(PAGEVIEW_ID) > F.col("anchor_id")).select(URL)
    last_anchor = views.groupBy(SESSION_ID).agg(F.max("anchor_id").alias("anchor_id"))
    ends = (pt.anchors_without_later(last_views, last_anchor)
            .select(F.lit(None).cast("string").alias(URL)))
    return later.unionByName(ends).distinct()


_ANCHOR_CTE = """
WITH anchors AS (
  SELECT DISTINCT website_session_id, website_pageview_id AS anchor_id,
         pageview_url AS product_page_seen
  FROM website_pageviews
  WHERE pageview_url IN ('/the-classic-cuddle-bear', '/the-sweetheart-bunny')
    AND created_at > TIMESTAMP '2013-01-06 00:00:00' AND created_at < TIMESTAMP '2013-04-10 00:00:00'),
later AS (
  SELECT DISTINCT a.website_session_id, a.anchor_id, a.product_page_seen,
         p.website_pageview_id AS later_id, p.pageview_url AS later_url
  FROM anchors a LEFT JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor_id)
"""

PAGES_AFTER_ANCHOR_SQL = _ANCHOR_CTE + "SELECT DISTINCT later_url AS pageview_url FROM later"


def product_funnel_pageview_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (product-page view, later pageview of its session) with 0/1 step
    flags; a product-page view nothing follows gives one all-zero row."""
    pv = tables(spark, data_dir).pageviews
    views = product_anchor_views(spark, data_dir)
    pairs = pt.later_pageviews(pv, views, ["product_page_seen"])
    flagged = pairs.select(SESSION_ID, "product_page_seen", "later_created_at",
                           *[flag(F.col("later_url") == url).alias(f"{name}_page")
                             for name, url in PRODUCT_FUNNEL_STEPS.items()])
    zero = F.lit(0)
    lonely = (pt.anchors_without_later(pv, views)
              .select(SESSION_ID, "product_page_seen",
                      F.lit(None).cast("timestamp_ntz").alias("later_created_at"),
                      *[zero.alias(f"{name}_page") for name in PRODUCT_FUNNEL_STEPS]))
    return (flagged.unionByName(lonely)
            .orderBy(SESSION_ID, "later_created_at")
            .drop("later_created_at"))


PRODUCT_FUNNEL_PAGEVIEW_FLAGS_SQL = _ANCHOR_CTE + """
SELECT website_session_id, product_page_seen,
       CASE WHEN later_url = '/cart' THEN 1 ELSE 0 END AS cart_page,
       CASE WHEN later_url = '/shipping' THEN 1 ELSE 0 END AS shipping_page,
       CASE WHEN later_url = '/billing-2' THEN 1 ELSE 0 END AS billing_page,
       CASE WHEN later_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END AS thankyou_page
FROM later
"""

MADE_IT = {f"{name}_made_it": url for name, url in PRODUCT_FUNNEL_STEPS.items()}


def _product_session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = tables(spark, data_dir).pageviews
    firsts = (product_anchor_views(spark, data_dir)
              .groupBy(SESSION_ID, F.col("product_page_seen").alias("product_seen"))
              .agg(F.min("anchor_id").alias("anchor_id")))
    return pt.steps_after_anchor(pv, firsts, MADE_IT)


def product_funnel_session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each (session, product page seen): which checkout steps followed the first
    view of that product page."""
    return _product_session_flags(spark, data_dir).drop("anchor_id")


_PRODUCT_FLAGS_CTE = """
WITH anchors AS (
  SELECT website_session_id, pageview_url AS product_seen, MIN(website_pageview_id) AS anchor_id
  FROM website_pageviews
  WHERE pageview_url IN ('/the-classic-cuddle-bear', '/the-sweetheart-bunny')
    AND created_at > TIMESTAMP '2013-01-06 00:00:00' AND created_at < TIMESTAMP '2013-04-10 00:00:00'
  GROUP BY 1, 2),
flags AS (
  SELECT a.website_session_id, a.product_seen,
    MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart_made_it,
    MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping_made_it,
    MAX(CASE WHEN p.pageview_url = '/billing-2' THEN 1 ELSE 0 END) AS billing_made_it,
    MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou_made_it
  FROM anchors a LEFT JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor_id
  GROUP BY 1, 2),
counts AS (
  SELECT product_seen, COUNT(*) AS sessions,
         COUNT(*) FILTER (WHERE cart_made_it = 1) AS to_cart,
         COUNT(*) FILTER (WHERE shipping_made_it = 1) AS to_shipping,
         COUNT(*) FILTER (WHERE billing_made_it = 1) AS to_billing,
         COUNT(*) FILTER (WHERE thankyou_made_it = 1) AS to_thankyou
  FROM flags GROUP BY 1)
"""

PRODUCT_FUNNEL_SESSION_FLAGS_SQL = _PRODUCT_FLAGS_CTE + "SELECT * FROM flags"

PRODUCT_COUNT_NAMES = {f"to_{name}": f"{name}_made_it" for name in PRODUCT_FUNNEL_STEPS}


def product_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(session, product) pairs reaching each checkout step, per product page."""
    return fn.step_counts(_product_session_flags(spark, data_dir), PRODUCT_COUNT_NAMES,
                          by=["product_seen"])


PRODUCT_FUNNEL_COUNTS_SQL = _PRODUCT_FLAGS_CTE + "SELECT * FROM counts"

PRODUCT_CLICK_RATES = {
    "product_page_click_rt": ("to_cart", "sessions"),
    "cart_click_rt": ("to_shipping", "to_cart"),
    "shipping_click_rt": ("to_billing", "to_shipping"),
    "billing_click_rt": ("to_thankyou", "to_billing"),
}


def product_funnel_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-to-step click rates after each product page."""
    return fn.step_rates(product_funnel_counts(spark, data_dir), PRODUCT_CLICK_RATES,
                         keep=["product_seen"])


PRODUCT_FUNNEL_CLICK_RATES_SQL = _PRODUCT_FLAGS_CTE + """
SELECT product_seen, to_cart::DOUBLE / NULLIF(sessions, 0) AS product_page_click_rt,
       to_shipping::DOUBLE / NULLIF(to_cart, 0) AS cart_click_rt,
       to_billing::DOUBLE / NULLIF(to_shipping, 0) AS shipping_click_rt,
       to_thankyou::DOUBLE / NULLIF(to_billing, 0) AS billing_click_rt
FROM counts
"""


def monthly_page_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """By month of the '/products' view: sessions, those clicking on to any later page,
    and their orders. A session with '/products' views in two months counts in both."""
    t = tables(spark, data_dir)
    per_session = pt.page_clickthrough(t.pageviews, F.col(URL) == PRODUCTS,
                                       {"yr": month_grain()[0], "mo": month_grain()[1]})
    joined = per_session.join(order_rollup(t.orders).select(SESSION_ID, "orders"),
                              SESSION_ID, "left")
    counts = joined.groupBy("yr", "mo").agg(
        F.count(F.lit(1)).alias("sessions_products_page"),
        F.sum("clicked").cast("bigint").alias("clicked_to_next_page"),
        F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("orders"))
    return counts.select(
        "yr", "mo", "sessions_products_page", "clicked_to_next_page",
        ratio("clicked_to_next_page", "sessions_products_page").alias("clickthrough_rt"),
        "orders", ratio("orders", "sessions_products_page").alias("products_to_order_rt"))


MONTHLY_PAGE_CLICKTHROUGH_SQL = """
WITH anchors AS (
  SELECT CAST(year(created_at) AS INT) AS yr, CAST(month(created_at) AS INT) AS mo,
         website_session_id, MIN(website_pageview_id) AS anchor_id
  FROM website_pageviews WHERE pageview_url = '/products' GROUP BY 1, 2, 3),
clicked AS (
  SELECT DISTINCT a.yr, a.mo, a.website_session_id
  FROM anchors a JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor_id)
SELECT a.yr, a.mo, COUNT(DISTINCT a.website_session_id) AS sessions_products_page,
       COUNT(DISTINCT c.website_session_id) AS clicked_to_next_page,
       COUNT(DISTINCT c.website_session_id)::DOUBLE / COUNT(DISTINCT a.website_session_id)
           AS clickthrough_rt,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT a.website_session_id)
           AS products_to_order_rt
FROM anchors a
LEFT JOIN clicked c ON c.yr = a.yr AND c.mo = a.mo AND c.website_session_id = a.website_session_id
LEFT JOIN shop_orders o ON o.website_session_id = a.website_session_id
GROUP BY 1, 2
"""


def monthly_product_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of pageview and product page, over the whole history: sessions that
    viewed the page that month, their orders of any product, and the ratio.

    Follows each product page's pull after launches and price changes. A
    session that views a page twice in a month counts once; one viewing it in
    two months counts in both.
    """
    t = tables(spark, data_dir)
    viewers = (t.pageviews.where(F.col(URL).isin(*PRODUCT_PAGES))
               .select(*month_grain(), URL, SESSION_ID).distinct())
    return (viewers.join(order_rollup(t.orders).select(SESSION_ID, "orders"), SESSION_ID, "left")
            .groupBy("yr", "mo", URL)
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("orders"))
            .withColumn("viewed_product_to_order_rate", ratio("orders", "sessions")))


MONTHLY_PRODUCT_PAGE_CONVERSION_SQL = """
WITH v AS (
  SELECT DISTINCT CAST(year(created_at) AS INT) AS yr, CAST(month(created_at) AS INT) AS mo,
         pageview_url, website_session_id
  FROM website_pageviews
  WHERE pageview_url IN ('/the-classic-cuddle-bear', '/the-sweetheart-bunny', '/the-party-panda',
                         '/the-pocket-koala')),
o AS (SELECT website_session_id, COUNT(*) AS orders FROM shop_orders GROUP BY 1)
SELECT v.yr, v.mo, v.pageview_url, COUNT(*) AS sessions,
       CAST(COALESCE(SUM(o.orders), 0) AS BIGINT) AS orders,
       COALESCE(SUM(o.orders), 0)::DOUBLE / COUNT(*) AS viewed_product_to_order_rate
FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id
GROUP BY 1, 2, 3
"""
