"""Landing-page tests, bounce rates and the billing-page test.

The landing test compares '/home' with '/lander-1' for gsearch nonbrand
sessions created before 2012-07-28, looking only at pageviews from the new
lander's launch onwards. The launch is computed from the data (lowest
pageview id of '/lander-1') rather than pasted in as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio, window_filter
from clickcart.operators import landing as lp
from clickcart.operators.landing import PAGEVIEW_ID
from clickcart.operators.sessions import order_rollup
from clickcart.operators.spread import spread_join
from clickcart.plans.common import SESSION_ID, month_grain, tables

LANDER = "/lander-1"
HOME = "/home"
ARMS = [HOME, LANDER]
TEST_END = "2012-07-28"


def _gsearch_nonbrand():
    return (F.col("utm_source") == "gsearch") & (F.col("utm_campaign") == "nonbrand")


def test_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tables(spark, data_dir).sessions
    return s.where(_gsearch_nonbrand() & window_filter(lt=TEST_END)).select(SESSION_ID)


def test_landings(spark: SparkSession, data_dir: str, inclusive: bool = False) -> DataFrame:
    """Landing page and bounce flag of each test session, from pageviews after the launch.

    ``inclusive`` starts at the launch pageview itself instead of just after it.
    """
    pv = tables(spark, data_dir).pageviews
    launch = lp.first_pageview_id(pv, LANDER)
    pid = F.col("website_pageview_id")
    qualifies = pid >= launch if inclusive else pid > launch
    return lp.landing_pages(pv, qualifies, sessions=test_sessions(spark, data_dir), keep=ARMS)


_TEST_CTES = """
WITH launch AS (
  SELECT MIN(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/lander-1'),
test_sessions AS (
  SELECT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at < TIMESTAMP '2012-07-28 00:00:00'),
firsts AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS first_id
  FROM website_pageviews p JOIN test_sessions t ON t.website_session_id = p.website_session_id
  CROSS JOIN launch
  WHERE p.website_pageview_id {op} launch.id
  GROUP BY 1),
landings AS (
  SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
  FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.first_id
  WHERE p.pageview_url IN ('/home', '/lander-1')),
page_counts AS (
  SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n
  FROM website_pageviews GROUP BY 1)
"""


def page_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest time and lowest pageview id of '/lander-1', taken independently."""
    return lp.page_first_seen(tables(spark, data_dir).pageviews, LANDER)


PAGE_FIRST_SEEN_SQL = """
SELECT MIN(created_at) AS first_created_at, MIN(website_pageview_id) AS first_pageview_id
FROM website_pageviews WHERE pageview_url = '/lander-1'
"""


def session_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing page of each test session after the lander's launch, '/home' or '/lander-1'."""
    return test_landings(spark, data_dir).select(SESSION_ID, "landing_page")


SESSION_LANDING_PAGES_SQL = _TEST_CTES.format(op=">") + """
SELECT website_session_id, landing_page FROM landings
"""


def bounced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test sessions that viewed exactly one distinct page in the whole table."""
    return lp.bounced_sessions(test_landings(spark, data_dir))


BOUNCED_SESSIONS_SQL = _TEST_CTES.format(op=">") + """
SELECT l.website_session_id, l.landing_page, c.n AS count_of_pages_viewed
FROM landings l JOIN page_counts c ON c.website_session_id = l.website_session_id
WHERE c.n = 1
"""


def bounce_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test session, its id repeated when it bounced and NULL otherwise."""
    return lp.bounce_detail(test_landings(spark, data_dir))


BOUNCE_DETAIL_SQL = _TEST_CTES.format(op=">") + """
SELECT l.website_session_id, l.landing_page,
       CASE WHEN c.n = 1 THEN l.website_session_id END AS bounced_website_session_id
FROM landings l JOIN page_counts c ON c.website_session_id = l.website_session_id
"""


def landing_test_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounced sessions and bounce rate per arm of the landing test."""
    return lp.bounce_rate(test_landings(spark, data_dir), by=["landing_page"])


LANDING_TEST_BOUNCE_SQL = _TEST_CTES.format(op=">") + """
SELECT l.landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE c.n = 1) AS bounced_sessions,
       (COUNT(*) FILTER (WHERE c.n = 1))::DOUBLE / NULLIF(COUNT(*), 0) AS bounce_rate
FROM landings l JOIN page_counts c ON c.website_session_id = l.website_session_id
GROUP BY 1
"""


def landing_test_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, orders and conversion per arm, pageviews from the launch id on."""
    landings = test_landings(spark, data_dir, inclusive=True)
    return lp.landing_conversion(landings, tables(spark, data_dir).orders)


LANDING_TEST_CONVERSION_SQL = _TEST_CTES.format(op=">=") + """
SELECT l.landing_page, COUNT(DISTINCT l.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT l.website_session_id), 0)
           AS conv_rate
FROM landings l LEFT JOIN shop_orders o ON o.website_session_id = l.website_session_id
GROUP BY 1
"""


def _control_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    s = t.sessions.where(_gsearch_nonbrand() & window_filter(lt="2012-11-27"))
    return lp.last_session_seeing(s, t.pageviews, HOME,
                                  "most_recent_gsearch_nonbrand_home_pageview")


def last_control_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest gsearch nonbrand session id before 2012-11-27 that viewed '/home'.

    The output name says pageview, but the value is a session id.
    """
    return _control_marker(spark, data_dir)


LAST_CONTROL_SESSION_SQL = """
SELECT MAX(s.website_session_id) AS most_recent_gsearch_nonbrand_home_pageview
FROM website_sessions s JOIN website_pageviews p ON p.website_session_id = s.website_session_id
WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  AND s.created_at < TIMESTAMP '2012-11-27 00:00:00' AND p.pageview_url = '/home'
"""


def sessions_since_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """gsearch nonbrand sessions after the last '/home' control session, before 2012-11-17."""
    marker = _control_marker(spark, data_dir).scalar()
    s = tables(spark, data_dir).sessions.where(_gsearch_nonbrand()
                                               & window_filter(lt="2012-11-17"))
    return lp.sessions_after(s, marker, "sessions_since_test")


SESSIONS_SINCE_TEST_SQL = """
WITH marker AS (
  SELECT MAX(s.website_session_id) AS id
  FROM website_sessions s JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND s.created_at < TIMESTAMP '2012-11-27 00:00:00' AND p.pageview_url = '/home')
SELECT COUNT(DISTINCT s.website_session_id) AS sessions_since_test
FROM website_sessions s CROSS JOIN marker
WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  AND s.created_at < TIMESTAMP '2012-11-17 00:00:00' AND s.website_session_id > marker.id
"""


def landing_test_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion lift of '/lander-1' over '/home' and the orders it implies since the test."""
    arms = landing_test_conversion(spark, data_dir)
    since = sessions_since_test(spark, data_dir).scalar()
    return lp.experiment_lift(arms, "landing_page", "conv_rate", HOME, LANDER,
                              since, "sessions_since_test")


LANDING_TEST_LIFT_SQL = _TEST_CTES.format(op=">=").rstrip() + """,
conv AS (
  SELECT l.landing_page,
         COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT l.website_session_id), 0) AS r
  FROM landings l LEFT JOIN shop_orders o ON o.website_session_id = l.website_session_id
  GROUP BY 1),
rates AS (
  SELECT (SELECT r FROM conv WHERE landing_page = '/home') AS control_rate,
         (SELECT r FROM conv WHERE landing_page = '/lander-1') AS treatment_rate),
marker AS (
  SELECT MAX(s.website_session_id) AS id
  FROM website_sessions s JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND s.created_at < TIMESTAMP '2012-11-27 00:00:00' AND p.pageview_url = '/home'),
since AS (
  SELECT COUNT(DISTINCT s.website_session_id) AS sessions_since_test
  FROM website_sessions s CROSS JOIN marker
  WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND s.created_at < TIMESTAMP '2012-11-17 00:00:00' AND s.website_session_id > marker.id)
SELECT control_rate, treatment_rate, treatment_rate - control_rate AS lift,
       sessions_since_test,
       (treatment_rate - control_rate) * sessions_since_test::DOUBLE AS incremental_orders
FROM rates CROSS JOIN since
"""


BILLING_PAGES = ["/billing", "/billing-2"]


def billing_test_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue per session for '/billing' versus '/billing-2' viewers, pageviews in
    (2012-09-10, 2012-11-10). A page viewed twice counts its session's revenue twice."""
    t = tables(spark, data_dir)
    views = (t.pageviews
             .where(window_filter(gt="2012-09-10", lt="2012-11-10")
                    & F.col("pageview_url").isin(*BILLING_PAGES))
             .select("pageview_url", SESSION_ID, "website_pageview_id").distinct()
             .groupBy(F.col("pageview_url").alias("billing_version_seen"), SESSION_ID)
             .agg(F.count(F.lit(1)).alias("views")))
    revenue = order_rollup(t.orders).select(SESSION_ID, "revenue")
    return (views.join(revenue, SESSION_ID, "left")
            .groupBy("billing_version_seen")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.col("views") * F.coalesce(F.col("revenue"), F.lit(0))).alias("_rev"))
            .select("billing_version_seen", "sessions",
                    ratio("_rev", "sessions").alias("revenue_per_billing_page_seen")))


BILLING_TEST_REVENUE_SQL = """
WITH v AS (
  SELECT pageview_url, website_session_id, COUNT(DISTINCT website_pageview_id) AS v
  FROM website_pageviews
  WHERE created_at > TIMESTAMP '2012-09-10 00:00:00' AND created_at < TIMESTAMP '2012-11-10 00:00:00'
    AND pageview_url IN ('/billing', '/billing-2')
  GROUP BY 1, 2),
r AS (SELECT website_session_id, SUM(price_usd) AS r FROM shop_orders GROUP BY 1)
SELECT v.pageview_url AS billing_version_seen, COUNT(*) AS sessions,
       SUM(v.v * COALESCE(r.r, 0))::DOUBLE / NULLIF(COUNT(*), 0) AS revenue_per_billing_page_seen
FROM v LEFT JOIN r ON r.website_session_id = v.website_session_id
GROUP BY 1
"""


def billing_page_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews (not sessions, despite the name) of either billing page in
    [2012-10-27, 2012-11-27]."""
    pv = tables(spark, data_dir).pageviews
    return (pv.where(F.col("pageview_url").isin(*BILLING_PAGES)
                     & window_filter(ge="2012-10-27", le="2012-11-27"))
            .agg(F.count_distinct("website_pageview_id").alias("billing_sessions_past_month")))


BILLING_PAGE_VOLUME_SQL = """
SELECT COUNT(DISTINCT website_pageview_id) AS billing_sessions_past_month
FROM website_pageviews
WHERE pageview_url IN ('/billing', '/billing-2')
  AND created_at >= TIMESTAMP '2012-10-27 00:00:00' AND created_at <= TIMESTAMP '2012-11-27 00:00:00'
"""

HOME_CUTOFF = "2012-06-14"


def home_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions landing on '/home' among pageviews before 2012-06-14, with bounce flags.

    Only sessions with a pageview before that date are aggregated, over all of
    their pageviews, as a later second page still cancels a bounce.
    """
    pv = tables(spark, data_dir).pageviews
    early = pv.where(window_filter(lt=HOME_CUTOFF)).select(SESSION_ID).distinct()
    return lp.landing_pages(spread_join(pv, early, SESSION_ID, PAGEVIEW_ID, "left_semi"),
                            window_filter(lt=HOME_CUTOFF), keep=[HOME])


def home_session_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session whose first pageview before 2012-06-14 is '/home', with that landing page."""
    return home_landings(spark, data_dir).select(SESSION_ID, "landing_page")


_HOME_LANDINGS_CTE = """
WITH firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_id
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-14 00:00:00' GROUP BY 1),
landings AS (
  SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
  FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.first_id
  WHERE p.pageview_url = '/home'),
page_counts AS (
  SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n
  FROM website_pageviews GROUP BY 1)
"""

HOME_SESSION_LANDING_PAGES_SQL = _HOME_LANDINGS_CTE + "SELECT * FROM landings"


def home_bounced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '/home' landing sessions of the bounce-rate report that viewed exactly one page."""
    return lp.bounced_sessions(home_landings(spark, data_dir))


HOME_BOUNCED_SESSIONS_SQL = _HOME_LANDINGS_CTE + """
SELECT l.website_session_id, l.landing_page, c.n AS count_of_pages_viewed
FROM landings l JOIN page_counts c ON c.website_session_id = l.website_session_id
WHERE c.n = 1
"""


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate of sessions landing on '/home' among pageviews before 2012-06-14;
    a later second pageview means the session did not bounce."""
    return (lp.bounce_rate(home_landings(spark, data_dir), sessions_name="total_sessions")
            .select("total_sessions", "bounced_sessions", "bounce_rate"))


BOUNCE_RATE_SQL = """
WITH firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_id
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-14 00:00:00' GROUP BY 1),
landings AS (
  SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
  FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.first_id
  WHERE p.pageview_url = '/home'),
page_counts AS (
  SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n
  FROM website_pageviews GROUP BY 1)
SELECT COUNT(*) AS total_sessions, COUNT(*) FILTER (WHERE c.n = 1) AS bounced_sessions,
       (COUNT(*) FILTER (WHERE c.n = 1))::DOUBLE / NULLIF(COUNT(*), 0) AS bounce_rate
FROM landings l JOIN page_counts c ON c.website_session_id = l.website_session_id
"""


def monthly_landing_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounced sessions and bounce rate per month of session start and
    landing page, over the whole history.

    The trend behind the one-off landing test: every session's landing page is
    its lowest pageview id's URL, and it bounced when it has exactly one
    distinct pageview. Sessions without pageviews, and pageviews of unknown
    sessions, drop out.
    """
    t = tables(spark, data_dir)
    months = t.sessions.select(SESSION_ID, *month_grain())
    landed = lp.landing_pages(t.pageviews).join(months, SESSION_ID, "inner")
    return (lp.bounce_rate(landed, by=["yr", "mo", "landing_page"])
            .select("yr", "mo", "landing_page", "sessions", "bounced_sessions", "bounce_rate"))


MONTHLY_LANDING_BOUNCE_SQL = """
WITH pv AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_id,
         COUNT(DISTINCT website_pageview_id) AS n
  FROM website_pageviews GROUP BY 1),
l AS (
  SELECT DISTINCT pv.website_session_id, p.pageview_url AS landing_page, pv.n
  FROM pv JOIN website_pageviews p
    ON p.website_pageview_id = pv.first_id AND p.website_session_id = pv.website_session_id)
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
       l.landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE l.n = 1) AS bounced_sessions,
       (COUNT(*) FILTER (WHERE l.n = 1))::DOUBLE / COUNT(*) AS bounce_rate
FROM l JOIN website_sessions s ON s.website_session_id = l.website_session_id
GROUP BY 1, 2, 3
"""
