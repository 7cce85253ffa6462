"""How visitors and customers behave: pages, tests, cohorts and rental rhythm.

These reports order the rows of a session, a customer or a cohort with window
functions. A session's pageviews are ordered in blocks of ids, so that one that
never ends is no single task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.functions import channels as ch
from clickcart.functions.columns import ratio, window_filter
from clickcart.operators.sessions import order_rollup
from clickcart.plans.common import SESSION_ID, quarter_grain, tables
from clickcart.plans.landing import ARMS, BILLING_PAGES, test_landings

PAGEVIEW_ID = "website_pageview_id"
URL = "pageview_url"

# Pageview or session ids that one block spans.
BLOCK_IDS = 100_000


def smallest_covering(share: float, value: str) -> Column:
    """The smallest value that at least ``share`` of the non-null values don't exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {value})")


def seconds_to_next(views: DataFrame) -> DataFrame:
    """Views of one row per pageview id, with ``seconds`` until the session's next view.

    The next view is the next one in the block of ids or, for a block's last view,
    the first of the session's next block. It is null at the end of a session.
    """
    blocked = views.withColumn("block", F.floor(F.col(PAGEVIEW_ID) / BLOCK_IDS))
    firsts = blocked.groupBy(SESSION_ID, "block").agg(F.min_by("created_at", PAGEVIEW_ID).alias("first_at"))
    following = firsts.select(SESSION_ID, "block", F.lead("first_at").over(
        Window.partitionBy(SESSION_ID).orderBy("block")).alias("next_block_at"))
    next_at = F.lead("created_at").over(Window.partitionBy(SESSION_ID, "block").orderBy(PAGEVIEW_ID))
    until = F.coalesce("next_at", "next_block_at")
    return (blocked.withColumn("next_at", next_at).join(following, [SESSION_ID, "block"])
            .select(*views.columns, F.timestamp_diff("SECOND", F.col("created_at"), until).alias("seconds")))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, sessions, entries, exits and median seconds before moving on, per page."""
    views = tables(spark, data_dir).pageviews.select(SESSION_ID, PAGEVIEW_ID, URL, "created_at").distinct()
    ends = views.groupBy(SESSION_ID).agg(F.min_by(URL, PAGEVIEW_ID).alias("entry"),
                                         F.max_by(URL, PAGEVIEW_ID).alias("exit"))
    none = F.lit(None).cast("bigint")
    counted = [(seconds_to_next(views), URL, "views", F.when(F.col("seconds") >= 0, F.col("seconds"))),
               (views.select(URL, SESSION_ID).distinct(), URL, "sessions", none),
               (ends, "entry", "entries", none), (ends, "exit", "exits", none)]
    parts = [rows.select(F.col(page).alias(URL), F.lit(what).alias("what"), seconds.alias("seconds"))
             for rows, page, what, seconds in counted]
    every = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return (every.groupBy(URL)
            .agg(*(F.count_if(F.col("what") == what).alias(what) for _, _, what, _ in counted),
                 smallest_covering(0.5, "seconds").cast("bigint").alias("median_seconds"))
            .select(URL, "views", "sessions", "entries", "exits", ratio("exits", "views").alias("exit_rate"),
                    "median_seconds"))


PAGE_ENGAGEMENT_SQL = """
WITH v AS (SELECT DISTINCT website_session_id AS s, website_pageview_id AS id, pageview_url, created_at
           FROM website_pageviews),
o AS (SELECT *, lag(id) OVER w IS NULL AS entry, lead(id) OVER w IS NULL AS is_exit,
             date_diff('second', created_at, lead(created_at) OVER w) AS secs
      FROM v WINDOW w AS (PARTITION BY s ORDER BY id)),
t AS (SELECT pageview_url, list_sort(list(secs) FILTER (secs >= 0)) AS l FROM o GROUP BY 1)
SELECT o.pageview_url, COUNT(*) AS views, COUNT(DISTINCT s) AS sessions, COUNT(*) FILTER (entry) AS entries,
       COUNT(*) FILTER (is_exit) AS exits, COUNT(*) FILTER (is_exit) / COUNT(*)::DOUBLE AS exit_rate,
       any_value(l[CAST(ceil(len(l) / 2.0) AS INT)]) AS median_seconds
FROM o JOIN t ON t.pageview_url IS NOT DISTINCT FROM o.pageview_url GROUP BY o.pageview_url
"""


def page_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion, revenue per session, lift and significance of the landing and billing tests.

    A session counts once per arm, however often it saw the page.
    """
    t = tables(spark, data_dir)
    landing = test_landings(spark, data_dir, inclusive=True).select(SESSION_ID, F.col("landing_page").alias("arm"))
    billing = (t.pageviews.where(window_filter(gt="2012-09-10", lt="2012-11-10") & F.col(URL).isin(*BILLING_PAGES))
               .select(SESSION_ID, F.col(URL).alias("arm")).distinct())
    orders = order_rollup(t.orders)
    return (_readout("landing", landing.join(orders, SESSION_ID, "left"), *ARMS)
            .union(_readout("billing", billing.join(orders, SESSION_ID, "left"), *BILLING_PAGES)))


def _readout(test: str, facts: DataFrame, control: str, treatment: str) -> DataFrame:
    def of(arm: str, name: str) -> list[Column]:
        own = F.col("arm") == arm
        return [F.count_if(own).alias(f"{name}_sessions"),
                F.count_if(own & (F.col("orders") > 0)).alias(f"{name}_buyers"),
                F.coalesce(F.sum(F.when(own, F.col("revenue"))), F.lit(0)).alias(f"{name}_revenue")]

    n_c, n_t = F.col("control_sessions"), F.col("treatment_sessions")
    pooled = ratio(F.col("control_buyers") + F.col("treatment_buyers"), n_c + n_t)
    spread = F.sqrt(pooled * (1 - pooled) * (ratio(F.lit(1), n_c) + ratio(F.lit(1), n_t)))
    rates = {f"{arm}_{rate}": ratio(f"{arm}_{of_what}", f"{arm}_sessions")
             for rate, of_what in (("conversion_rate", "buyers"), ("revenue_per_session", "revenue"))
             for arm in ("control", "treatment")}
    z = F.try_divide(rates["treatment_conversion_rate"] - rates["control_conversion_rate"], spread)
    return (facts.agg(*of(control, "control"), *of(treatment, "treatment"))
            .select(F.lit(test).alias("test"), n_c, n_t, *(v.alias(k) for k, v in rates.items()),
                    (rates["treatment_revenue_per_session"] - rates["control_revenue_per_session"])
                    .alias("revenue_lift"), z.alias("z_score"), (F.abs(z) > 1.96).alias("is_significant")))


PAGE_TEST_READOUT_SQL = """
WITH launch AS (SELECT MIN(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/lander-1'),
seen AS (
  SELECT 'landing' AS test, website_session_id AS s, arg_min(coalesce(pageview_url, ''), website_pageview_id) AS arm
  FROM website_pageviews SEMI JOIN (
    SELECT website_session_id FROM website_sessions WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
      AND created_at < TIMESTAMP '2012-07-28 00:00:00') USING (website_session_id)
  WHERE website_pageview_id >= (SELECT id FROM launch) GROUP BY 2
  UNION
  SELECT 'billing', website_session_id, pageview_url FROM website_pageviews
  WHERE created_at > TIMESTAMP '2012-09-10 00:00:00' AND created_at < TIMESTAMP '2012-11-10 00:00:00'
    AND pageview_url IN ('/billing', '/billing-2')),
spent AS (SELECT website_session_id AS s, SUM(price_usd) AS usd FROM shop_orders GROUP BY 1),
arms(test, c, t) AS (VALUES ('landing', '/home', '/lander-1'), ('billing', '/billing', '/billing-2')),
n AS (
  SELECT arms.test, COUNT(*) FILTER (arm = c) AS nc, COUNT(*) FILTER (arm = t) AS nt,
         (COUNT(usd) FILTER (arm = c))::DOUBLE AS bc, (COUNT(usd) FILTER (arm = t))::DOUBLE AS bt,
         coalesce(SUM(usd) FILTER (arm = c), 0)::DOUBLE AS rc, coalesce(SUM(usd) FILTER (arm = t), 0)::DOUBLE AS rt
  FROM arms LEFT JOIN (seen LEFT JOIN spent USING (s)) x ON x.test = arms.test GROUP BY 1),
z AS (SELECT *, (bc + bt) / nullif(nc + nt, 0) AS q,
             (bt / nullif(nt, 0) - bc / nullif(nc, 0))
             / nullif(sqrt(q * (1 - q) * (1.0::DOUBLE / nullif(nc, 0) + 1.0::DOUBLE / nullif(nt, 0))), 0) AS z FROM n)
SELECT test, nc AS control_sessions, nt AS treatment_sessions, bc / nullif(nc, 0) AS control_conversion_rate,
       bt / nullif(nt, 0) AS treatment_conversion_rate, rc / nullif(nc, 0) AS control_revenue_per_session,
       rt / nullif(nt, 0) AS treatment_revenue_per_session,
       rt / nullif(nt, 0) - rc / nullif(nc, 0) AS revenue_lift, z AS z_score, abs(z) > 1.96 AS is_significant
FROM z
"""


def visitor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by month of first visit: how many come back each later month, and what they spend.

    Months in which nobody of a cohort returned have a row as well.
    """
    t = tables(spark, data_dir)
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    last = t.sessions.agg(F.max(month)).scalar()
    monthly = (t.sessions.where("user_id is not null").join(order_rollup(t.orders), SESSION_ID, "left")
               .groupBy("user_id", month.alias("month"))
               .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    users = monthly.groupBy("user_id").agg(  # a row per month a visitor came
        F.min("month").alias("cohort"), F.collect_list(F.struct("month", "orders", "revenue")).alias("months"))
    active = (users.select("cohort", F.inline("months")).groupBy("cohort", "month")
              .agg(F.count("*").alias("active_users"), F.sum("orders").alias("orders"),
                   F.sum("revenue").alias("revenue")))
    grid = (users.groupBy("cohort").agg(F.count("*").alias("cohort_users"))
            .select("cohort", "cohort_users", F.explode(F.sequence("cohort", last)).alias("month")))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    return (grid.join(active, ["cohort", "month"], "left").fillna(0, ["active_users", "orders", "revenue"])
            .select(F.floor(F.col("cohort") / 12).cast("int").alias("cohort_yr"),
                    (F.col("cohort") % 12 + 1).cast("int").alias("cohort_mo"),
                    (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
                    "cohort_users", "active_users", ratio("active_users", "cohort_users").alias("retention_rate"),
                    "orders", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                    ratio(so_far, "cohort_users").alias("revenue_per_user_to_date")))


VISITOR_COHORT_RETENTION_SQL = """
WITH s AS (SELECT *, date_trunc('month', created_at) AS m FROM website_sessions WHERE user_id IS NOT NULL),
u AS (SELECT user_id, MIN(m) AS c FROM s GROUP BY 1),
k AS (SELECT c, COUNT(*) AS n FROM u GROUP BY 1),
a AS (SELECT c, m, COUNT(DISTINCT s.user_id) AS n, COUNT(DISTINCT order_id) AS o, SUM(price_usd) AS r
      FROM s JOIN u USING (user_id) LEFT JOIN shop_orders USING (website_session_id) GROUP BY 1, 2),
g AS (SELECT c, n, unnest(generate_series(c, (SELECT date_trunc('month', MAX(created_at)) FROM website_sessions),
                                          INTERVAL 1 MONTH)) AS m FROM k)
SELECT year(g.c)::INT AS cohort_yr, month(g.c)::INT AS cohort_mo, date_diff('month', g.c, g.m)::INT AS months_since,
       g.n AS cohort_users, coalesce(a.n, 0) AS active_users, coalesce(a.n, 0) / g.n::DOUBLE AS retention_rate,
       coalesce(a.o, 0) AS orders, coalesce(a.r, 0) AS revenue,
       coalesce(SUM(a.r) OVER (PARTITION BY g.c ORDER BY g.m), 0)::DOUBLE / g.n AS revenue_per_user_to_date
FROM g LEFT JOIN a ON a.c = g.c AND a.m = g.m
"""


def customer_rental_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a customer's consecutive rentals, as quantiles per store of the customer."""
    t = tables(spark, data_dir)
    in_order = Window.partitionBy("customer_id").orderBy("rental_date")
    gaps = (t.rental.join(t.rental_customer.select("customer_id", "store_id"), "customer_id")
            .select("store_id", F.row_number().over(in_order).alias("place"),
                    F.datediff("rental_date", F.lag("rental_date").over(in_order)).alias("gap"))
            .where("place > 1"))
    shares = {"p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75, "p90_days": 0.9}
    return gaps.groupBy("store_id").agg(
        F.count_if(F.col("place") == 2).alias("customers"), F.count("*").alias("gaps"),
        *(smallest_covering(share, "gap").cast("int").alias(name) for name, share in shares.items()))


CUSTOMER_RENTAL_GAPS_SQL = """
WITH g AS (
  SELECT store_id, customer_id, date_diff('day', lag(rental_date::DATE) OVER w, rental_date::DATE)::INT AS gap
  FROM rental JOIN rental_customer USING (customer_id)
  WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date)),
l AS (SELECT store_id, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS gaps, list_sort(list(gap)) AS v
      FROM g WHERE gap IS NOT NULL GROUP BY 1)
SELECT store_id, customers, gaps, v[ceil(0.25 * gaps)::INT] AS p25_days, v[ceil(0.5 * gaps)::INT] AS median_days,
       v[ceil(0.75 * gaps)::INT] AS p75_days, v[ceil(0.9 * gaps)::INT] AS p90_days
FROM l
"""


CHANNELS = ("organic search", "paid_nonbrand", "paid_brand", "direct_type_in", "paid_social", None)


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session its channel, and over its path: the first channel and the visits of each channel.

    A path is the session with all earlier ones (lower ids) of its visitor, or the
    session alone if the visitor is unknown. Visits are added up within blocks of
    session ids, then over the blocks before, so that no visitor is one task's work.
    """
    by = F.coalesce("user_id", -F.col(SESSION_ID) - 1)  # an unknown visitor is one of their own
    channel = ch.first_match(ch.ORGANIC_FIRST_WITH_SOCIAL)
    rows = tables(spark, data_dir).sessions.select(
        SESSION_ID, by.alias("visitor"), F.col("user_id").isNull().alias("unknown"),
        F.floor(F.col(SESSION_ID) / BLOCK_IDS).alias("block"), channel.alias("channel"))
    visits = [F.count_if(F.col("channel").eqNullSafe(F.lit(c))) for c in CHANNELS]
    first = F.first(F.struct("channel"))
    within = Window.partitionBy("visitor", "unknown", "block").orderBy(SESSION_ID)
    blocks = rows.groupBy("visitor", "unknown", "block").agg(
        F.min_by(F.struct("channel"), SESSION_ID).alias("first"), *(v.alias(f"v{i}") for i, v in enumerate(visits)))
    before = Window.partitionBy("visitor", "unknown").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select("visitor", "unknown", "block", F.first("first").over(before).alias("earliest"),
                            F.array(*(F.coalesce(F.sum(f"v{i}").over(before), F.lit(0)) for i in range(len(CHANNELS))))
                            .alias("earlier"))
    return (rows.withColumn("own_first", first.over(within))
            .withColumn("own", F.array(*(v.over(within) for v in visits)))
            .join(earlier, ["visitor", "unknown", "block"])
            .select(SESSION_ID, "channel", F.coalesce("earliest", "own_first").channel.alias("first_channel"),
                    F.zip_with("own", "earlier", lambda a, b: a + b).alias("visits")))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credited to the channels on each order's path: first, last and shared equally, per quarter."""
    orders = tables(spark, data_dir).orders.select(SESSION_ID, *quarter_grain(), F.col("price_usd").alias("usd"))
    length = F.aggregate("visits", F.lit(0).cast("bigint"), lambda total, n: total + n)
    names = F.array(*(F.lit(c).cast("string") for c in CHANNELS))
    touched = (orders.join(session_paths(spark, data_dir), SESSION_ID)
               .select("*", length.alias("path"), F.inline(F.arrays_zip(names.alias("group"), F.col("visits").alias("n"))))
               .where("n > 0"))
    is_last = F.col("channel").eqNullSafe(F.col("group"))

    def credited(own: Column) -> Column:
        return F.sum(F.when(own, F.col("usd")).otherwise(F.lit(0))).cast("decimal(22,2)")

    return (touched.groupBy("yr", "qtr", F.col("group").alias("channel_group"))
            .agg(credited(F.col("first_channel").eqNullSafe(F.col("group"))).alias("first_touch_revenue"),
                 credited(is_last).alias("last_touch_revenue"),
                 F.sum(F.col("usd").cast("double") * F.col("n") / F.col("path")).alias("linear_revenue"),
                 F.count_if(F.col("n") > is_last.cast("int")).alias("assisted_orders")))


REVENUE_ATTRIBUTION_SQL = """
WITH s AS (SELECT *, CASE
    WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example') THEN 'organic search'
    WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand' WHEN utm_campaign = 'brand' THEN 'paid_brand'
    WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
    WHEN utm_source = 'socialbook' THEN 'paid_social' END AS c FROM website_sessions),
t AS (
  SELECT o.order_id, year(o.created_at)::INT AS yr, quarter(o.created_at)::INT AS qtr, price_usd AS usd, p.c,
         p.website_session_id = o.website_session_id AS is_last,
         row_number() OVER (PARTITION BY order_id ORDER BY p.website_session_id) = 1 AS is_first,
         COUNT(*) OVER (PARTITION BY order_id) AS n
  FROM shop_orders o JOIN s l ON l.website_session_id = o.website_session_id
  JOIN s p ON p.website_session_id = l.website_session_id
    OR (p.user_id = l.user_id AND p.website_session_id < l.website_session_id))
SELECT yr, qtr, c AS channel_group, coalesce(SUM(usd) FILTER (is_first), 0) AS first_touch_revenue,
       coalesce(SUM(usd) FILTER (is_last), 0) AS last_touch_revenue, SUM(usd::DOUBLE / n) AS linear_revenue,
       COUNT(DISTINCT order_id) FILTER (NOT is_last) AS assisted_orders
FROM t GROUP BY 1, 2, 3
"""


# Films recommended to each customer, and the decimals of their scores.
RECOMMENDED = 10
SCORE_DECIMALS = 6
# Scores that a task holds at once.
SCORES_AT_ONCE = 1_000_000


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for each rental customer, judged by what customers of the same films took.

    The similarity of two films is the number of customers who have seen both,
    over the geometric mean of those who have seen either. A film's score is its
    similarity to all films that the customer has seen. The similarities, one
    number per pair of films in the catalogue, are sent to all tasks, which score
    as many customers at a time as SCORES_AT_ONCE allows.
    """
    t = tables(spark, data_dir)
    seen = (t.rental.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(t.film.select("film_id"), "film_id", "left_semi").select("customer_id", "film_id").distinct())
    both = (seen.join(seen.select("customer_id", F.col("film_id").alias("other")), "customer_id")
            .groupBy("film_id", "other").count().toArrow())  # bounded by the catalogue, not by customers
    films, at = np.unique(both.column("film_id").to_numpy(), return_inverse=True)
    similar = np.zeros((len(films), len(films)))
    similar[at, np.searchsorted(films, both.column("other").to_numpy())] = both.column("count").to_numpy()
    viewers = np.diag(similar).copy()
    similar /= np.sqrt(np.outer(viewers, viewers))

    at_once = max(SCORES_AT_ONCE // max(len(films), 1), 1)

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, at_once) for b in batches for start in range(0, b.num_rows, at_once)):
            lists = batch.column("films")
            who = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            own = np.searchsorted(films, lists.flatten().to_numpy())
            taken = np.zeros((len(lists), len(films)))
            taken[who, own] = 1
            scores = np.floor(taken @ similar * 10**SCORE_DECIMALS + 0.5) / 10**SCORE_DECIMALS
            scores[who, own] = 0
            best = np.argsort(-scores, axis=1, kind="stable")[:, :RECOMMENDED]  # ties go to the lower film id
            row, place = np.nonzero(np.take_along_axis(scores, best, axis=1) > 0)
            yield pa.RecordBatch.from_pydict({
                "customer_id": batch.column("customer_id").take(pa.array(row)),
                "position": pa.array(place + 1, pa.int32()), "film_id": films[best[row, place]],
                "score": scores[row, best[row, place]]})

    per_customer = seen.groupBy("customer_id").agg(F.collect_list("film_id").alias("films"))
    return (per_customer.mapInArrow(recommend, "customer_id bigint, position int, film_id bigint, score double")
            .join(t.film.select("film_id", "title"), "film_id")
            .select("customer_id", "position", "film_id", "title", "score"))


FILM_RECOMMENDATIONS_SQL = """
WITH s AS (SELECT DISTINCT customer_id AS c, film_id AS f FROM rental JOIN inventory USING (inventory_id) SEMI JOIN film USING (film_id)),
n AS (SELECT f, COUNT(*) AS n FROM s GROUP BY 1),
b AS (SELECT a.f AS f, b.f AS g, COUNT(*) AS n FROM s a JOIN s b ON a.c = b.c GROUP BY 1, 2),
m AS (SELECT b.f, b.g, b.n / sqrt(x.n * y.n) AS v FROM b JOIN n x ON x.f = b.f JOIN n y ON y.f = b.g),
p AS (SELECT s.c, m.g AS f, floor(SUM(v) * 1000000 + 0.5) / 1000000 AS score
      FROM s JOIN m ON m.f = s.f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY score DESC, f) AS i FROM p ANTI JOIN s USING (c, f) WHERE score > 0)
SELECT c AS customer_id, i::INT AS position, f AS film_id, title, score FROM r JOIN film ON film_id = f WHERE i <= 10
"""


FORECAST_DAYS = 28
# Days that the shape of a week and the current level are worked out from.
SHAPE_DAYS, LEVEL_DAYS = 56, 14


def daily_session_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sessions of the next four weeks, and of the last four as a test.

    A date is expected to have the mean of the last two weeks, times its weekday's
    share of the last eight. The last four weeks are forecast from earlier dates
    alone. ``sessions`` is null for dates to come.
    """
    daily = (tables(spark, data_dir).sessions.groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count("*").alias("sessions")))
    last = daily.agg(F.max("day").alias("last"))
    dates = last.select("last", F.explode(F.sequence(F.date_sub("last", FORECAST_DAYS - 1),
                                                     F.date_add("last", FORECAST_DAYS))).alias("session_date"))
    dates = dates.withColumn("is_future", F.col("session_date") > F.col("last"))

    ends = last.select(F.inline(F.array(
        F.struct(F.lit(True).alias("is_future"), F.col("last").alias("known")),
        F.struct(F.lit(False).alias("is_future"), F.date_sub("last", FORECAST_DAYS).alias("known")))))
    age = F.datediff("known", "day")
    history = ends.join(daily, F.col("day").between(F.date_sub("known", SHAPE_DAYS - 1), F.col("known")))
    recent = F.sum(F.when(age < LEVEL_DAYS, F.col("sessions"))) / LEVEL_DAYS
    level = history.groupBy("is_future").agg(recent.alias("level"), (F.sum("sessions") / 7).alias("even_share"))
    shape = history.groupBy("is_future", F.weekday("day").alias("weekday")).agg(F.sum("sessions").alias("share"))
    expected = F.coalesce(F.try_divide(F.col("level") * F.col("share"), "even_share"), F.lit(0.0))
    return (dates.withColumn("weekday", F.weekday("session_date"))
            .join(level, "is_future", "left").join(shape, ["is_future", "weekday"], "left")
            .join(daily.withColumnRenamed("day", "session_date"), "session_date", "left")
            .select("session_date", "is_future",
                    F.when(~F.col("is_future"), F.coalesce("sessions", F.lit(0))).alias("sessions"),
                    expected.alias("forecast")))
