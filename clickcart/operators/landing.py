"""Landing pages, bounces and page experiments.

A session's landing page is the URL of its lowest qualifying pageview id, and
whether it bounced is decided over *all* of its pageviews: a session with a
second page after the cut-off is not a bounce. Both come from one aggregation
per session: ``min_by(url, qualifying id)`` for the landing page and
``min(id) == max(id)`` for "exactly one distinct pageview", which also makes
repeated copies of a pageview row harmless. The aggregation combines map-side,
so one session holding a large share of all pageviews costs no more than any
other partial aggregate.

Launch points and markers computed from the data itself (the first pageview of
a new lander, the last session of a test arm) enter later filters as scalar
subqueries, evaluated once and broadcast as a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio
from clickcart.operators.spread import spread_join

SESSION_ID = "website_session_id"
PAGEVIEW_ID = "website_pageview_id"
URL = "pageview_url"


def page_first_seen(pageviews: DataFrame, url: str) -> DataFrame:
    """One row: earliest time and lowest id of views of ``url``, taken independently."""
    return pageviews.where(F.col(URL) == url).agg(
        F.min("created_at").alias("first_created_at"),
        F.min(PAGEVIEW_ID).alias("first_pageview_id"),
    )


def first_pageview_id(pageviews: DataFrame, url: str) -> Column:
    """The lowest pageview id of ``url`` as a scalar subquery column."""
    return pageviews.where(F.col(URL) == url).agg(F.min(PAGEVIEW_ID)).scalar()


def landing_pages(pageviews: DataFrame, qualifies: Column | None = None,
                  sessions: DataFrame | None = None,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Landing page and bounce facts per session.

    ``qualifies`` picks the pageviews a landing page may come from; the bounce
    flag always looks at every pageview of the session. ``sessions`` (any frame
    with ``website_session_id``) limits the result to those sessions, and
    ``keep`` to the listed landing pages. Sessions without a qualifying
    pageview drop out. Only pageviews of ``sessions`` are aggregated, and those of
    a session with very many of them are dealt to several tasks.

    Columns: website_session_id, landing_page, pageviews_min_id,
    pageviews_max_id, bounced (bool).
    """
    if sessions is not None:
        pageviews = spread_join(pageviews, sessions.select(SESSION_ID), SESSION_ID, PAGEVIEW_ID, "left_semi")
    pv = pageviews.select(SESSION_ID, PAGEVIEW_ID, URL,
                          (qualifies if qualifies is not None else F.lit(True)).alias("_q"))
    per_session = pv.groupBy(SESSION_ID).agg(
        F.min_by(URL, F.when(F.col("_q"), F.col(PAGEVIEW_ID))).alias("landing_page"),
        F.max(F.col("_q").cast("int")).alias("_has_landing"),
        F.min(PAGEVIEW_ID).alias("pageviews_min_id"),
        F.max(PAGEVIEW_ID).alias("pageviews_max_id"),
    )
    out = per_session.where(F.col("_has_landing") == 1).drop("_has_landing")
    if keep is not None:
        out = out.where(F.col("landing_page").isin(*keep))
    return out.withColumn("bounced", F.col("pageviews_min_id") == F.col("pageviews_max_id"))


def bounced_sessions(landings: DataFrame) -> DataFrame:
    """Sessions that viewed exactly one distinct page, with that count."""
    return (landings.where("bounced")
            .select(SESSION_ID, "landing_page",
                    F.lit(1).cast("bigint").alias("count_of_pages_viewed")))


def bounce_detail(landings: DataFrame) -> DataFrame:
    """Every session, with its id repeated when it bounced and NULL otherwise."""
    return (landings.select(SESSION_ID, "landing_page",
                            F.when(F.col("bounced"), F.col(SESSION_ID))
                            .alias("bounced_website_session_id"))
            .orderBy(SESSION_ID))


def bounce_rate(landings: DataFrame, by: Sequence[str] = (),
                sessions_name: str = "sessions") -> DataFrame:
    """Sessions, bounced sessions and their ratio, overall or per group."""
    aggs = [F.count(F.lit(1)).alias(sessions_name),
            F.count_if("bounced").alias("bounced_sessions")]
    grouped = landings.groupBy(*by).agg(*aggs) if by else landings.agg(*aggs)
    return grouped.withColumn("bounce_rate", ratio("bounced_sessions", sessions_name))


def landing_conversion(landings: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion rate per landing page."""
    from clickcart.operators.sessions import order_rollup

    return (landings.select(SESSION_ID, "landing_page")
            .join(order_rollup(orders).select(SESSION_ID, "orders"), SESSION_ID, "left")
            .groupBy("landing_page")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("orders"))
            .withColumn("conv_rate", ratio("orders", "sessions")))


def last_session_seeing(sessions: DataFrame, pageviews: DataFrame, url: str,
                        name: str) -> DataFrame:
    """One row: the highest session id among ``sessions`` that viewed ``url`` at any time."""
    viewers = pageviews.where(F.col(URL) == url).select(SESSION_ID).distinct()
    return (sessions.select(SESSION_ID).join(viewers, SESSION_ID, "left_semi")
            .agg(F.max(SESSION_ID).alias(name)))


def sessions_after(sessions: DataFrame, marker: Column, name: str) -> DataFrame:
    """One row: the number of ``sessions`` whose id is above a scalar ``marker``."""
    return sessions.where(F.col(SESSION_ID) > marker).agg(F.count(F.lit(1)).alias(name))


def experiment_lift(arms: DataFrame, arm_col: str, rate_col: str, control: str,
                    treatment: str, exposure: Column, exposure_name: str) -> DataFrame:
    """Control and treatment rates, their difference, and the difference times an exposure."""
    rates = arms.agg(
        F.max(F.when(F.col(arm_col) == control, F.col(rate_col))).alias("control_rate"),
        F.max(F.when(F.col(arm_col) == treatment, F.col(rate_col))).alias("treatment_rate"),
    )
    return (rates
            .withColumn("lift", F.col("treatment_rate") - F.col("control_rate"))
            .withColumn(exposure_name, exposure)
            .withColumn("incremental_orders",
                        F.col("lift") * F.col(exposure_name).cast("double")))
