"""Paths through the site after an anchor pageview.

An anchor is the pageview a path starts from; "later" and "next" are decided by
pageview id within the session. The plans avoid both per-session windows and
quadratic self-joins:

* "anything later" compares the anchor id with the session's highest id or
  with the highest id of each step URL, both plain map-side aggregates;
* "the next page" joins anchors to the session's pageviews with a higher id,
  with a session's pageviews dealt to several tasks so that one that holds a
  large share of them does not wait for one task, keeps the lowest id per
  anchor with a partial aggregate, and left-joins the result back to the
  anchors for those that end their session;
* only reports whose output *is* the (anchor, later pageview) pairs build them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions.columns import col, flag
from clickcart.operators.spread import spread_join

SESSION_ID = "website_session_id"
PAGEVIEW_ID = "website_pageview_id"
URL = "pageview_url"


def anchors(pageviews: DataFrame, condition: Column,
            by: Mapping[str, Column] | None = None) -> DataFrame:
    """The lowest qualifying pageview id (``anchor_id``) per session and group."""
    groups = [expr.alias(name) for name, expr in (by or {}).items()]
    return (pageviews.where(condition)
            .groupBy(*groups, F.col(SESSION_ID))
            .agg(F.min(PAGEVIEW_ID).alias("anchor_id")))


def session_last_pageview(pageviews: DataFrame) -> DataFrame:
    """Highest pageview id per session (``last_pageview_id``)."""
    return pageviews.groupBy(SESSION_ID).agg(F.max(PAGEVIEW_ID).alias("last_pageview_id"))


def next_page(pageviews: DataFrame, anchor_rows: DataFrame,
              keys: Sequence[str]) -> DataFrame:
    """The URL of the pageview right after each anchor (NULL when none follows).

    ``anchor_rows`` has ``anchor_id`` and ``keys`` (which include the session id).
    """
    later = (spread_join(pageviews.select(SESSION_ID, PAGEVIEW_ID, URL),
                         anchor_rows.select(*keys, "anchor_id"), SESSION_ID, by=PAGEVIEW_ID)
             .where(F.col(PAGEVIEW_ID) > F.col("anchor_id"))
             .groupBy(*keys)
             .agg(F.min_by(URL, PAGEVIEW_ID).alias("next_pageview_url"),
                  F.min(PAGEVIEW_ID).alias("next_pageview_id")))
    return anchor_rows.join(later, list(keys), "left")


def later_pageviews(pageviews: DataFrame, anchor_views: DataFrame,
                    anchor_cols: Sequence[str] = ()) -> DataFrame:
    """(anchor, later pageview) pairs, one per distinct pair of ids.

    ``anchor_views`` has ``website_session_id``, ``anchor_id`` and ``anchor_cols``.
    Output: the anchor columns plus ``later_id``, ``later_url``, ``later_created_at``.
    Repeated copies of a pageview row collapse to one pair.
    """
    pairs = (anchor_views.alias("a")
             .join(pageviews.select(SESSION_ID, PAGEVIEW_ID, URL, "created_at").alias("p"),
                   (F.col(f"a.{SESSION_ID}") == F.col(f"p.{SESSION_ID}"))
                   & (F.col(f"p.{PAGEVIEW_ID}") > F.col("a.anchor_id")),
                   "inner")
             .select(F.col(f"a.{SESSION_ID}").alias(SESSION_ID), F.col("a.anchor_id"),
                     *[F.col(f"a.{c}").alias(c) for c in anchor_cols],
                     F.col(f"p.{PAGEVIEW_ID}").alias("later_id"),
                     F.col(f"p.{URL}").alias("later_url"),
                     F.col("p.created_at").alias("later_created_at")))
    return pairs.dropDuplicates(["anchor_id", "later_id"])


def anchors_without_later(pageviews: DataFrame, anchor_views: DataFrame) -> DataFrame:
    """Anchors that end their session: no pageview of the session has a higher id."""
    return (anchor_views.join(session_last_pageview(pageviews), SESSION_ID, "left")
            .where(F.col("last_pageview_id").isNull()
                   | (F.col("last_pageview_id") <= F.col("anchor_id"))))


def steps_after_anchor(pageviews: DataFrame, anchor_rows: DataFrame,
                       steps: Mapping[str, str]) -> DataFrame:
    """For each anchor row, 1 if the session viewed each step URL after the anchor id.

    Uses the highest id of every step URL per session, so no pairs are built.
    """
    step_urls = list(steps.values())
    last_step = (pageviews.where(F.col(URL).isin(*step_urls))
                 .groupBy(SESSION_ID)
                 .agg(*[F.max(F.when(F.col(URL) == url, F.col(PAGEVIEW_ID))).alias(f"_last_{name}")
                        for name, url in steps.items()]))
    joined = anchor_rows.join(last_step, SESSION_ID, "left")
    return joined.select(
        *[c for c in anchor_rows.columns],
        *[flag(F.col(f"_last_{name}") > F.col("anchor_id")).alias(name)
          for name in steps])


def page_clickthrough(pageviews: DataFrame, anchor_condition: Column,
                      by: Mapping[str, Column]) -> DataFrame:
    """Per group and session: the lowest anchor id and whether any later pageview exists."""
    anchor_rows = anchors(pageviews, anchor_condition, by)
    return (anchor_rows.join(session_last_pageview(pageviews), SESSION_ID, "left")
            .withColumn("clicked", flag(F.col("last_pageview_id") > F.col("anchor_id"))))


def group_cols(by: Sequence[str | Column]) -> list[Column]:
    return [col(c) for c in by]
