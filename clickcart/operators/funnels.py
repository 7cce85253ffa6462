"""Checkout funnels: per-pageview step flags, per-session "ever reached" flags,
step counts and step-to-step click rates.

Steps are independent "viewed at least once" flags. Step order is not
enforced, so counts need not fall along the funnel and a rate can exceed 1.
Every stage is an aggregate that combines map-side, so no stage materialises a
session's pageviews in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.functions.columns import col, flag, ratio

SESSION_ID = "website_session_id"
URL = "pageview_url"

Steps = Mapping[str, Sequence[str]]


def _step_condition(urls: Sequence[str] | str) -> Column:
    urls = [urls] if isinstance(urls, str) else list(urls)
    return F.col(URL).isin(*urls)


def pageview_step_flags(pageviews: DataFrame, steps: Steps) -> DataFrame:
    """Adds one int 0/1 column per step: 1 when the pageview's URL is that step's."""
    return pageviews.select("*", *[flag(_step_condition(urls)).alias(name)
                                   for name, urls in steps.items()])


def session_step_flags(pageviews: DataFrame, steps: Steps,
                       by: Sequence[str | Column] = (SESSION_ID,)) -> DataFrame:
    """One row per group (by default per session): 1 if any pageview hit each step."""
    return pageviews.groupBy(*[col(c) for c in by]).agg(
        *[F.max(flag(_step_condition(urls))).alias(name) for name, urls in steps.items()])


def step_counts(session_flags: DataFrame, names: Mapping[str, str],
                by: Sequence[str | Column] = (), sessions_name: str = "sessions") -> DataFrame:
    """Sessions per group and, for each ``output name -> flag column``, sessions with the flag."""
    aggs = [F.count(F.lit(1)).alias(sessions_name)]
    aggs += [F.count_if(F.col(flag_col) == 1).alias(out) for out, flag_col in names.items()]
    if by:
        return session_flags.groupBy(*[col(c) for c in by]).agg(*aggs)
    return session_flags.agg(*aggs)


def step_rates(counts: DataFrame, rates: Mapping[str, tuple[str, str]],
               keep: Sequence[str] = ()) -> DataFrame:
    """``rate name -> (numerator, denominator)`` ratios over a counts frame."""
    return counts.select(*keep, *[ratio(n, d).alias(name) for name, (n, d) in rates.items()])
