"""Approximate reports against exact answers computed by DuckDB.

Counts must be exact. A distinct-visitor estimate must lie within 5% of the
true count (the sketch's relative standard deviation is 1%). A quantile must
be a value whose rank lies within the sketch's rank error of the asked rank.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

import oracle
from clickcart.plans import approx


def _rank_ok(values: list[float], v: float, p: float, accuracy: int = 10_000) -> bool:
    n = len(values)
    slack = n / accuracy + 1
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= p * n - slack and below <= p * n + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_unique_visitors(spark, scale):
    data = oracle.scale_dir(scale)
    exact = {(yr, mo): (sessions, users) for yr, mo, sessions, users in oracle.duck_rows(
        "SELECT year(created_at), month(created_at), COUNT(*), COUNT(DISTINCT user_id) "
        "FROM website_sessions GROUP BY 1, 2", data)}
    got = {(r.yr, r.mo): (r.sessions, r.approx_users)
           for r in approx.approx_monthly_unique_visitors(spark, data).collect()}
    assert got.keys() == exact.keys()
    for key, (sessions, users) in exact.items():
        assert got[key][0] == sessions
        assert abs(got[key][1] - users) <= max(0.05 * users, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_value_quantiles(spark, scale):
    data = oracle.scale_dir(scale)
    values = defaultdict(list)
    for yr, mo, price in oracle.duck_rows(
            "SELECT year(created_at), month(created_at), price_usd::DOUBLE FROM shop_orders", data):
        values[(yr, mo)].append(price)
    rows = approx.approx_order_value_quantiles(spark, data).collect()
    assert {(r.yr, r.mo) for r in rows} == set(values)
    for r in rows:
        group = values[(r.yr, r.mo)]
        assert r.orders == len(group)
        assert _rank_ok(group, r.median_order_value, 0.5)
        assert _rank_ok(group, r.p90_order_value, 0.9)


def test_repeat_gap_quantiles(spark):
    data = oracle.scale_dir("sf0.01")
    gaps = [g for (g,) in oracle.duck_rows("""
        WITH s AS (SELECT * FROM website_sessions
                   WHERE created_at >= TIMESTAMP '2014-01-01' AND created_at < TIMESTAMP '2014-11-01'
                     AND user_id IS NOT NULL),
        n AS (SELECT user_id, website_session_id AS nid, created_at AS nat FROM s
              WHERE is_repeat_session = 0),
        r AS (SELECT user_id, website_session_id AS rid, created_at AS rat FROM s
              WHERE is_repeat_session = 1)
        SELECT date_diff('day', CAST(nat AS DATE), CAST(MIN(rat) AS DATE))
        FROM n JOIN r ON r.user_id = n.user_id AND r.rid > n.nid
        GROUP BY n.user_id, n.nid, n.nat""", data)]
    row = approx.approx_repeat_gap_quantiles(spark, data).collect()[0]
    assert row.returners == len(gaps) > 0
    assert _rank_ok(gaps, row.median_days, 0.5)
    assert _rank_ok(gaps, row.p90_days, 0.9)
    assert not math.isnan(row.median_days)
