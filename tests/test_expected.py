"""Reports compared with values worked out in plain Python, row order included."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import oracle
from clickcart.plans import behaviour, landing, products, rental, reviews, trends
from clickcart.sources.tables import table_path

SEARCH_SITES = ("https://www.gsearch.example", "https://www.bsearch.example")


@pytest.fixture(params=["sf0.01", "odd", "made"])
def data_dir(request, made_dir):
    return made_dir if request.param == "made" else oracle.scale_dir(request.param)


def rows_of(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def share(part: int, whole: int) -> float | None:
    return part / whole if whole else None


def channel_of(session: dict) -> str | None:
    source, campaign, referer = (session[c] for c in ("utm_source", "utm_campaign", "http_referer"))
    if source is None and referer in SEARCH_SITES:
        return "organic"
    if campaign in ("nonbrand", "brand"):
        return campaign
    return "direct" if source is None and referer is None else None


def classified_channel_share(data_dir: str) -> set[tuple]:
    months: dict = defaultdict(Counter)
    for s in {s["website_session_id"]: s for s in rows_of(data_dir, "website_sessions")}.values():
        if s["created_at"] and s["created_at"] < dt.datetime(2012, 12, 23):
            months[s["created_at"].year, s["created_at"].month][channel_of(s)] += 1
    return {(*month, n["nonbrand"], *(v for c in ("brand", "direct", "organic")
                                      for v in (n[c], share(n[c], n["nonbrand"]))))
            for month, n in months.items()}


def test_monthly_refund_rates(spark, data_dir, scratch):
    refunded = {r["order_item_id"] for r in rows_of(data_dir, "order_item_refunds")}
    sold, returned = defaultdict(Counter), defaultdict(Counter)
    for item in rows_of(data_dir, "order_items"):
        if item["created_at"] and item["created_at"] < dt.datetime(2014, 10, 15):
            month = item["created_at"].year, item["created_at"].month
            sold[month][item["product_id"]] += 1
            returned[month][item["product_id"]] += item["order_item_id"] in refunded
    expected = [(*month, *(v for p in (1, 2, 3, 4) for v in (sold[month][p], share(returned[month][p], sold[month][p]))))
                for month in sorted(sold)]
    assert [tuple(r) for r in products.monthly_refund_rates(spark, data_dir).collect()] == expected
    assert [tuple(r) for r in reviews.refund_rate_review(spark, data_dir, scratch).collect()] == expected


def test_refund_rates_keep_any_group_column(spark, data_dir):
    from clickcart.operators.products import refund_rates
    from clickcart.sources.tables import Tables

    t = Tables(spark, data_dir)
    got = refund_rates(t.order_items, t.order_item_refunds, [1], ["product_id", "is_primary_item"])
    assert got.columns == ["product_id", "is_primary_item", "p1_orders", "p1_refund_rt"]


@pytest.mark.parametrize("report, order", [
    (trends.quarterly_volume, ["yr", "qtr"]),
    (products.monthly_product_margin, ["yr", "mo"]),
    (products.sales_by_primary_product, ["-orders"]),
    (rental.rentals_by_customer, ["-number_of_rentals"]),
    (landing.bounce_detail, ["website_session_id"]),
])
def test_rows_come_in_the_stated_order(spark, data_dir, report, order):
    rows = report(spark, data_dir).collect()
    keys = [tuple(-r[c[1:]] if c[0] == "-" else r[c] for c in order) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_about_as_good_as_last_week_or_better(spark, scale):
    data = oracle.scale_dir(scale)
    daily = Counter(s["created_at"].date() for s in rows_of(data, "website_sessions"))
    last = max(daily)
    rows = {r.session_date: r for r in behaviour.daily_session_forecast(spark, data).collect()}
    assert sorted(rows) == [last + dt.timedelta(days=d) for d in range(-27, 29)]
    assert all(r.forecast >= 0 and r.is_future == (day > last) for day, r in rows.items())
    error = naive = 0.0
    for ago in range(28):
        day = last - dt.timedelta(days=ago)
        assert rows[day].sessions == daily[day]
        error += abs(rows[day].forecast - daily[day])
        same_weekday = next(d for w in range(1, 9) if (d := day - dt.timedelta(weeks=w)) <= last - dt.timedelta(days=28))
        naive += abs(daily[same_weekday] - daily[day])
    assert error <= 1.2 * naive
    assert all(rows[last + dt.timedelta(days=d)].sessions is None for d in range(1, 29))
