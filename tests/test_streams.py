"""Streams fed in several batches: late rows, replayed rows and restarts.

Each step drops a new Parquet file into the stream's input folder and runs
the stream until it has caught up, as a scheduled job would. A run with no
new file must leave the result unchanged, and the final result must equal
the batch answer over every row written.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from clickcart.streaming import abandoned_carts, channel_sessions, landing_bounce, monthly_conversion
from clickcart.streaming.sink import VersionedTable

PAGEVIEW_TYPES = pa.schema([("website_pageview_id", pa.int64()), ("created_at", pa.timestamp("us")),
                            ("website_session_id", pa.int64()), ("pageview_url", pa.string())])
SESSION_TYPES = pa.schema([("website_session_id", pa.int64()), ("created_at", pa.timestamp("us")),
                           ("user_id", pa.int64()), ("is_repeat_session", pa.int32()),
                           ("utm_source", pa.string()), ("utm_campaign", pa.string()),
                           ("utm_content", pa.string()), ("device_type", pa.string()),
                           ("http_referer", pa.string())])
ORDER_TYPES = pa.schema([("order_id", pa.int64()), ("created_at", pa.timestamp("us")),
                         ("website_session_id", pa.int64()), ("primary_product_id", pa.int64()),
                         ("items_purchased", pa.int32()), ("price_usd", pa.decimal128(12, 2)),
                         ("cogs_usd", pa.decimal128(12, 2))])

T0 = dt.datetime(2013, 3, 1, 12, 0, 0)


def _drop(folder: str, name: str, rows: list[tuple], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, columns)})
    pq.write_table(table, f"{folder}/{name}.parquet")


def _pageviews(*rows):
    return [(pid, T0 + dt.timedelta(seconds=pid), s, url) for s, pid, url in rows]


def _bounce(spark, out):
    return {r.landing_page: (r.sessions, r.bounced_sessions)
            for r in landing_bounce.result(spark, out).collect()}


def test_landing_bounce_late_and_replayed_rows(spark, scratch):
    src, out = f"{scratch}/pageviews", f"{scratch}/job"
    _drop(src, "b1", _pageviews((1, 50, "/a"), (2, 10, "/home"), (2, 11, "/products")),
          PAGEVIEW_TYPES)
    landing_bounce.run(spark, src, out)
    assert _bounce(spark, out) == {"/a": (1, 1), "/home": (1, 0)}

    # Session 1 gets a late row with a lower id: its landing page moves to /b and it no
    # longer bounces. Session 2's first row is replayed; session 3 is new, with no URL.
    _drop(src, "b2", _pageviews((1, 3, "/b"), (2, 10, "/home"), (3, 70, None)), PAGEVIEW_TYPES)
    landing_bounce.run(spark, src, out)
    assert _bounce(spark, out) == {"/b": (1, 0), "/home": (1, 0), None: (1, 1)}

    # Replaying the same rows once more, and a run with nothing new, change nothing.
    _drop(src, "b3", _pageviews((1, 3, "/b"), (1, 50, "/a"), (3, 70, None)), PAGEVIEW_TYPES)
    landing_bounce.run(spark, src, out)
    landing_bounce.run(spark, src, out)
    assert _bounce(spark, out) == {"/b": (1, 0), "/home": (1, 0), None: (1, 1)}


def test_monthly_conversion_order_before_its_session(spark, scratch):
    sessions_src, orders_src = f"{scratch}/sessions", f"{scratch}/orders"
    out = f"{scratch}/job"

    def session(sid, when):
        return (sid, when, sid, 0, None, None, None, "desktop", None)

    def order(oid, sid):
        return (oid, T0, sid, 1, 1, Decimal("49.99"), Decimal("19.49"))

    _drop(sessions_src, "s1", [session(1, T0), session(2, T0)], SESSION_TYPES)
    # The order of session 3 arrives before session 3 itself; session 9 never arrives.
    _drop(orders_src, "o1", [order(1, 1), order(2, 3), order(3, 9)], ORDER_TYPES)
    monthly_conversion.run(spark, f"{sessions_src}/*", f"{orders_src}/*", out)
    first = {(r.yr, r.mo): (r.sessions, r.orders)
             for r in monthly_conversion.result(spark, out).collect()}
    assert first == {(2013, 3): (2, 1)}

    _drop(sessions_src, "s2", [session(3, dt.datetime(2013, 4, 2))], SESSION_TYPES)
    _drop(orders_src, "o2", [order(4, 1)], ORDER_TYPES)
    monthly_conversion.run(spark, f"{sessions_src}/*", f"{orders_src}/*", out)
    monthly_conversion.run(spark, f"{sessions_src}/*", f"{orders_src}/*", out)
    final = {(r.yr, r.mo): (r.sessions, r.orders, r.conversion_rate)
             for r in monthly_conversion.result(spark, out).collect()}
    assert final == {(2013, 3): (2, 2, 1.0), (2013, 4): (1, 1, 1.0)}


def test_daily_channel_sessions_over_batches(spark, scratch):
    src, out = f"{scratch}/sessions", f"{scratch}/job"

    def session(sid, when, repeat, source, campaign, referer):
        return (sid, when, sid, repeat, source, campaign, None, "desktop", referer)

    _drop(src, "s1", [session(1, T0, 0, "gsearch", "nonbrand", None),
                      session(2, T0, 1, None, None, None)], SESSION_TYPES)
    channel_sessions.run(spark, src, out)
    # The second file adds to an existing (date, channel) row and opens new ones,
    # including a session that matches no channel rule.
    _drop(src, "s2", [session(3, T0, 1, "gsearch", "nonbrand", None),
                      session(4, T0 + dt.timedelta(days=1), 0, None, None,
                              "https://www.bsearch.example"),
                      session(5, T0, 0, "gsearch", None, "https://www.blog.example")], SESSION_TYPES)
    channel_sessions.run(spark, src, out)
    channel_sessions.run(spark, src, out)
    got = {(r.session_date, r.channel_group): (r.new_sessions, r.repeat_sessions)
           for r in channel_sessions.result(spark, out).collect()}
    day = T0.date()
    assert got == {(day, "paid_nonbrand"): (1, 1), (day, "direct_type_in"): (0, 1),
                   (day + dt.timedelta(days=1), "organic search"): (1, 0), (day, None): (1, 0)}


def test_long_stream_keeps_few_versions(spark, scratch):
    src, out = f"{scratch}/pageviews", f"{scratch}/job"
    for i in range(6):
        _drop(src, f"b{i}", _pageviews((i, 10 * i + 1, "/home")), PAGEVIEW_TYPES)
    landing_bounce.run(spark, src, out, max_files_per_trigger=1)
    table = VersionedTable(spark, f"{out}/result", landing_bounce.RESULT_SCHEMA)
    first_run = table.versions()
    assert first_run == [3, 4, 5]
    # A second run removes only versions it wrote itself.
    for i in range(6, 8):
        _drop(src, f"b{i}", _pageviews((i, 10 * i + 1, "/home")), PAGEVIEW_TYPES)
    landing_bounce.run(spark, src, out, max_files_per_trigger=1)
    assert table.versions() == [3, 4, 5, 6, 7]
    assert _bounce(spark, out) == {"/home": (8, 8)}


def test_carts_leave_when_their_order_arrives(spark, scratch):
    views_src, orders_src, out = f"{scratch}/pageviews", f"{scratch}/orders", f"{scratch}/job"

    def carts():
        abandoned_carts.run(spark, f"{views_src}/*", f"{orders_src}/*", out, every=2)
        return {r.website_session_id: ((r.cart_at - T0).seconds, r.cart_views, r.last_step)
                for r in abandoned_carts.result(spark, out).collect()}

    def order(oid, sid):
        return (oid, T0, sid, 1, 1, Decimal("49.99"), Decimal("19.49"))

    _drop(views_src, "v1", _pageviews((1, 10, "/cart"), (2, 20, "/cart"), (2, 21, "/shipping"), (3, 30, "/billing"),
                                      (4, 40, None), (4, 41, "/home")), PAGEVIEW_TYPES)
    _drop(orders_src, "o1", [order(1, 5)], ORDER_TYPES)
    assert carts() == {1: (10, 1, "cart"), 2: (20, 1, "shipping")}

    # A copy, an earlier cart view, a cart after billing, and views of a session that has ordered already.
    _drop(views_src, "v2", _pageviews((1, 10, "/cart"), (2, 5, "/cart"), (3, 33, "/cart"), (5, 50, "/cart")), PAGEVIEW_TYPES)
    assert carts() == {1: (10, 1, "cart"), 2: (5, 2, "shipping"), 3: (33, 1, "billing")}
    assert carts() == {1: (10, 1, "cart"), 2: (5, 2, "shipping"), 3: (33, 1, "billing")}

    _drop(orders_src, "o2", [order(2, 2), order(3, 2)], ORDER_TYPES)
    assert carts() == {1: (10, 1, "cart"), 3: (33, 1, "billing")}
    _drop(views_src, "v3", _pageviews((2, 22, "/cart"), (1, 11, "/billing-2")), PAGEVIEW_TYPES)
    assert carts() == {1: (10, 1, "billing"), 3: (33, 1, "billing")}


def test_landing_bounce_over_summaries(spark, scratch):
    src, out = f"{scratch}/pageviews", f"{scratch}/job"
    for i in range(5):  # each file brings an earlier first page for session 1 and a new session
        _drop(src, f"b{i}", _pageviews((1, 50 - i, f"/p{i}"), (i + 2, 100 + i, "/home")), PAGEVIEW_TYPES)
        landing_bounce.run(spark, src, out, every=2)
    assert _bounce(spark, out) == {"/p4": (1, 0), "/home": (5, 5)}
