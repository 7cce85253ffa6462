"""Operators on a small hand-built clickstream with known answers.

Seven sessions cover a bounce, a repeated page, interleaved pageview ids,
a skipped funnel step, a session with two orders, a session without
pageviews, steps out of order and a repeated anchor. A second fixture adds
one very long session, as a crawler would make, and checks the per-session
operators against a plain Python computation.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickcart.functions import columns as C
from clickcart.operators import funnels as fn
from clickcart.operators import landing as lp
from clickcart.operators import paths as pp
from clickcart.operators.sessions import session_metrics, session_orders
from clickcart.sources.tables import SCHEMAS

T0 = dt.datetime(2013, 1, 10, 9, 0, 0)

PAGEVIEWS = [  # (session, pageview id, url)
    (1, 10, "/home"),
    (2, 20, "/home"), (2, 22, "/products"), (2, 24, "/cart"), (2, 26, "/billing"),
    (2, 28, "/billing"),
    (3, 21, "/lander-1"), (3, 23, "/products"),
    (4, 40, "/lander-1"), (4, 41, "/cart"), (4, 42, "/billing"),
    (6, 60, "/home"), (6, 61, "/cart"), (6, 62, "/products"), (6, 63, "/products"),
    (7, 70, "/lander-1"), (7, 71, "/cart"),
]
ORDERS = [(1, 2, "50.00"), (2, 4, "30.00"), (3, 4, "20.00")]  # (order, session, price)

STEPS = {"products": ["/products"], "cart": ["/cart"], "shipping": ["/shipping"],
         "billing": ["/billing"]}


def _sessions(spark, ids):
    rows = [(i, T0 + dt.timedelta(minutes=i), 100 + i, 0, None, None, None, "desktop", None)
            for i in ids]
    return spark.createDataFrame(rows, SCHEMAS["website_sessions"])


def _pageviews(spark, rows):
    return spark.createDataFrame(
        [(pid, T0 + dt.timedelta(seconds=pid), s, url) for s, pid, url in rows],
        SCHEMAS["website_pageviews"])


def _orders(spark, rows):
    return spark.createDataFrame(
        [(oid, T0, s, 1, 1, Decimal(price), Decimal("1.00")) for oid, s, price in rows],
        SCHEMAS["shop_orders"])


@pytest.fixture(scope="module")
def shop(spark):
    return (_sessions(spark, range(1, 8)), _pageviews(spark, PAGEVIEWS), _orders(spark, ORDERS))


def test_session_metrics(shop):
    sessions, _, orders = shop
    row = session_metrics(session_orders(sessions, orders), []).collect()[0]
    assert (row.sessions, row.orders, row.revenue) == (7, 3, Decimal("100.00"))


def test_bounce_rate_by_landing_page(shop):
    _, pv, _ = shop
    got = {r.landing_page: (r.bounced_sessions, r.sessions)
           for r in lp.bounce_rate(lp.landing_pages(pv), ["landing_page"]).collect()}
    assert got == {"/home": (1, 3), "/lander-1": (0, 3)}


def test_bounce_counts_every_pageview_even_when_landing_is_restricted(shop):
    _, pv, _ = shop
    landings = lp.landing_pages(pv, qualifies=F.col("website_pageview_id") < 22)
    got = {r.landing_page: (r.bounced_sessions, r.sessions)
           for r in lp.bounce_rate(landings, ["landing_page"]).collect()}
    assert got == {"/home": (1, 2), "/lander-1": (0, 1)}


def test_funnel_counts_and_rates(shop):
    sessions, pv, _ = shop
    flags = fn.session_step_flags(pv, STEPS)
    per_session = (sessions.select("website_session_id")
                   .join(flags, "website_session_id", "left").fillna(0, subset=list(STEPS)))
    counts = fn.step_counts(per_session, {f"to_{s}": s for s in STEPS})
    c = counts.collect()[0]
    assert (c.sessions, c.to_products, c.to_cart, c.to_shipping, c.to_billing) == (7, 3, 4, 0, 2)
    rates = fn.step_rates(counts, {"products_rt": ("to_products", "sessions"),
                                   "cart_rt": ("to_cart", "to_products"),
                                   "shipping_rt": ("to_shipping", "to_cart"),
                                   "billing_rt": ("to_billing", "to_shipping")}).collect()[0]
    assert rates.products_rt == pytest.approx(3 / 7)
    assert rates.cart_rt == pytest.approx(4 / 3)  # steps are independent, so a rate can pass 1
    assert rates.shipping_rt == 0
    assert rates.billing_rt is None


def test_next_page_after_products(shop):
    _, pv, _ = shop
    anchor_rows = pp.anchors(pv, F.col("pageview_url") == "/products")
    got = {r.website_session_id: r.next_pageview_url
           for r in pp.next_page(pv, anchor_rows, ["website_session_id"]).collect()}
    assert got == {2: "/cart", 3: None, 6: "/products"}


def test_steps_after_anchor(shop):
    _, pv, _ = shop
    anchor_rows = pp.anchors(pv, F.col("pageview_url") == "/products")
    got = {r.website_session_id: r.cart
           for r in pp.steps_after_anchor(pv, anchor_rows, {"cart": "/cart"}).collect()}
    assert got == {2: 1, 3: 0, 6: 0}


def test_repeated_pageview_rows_change_nothing(spark, shop):
    _, pv, _ = shop
    doubled = pv.unionByName(pv)
    once = sorted(map(tuple, lp.landing_pages(pv).collect()))
    twice = sorted(map(tuple, lp.landing_pages(doubled).collect()))
    assert once == twice


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(dt.datetime(2012, 12, 30, 12),), (dt.datetime(2013, 1, 1, 12),),
                                (dt.datetime(2013, 1, 6, 12),)], "created_at timestamp_ntz")
    got = [r.w for r in df.select(C.sunday_week_of_year().alias("w")).collect()]
    assert got == [53, 0, 1]
    starts = [r.d for r in df.select(C.sunday_week_start().alias("d")).collect()]
    assert starts == [dt.date(2012, 12, 30), dt.date(2012, 12, 30), dt.date(2013, 1, 6)]
    year_weeks = [r.yw for r in df.select(C.sunday_year_week().alias("yw")).collect()]
    assert year_weeks == [201253, 201253, 201301]


def test_inclusive_end_date_means_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2012, 11, 27, 0, 0, 0),),
                                (dt.datetime(2012, 11, 27, 0, 0, 1),)], "created_at timestamp_ntz")
    kept = df.where(C.window_filter(ge="2012-11-01", le="2012-11-27")).collect()
    assert [r.created_at for r in kept] == [dt.datetime(2012, 11, 27)]


def test_ratio_is_null_on_zero(spark):
    row = spark.range(1).select(C.ratio(F.lit(1), F.lit(0)).alias("r"),
                                C.ratio(F.lit(3), F.lit(4)).alias("q")).collect()[0]
    assert row.r is None and row.q == 0.75


def test_one_very_long_session_matches_plain_python(spark):
    # Made up for the test: session 1 behaves like a crawler and holds most of the
    # pageviews; the other sessions are short. Ids are shuffled so no order is assumed.
    rng = random.Random(7)
    urls = ["/home", "/products", "/cart", "/billing", "/lander-1"]
    rows, next_id = [], 1
    for s in range(1, 60):
        n = 5000 if s == 1 else rng.randint(1, 6)
        for _ in range(n):
            rows.append((s, next_id, rng.choice(urls)))
            next_id += 1
    rows.append(rows[3])  # one repeated copy of a crawler pageview
    rng.shuffle(rows)
    pv = _pageviews(spark, rows).repartition(8)

    by_session: dict[int, list[tuple[int, str]]] = {}
    for s, pid, url in rows:
        by_session.setdefault(s, []).append((pid, url))
    expect_landing, expect_next = {}, {}
    for s, views in by_session.items():
        views = sorted(set(views))
        expect_landing[s] = (views[0][1], len(views) == 1)
        prod = [i for i, (_, u) in enumerate(views) if u == "/products"]
        if prod:
            after = views[prod[0] + 1:]
            expect_next[s] = after[0][1] if after else None

    got_landing = {r.website_session_id: (r.landing_page, r.bounced)
                   for r in lp.landing_pages(pv).collect()}
    assert got_landing == expect_landing
    anchor_rows = pp.anchors(pv, F.col("pageview_url") == "/products")
    got_next = {r.website_session_id: r.next_pageview_url
                for r in pp.next_page(pv, anchor_rows, ["website_session_id"]).collect()}
    assert got_next == expect_next


def test_days_to_first_repeat_matches_brute_force(spark):
    # Made up for the test: users with several new sessions, negative and huge ids,
    # one user holding most repeats, and repeats whose time order differs from id order.
    from clickcart.operators.retention import days_to_first_repeat

    rng = random.Random(5)
    rows, used = [], set()
    for user in range(1, 40):
        count = 400 if user == 1 else rng.randint(1, 8)
        for _ in range(count):
            sid = rng.choice([rng.randint(-10**6, 10**6), rng.randint(0, 2**62)])
            if sid in used:
                continue
            used.add(sid)
            when = dt.datetime(2014, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 300))
            rows.append((sid, when, user, 0 if rng.random() < 0.3 else 1))
    df = spark.createDataFrame(
        [(sid, when, user, rep, None, None, None, "desktop", None)
         for sid, when, user, rep in rows], SCHEMAS["website_sessions"])
    new = df.where("is_repeat_session = 0").select("user_id", "website_session_id", "created_at")
    repeat = df.where("is_repeat_session = 1").select("user_id", "website_session_id",
                                                      "created_at")
    expected = {}
    for sid, when, user, rep in rows:
        if rep == 0:
            later = [w for s2, w, u2, r2 in rows if u2 == user and r2 == 1 and s2 > sid]
            if later:
                expected[sid] = (min(later).date() - when.date()).days
    got = {r.new_session_id: r.days_first_to_second_session
           for r in days_to_first_repeat(new, repeat).collect()}
    assert any(sum(1 for _, _, u, rep in rows if u == user and rep == 0) > 1
               for user in range(1, 40))
    assert got == expected


def test_only_new_sessions_between_repeats_are_looked_up(spark, monkeypatch):
    from clickcart.operators import retention

    looked_up, least_above = [], retention._least_above

    def noted(new, repeat):
        looked_up.append((new, repeat))
        return least_above(new, repeat)

    monkeypatch.setattr(retention, "_least_above", noted)
    new = spark.createDataFrame([(1, 10, 0), (1, 25, 1), (1, 40, 2), (2, 11, 3), (3, 12, 4)],
                                "user_id bigint, new_session_id bigint, new_at int")
    repeat = spark.createDataFrame([(1, 20, 7), (1, 30, 9), (2, 21, 8)], "user_id bigint, r_id bigint, r_at int")
    got = {(r.new_session_id, r.first_repeat_at) for r in retention.earliest_after(new, repeat).collect()}
    assert got == {(10, 7), (25, 9), (11, 8)}
    (between, theirs), = looked_up
    assert [r.new_session_id for r in between.collect()] == [25]
    assert {r.r_id for r in theirs.collect()} == {20, 30}


def test_calendar_helpers_on_every_day(spark):
    # Every day of 2011-2016 at 23:59:59, against Python's own calendar: %U is the
    # Sunday-based week of the year (days before the first Sunday are week 0).
    days = [dt.date(2011, 1, 1) + dt.timedelta(days=i) for i in range(6 * 366)]
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(23, 59, 59)),) for d in days],
                               "created_at timestamp_ntz")
    got = df.select(F.to_date("created_at").alias("d"), C.sunday_week_of_year().alias("w"),
                    C.sunday_week_start().alias("start"), C.sunday_year_week().alias("yw"),
                    C.weekday_monday0().alias("wd")).collect()
    assert len(got) == len(days)
    for r in got:
        sunday = r.d - dt.timedelta(days=r.d.isoweekday() % 7)
        assert r.w == int(r.d.strftime("%U"))
        assert r.start == sunday
        assert r.yw == sunday.year * 100 + int(sunday.strftime("%U"))
        assert r.wd == r.d.weekday()
