"""Routes, traffic levels, similar names and rolling visitors compared with plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from clickcart.operators.levels import PART_COST, level_starts
from clickcart.operators.names import similar_names
from clickcart.operators.sequences import core
from clickcart.operators.visitors import VISITOR_DAYS_SCHEMA, rolling_visitors
from clickcart.plans import patterns
from clickcart.plans.common import tables
from clickcart.sources.tables import SCHEMAS, table_path
from clickcart.streaming.sink import VersionedTable


@pytest.fixture(params=["sf0.01", "odd", "made"])
def data_dir(request, made_dir):
    return made_dir if request.param == "made" else oracle.scale_dir(request.param)


def rows_of(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def holds(path, pages) -> bool:
    rest = iter(path)
    return all(page in rest for page in pages)


def test_core_holds_the_same_sequences():
    rng = random.Random(5)
    for _ in range(300):
        pages, longest = "abcd"[:rng.randint(1, 4)], rng.randint(1, 4)
        path = rng.choices(pages, weights=[9, 3, 2, 1][:len(pages)], k=rng.randint(0, 30))
        short = core(path, longest)
        for n in range(1, longest + 1):
            for wanted in itertools.product(pages, repeat=n):
                assert holds(path, wanted) == holds(short, wanted)
    assert len(core(["a", "b"] * 5000, 4)) <= 8


def test_common_page_sequences(spark, data_dir):
    views: dict = defaultdict(dict)
    for v in rows_of(data_dir, "website_pageviews"):
        views[v["website_session_id"]][v["website_pageview_id"]] = v["pageview_url"]
    paths = {s: [p[i] for i in sorted(p) if p[i] not in (None, "/thank-you-for-your-order")] for s, p in views.items()}
    buying = {o["website_session_id"] for o in rows_of(data_dir, "shop_orders")} & paths.keys()
    bought, every = (Counter(tuple(paths[s]) for s in sessions) for sessions in (buying, paths))
    urls = {url for path in bought for url in path}

    def number(paths, pages):
        return sum(n for path, n in paths.items() if holds(path, pages))

    expected, grown = {}, [()]
    while grown:
        grown = [(*route, url) for route in grown for url in urls if 100 * number(bought, (*route, url)) >= len(buying)]
        expected |= {" > ".join(r): (len(r), number(bought, r), number(every, r)) for r in grown if len(r) > 1}
    rows = patterns.common_page_sequences(spark, data_dir).collect()
    assert {r.route: (r.pages, r.buying_sessions, r.sessions) for r in rows} == expected
    assert expected and len(rows) == len(expected)
    assert all(r.conversion_rate == r.buying_sessions / r.sessions for r in rows)


def split_cost(y, starts) -> float:
    noise = np.mean(np.diff(y) ** 2) / 2
    parts = np.split(y, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * PART_COST * noise * math.log(len(y))


def test_levels_have_the_least_cost_of_all_splits():
    rng = np.random.default_rng(3)
    for trial in range(60):
        n = int(rng.integers(2, 11))
        y = np.repeat(rng.integers(0, 30, n), rng.integers(1, 5, n))[:n] + rng.integers(0, 2, n).astype(float)
        if not np.diff(y).any():
            continue
        splits = [[0, *cuts] for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        costs = [split_cost(y, s) for s in splits]
        best = next(s for s, c in zip(splits, costs) if c <= min(costs) + 1e-9)  # fewest parts, earliest starts
        assert level_starts(y) == best
    assert level_starts(np.zeros(9)) == level_starts(np.ones(1)) == [0]
    assert level_starts(np.array([0.0, 0.1] * 20 + [5.0, 5.1] * 20)) == [0, 40]


def test_traffic_change_points(spark, data_dir):
    rows = patterns.traffic_change_points(spark, data_dir).collect()
    sessions = tables(spark, data_dir).sessions.select(patterns.channel_group(), F.to_date("created_at").alias("day")).collect()
    daily: dict = defaultdict(Counter)
    for s in sessions:
        daily[s.channel_group][s.day] += 1
    first, last = (end(s.day for s in sessions) for end in (min, max))
    dates = [first + dt.timedelta(days=d) for d in range((last - first).days + 1)]
    assert {r.channel_group for r in rows} == daily.keys()
    for channel, days in daily.items():
        parts = sorted((r for r in rows if r.channel_group == channel), key=lambda r: r.starts_on)
        assert [d for r in parts for d in dates if r.starts_on <= d <= r.ends_on] == dates
        for r in parts:
            length = (r.ends_on - r.starts_on).days + 1
            assert r.sessions == sum(n for d, n in days.items() if r.starts_on <= d <= r.ends_on)
            assert r.daily_sessions == r.sessions / length
        y = np.log1p([days[d] for d in dates])
        starts = [dates.index(r.starts_on) for r in parts]
        for i in range(1, len(starts)):  # no start can go or move
            assert split_cost(y, starts) <= split_cost(y, starts[:i] + starts[i + 1:]) + 1e-9
            for moved in (starts[i] - 1, starts[i] + 1):
                if starts[i - 1] < moved < [*starts, len(y)][i + 1]:
                    assert split_cost(y, starts) <= split_cost(y, [*starts[:i], moved, *starts[i + 1:]]) + 1e-9


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def matches(data_dir: str) -> set[tuple]:
    people = []
    for kind, table in (("customer", "rental_customer"), ("advisor", "advisor"), ("investor", "investor")):
        for r in rows_of(data_dir, table):
            name = unicodedata.normalize("NFD", f"{r['first_name']} {r['last_name']}".lower())
            name = " ".join("".join(c for c in name if unicodedata.category(c)[0] != "M").split())
            people.append((kind, r[f"{kind}_id"], name, (r.get("email") or "").strip().lower()))
    found = set()
    for a, b in itertools.combinations(sorted(people), 2):
        if (a[0] != "customer" or b[0] != "customer" or a[3] == b[3] != "") and abs(len(a[2]) - len(b[2])) <= 2:
            if (distance := edits(a[2], b[2])) <= 2:
                found.add((*a[:2], *b[:2], distance))
    return found


def test_same_person_matches(spark, data_dir):
    rows = patterns.same_person_matches(spark, data_dir).collect()
    assert {tuple(r) for r in rows} == matches(data_dir)
    assert len(rows) == len(set(rows))


def test_same_person_matches_despite_spelling(spark, scratch):
    """Names and addresses are made up for the test."""
    customers = [("Ana", "Müller", "a@x.example"), ("ANA ", " Muller", " A@X.example"), ("Anna", "Mullers", "a@x.example"),
                 ("Ana", "Muller", None), ("Ana", "Muller", " "), ("Bo", "Li", "b@x.example"), ("B", "Li", "b@x.example"),
                 ("", "", "b@x.example"), ("Øta", "Papa", "c@x.example"), ("Ota", "Papa", "c@x.example")]
    made = {"rental_customer": [(i, 1, first, last, email, 1, 1, None) for i, (first, last, email) in enumerate(customers)],
            "advisor": [(1, "Anna", "Muler"), (2, "Li", "Bo"), (3, "I", "")], "investor": [(1, "Anna", "Muler", None), (2, "", "", None)]}
    for table, rows in made.items():
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(table_path(scratch, table))
    got = {tuple(r) for r in patterns.same_person_matches(spark, scratch).collect()}
    assert got == matches(scratch)
    assert ("customer", 0, "customer", 1, 0) in got and ("advisor", 1, "investor", 1, 0) in got


def test_similar_names_misses_no_pair(spark):
    rng = random.Random(8)
    names = ["".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(150)]
    people = spark.createDataFrame(list(enumerate(names)), "who int, name string")
    expected = {(i, j, d) for i, a in enumerate(names) for j, b in enumerate(names) if i != j and (d := edits(a, b)) <= 2}
    assert {tuple(r) for r in similar_names(people, people).collect()} == expected


def test_pieces_of_names_are_never_broadcast(spark):
    """They are many times as many as the names that Spark judges their size by."""
    people = spark.createDataFrame([(1, "ana"), (2, "anna")], "who int, name string")
    assert "Broadcast" not in similar_names(people, people)._jdf.queryExecution().executedPlan().toString()


def test_rolling_unique_visitors(spark, data_dir, scratch):
    sessions = [(s["created_at"].date(), s["user_id"]) for s in rows_of(data_dir, "website_sessions")]
    daily, visitors = Counter(day for day, _ in sessions), defaultdict(set)
    for day, user in sessions:
        visitors[day].add(user)
    rows = sorted(patterns.rolling_unique_visitors(spark, data_dir, scratch).collect())
    assert [r.session_date for r in rows] == [min(daily) + dt.timedelta(days=d) for d in range((max(daily) - min(daily)).days + 1)]
    for r in rows:
        window = [r.session_date - dt.timedelta(days=d) for d in range(28)]
        exact = len(set().union(*(visitors.get(d, ()) for d in window)) - {None})
        assert r.sessions == sum(daily[d] for d in window)
        assert abs(r.visitors - exact) <= 0.05 * exact


def test_a_new_date_needs_no_older_sessions(spark, scratch):
    sessions = tables(spark, oracle.scale_dir("sf0.01")).sessions
    late = F.col("created_at") >= F.lit("2015-03-10").cast("timestamp_ntz")

    def windows(name, *arrivals):
        table = VersionedTable(spark, f"{scratch}/{name}", VISITOR_DAYS_SCHEMA)
        for arrived in arrivals:
            patterns.add_visitor_days(table, arrived)
        return sorted(map(tuple, rolling_visitors(table.read(), 28).collect()))

    grown = windows("grown", sessions.where(~late), sessions.where(late), sessions.where(late))  # a rerun changes nothing
    assert grown == windows("whole", sessions)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_visitor_value_forecast(spark, scale):
    data = oracle.scale_dir(scale)
    sessions, orders = rows_of(data, "website_sessions"), rows_of(data, "shop_orders")
    last = max(s["created_at"] for s in sessions).date()
    begin = last - dt.timedelta(days=89)
    user = {s["website_session_id"]: s["user_id"] for s in sessions}
    known = {s["user_id"] for s in sessions if s["created_at"].date() < begin}
    ordered = Counter(user.get(o["website_session_id"]) for o in orders if begin <= o["created_at"].date() <= last)
    rows = patterns.visitor_value_forecast(spark, data).collect()
    assert sorted(r.user_id for r in rows) == sorted(set(user.values()) - {None})
    for r in rows:
        assert r.test_orders == ordered[r.user_id] and r.forecast >= 0
        assert (r.test_forecast is not None) == (r.user_id in known) and (r.test_forecast or 0) >= 0
    tested = sorted((r for r in rows if r.test_forecast is not None), key=lambda r: (-r.test_forecast, r.user_id))
    total = sum(r.test_orders for r in tested)
    if total >= 100:
        assert 2 / 3 <= sum(r.test_forecast for r in tested) / total <= 3 / 2
        assert sum(r.test_orders for r in tested[:len(tested) // 10]) >= 0.6 * total
    else:
        assert scale != "sf0.1"


def test_empty_tables(spark, scratch):
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(scratch, table))
    for report in (patterns.common_page_sequences, patterns.traffic_change_points, patterns.same_person_matches,
                   patterns.visitor_value_forecast):
        assert report(spark, scratch).collect() == []
    assert patterns.rolling_unique_visitors(spark, scratch, f"{scratch}/out").collect() == []
