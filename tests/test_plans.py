"""Physical plans and invariants of the reports.

Every report that only reads is planned at sf0.01 and checked for operators
that do not scale: Python UDFs (rows leave the JVM), Cartesian products and
nested-loop joins (all pairs), windows (one task per partition key) and Expand
(count-distinct rewrites that multiply the rows). Filters must reach the
Parquet scan and only the used columns may be read. The invariants tie
reports to each other and to the raw tables.
"""

from __future__ import annotations

import importlib
import inspect
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import oracle
from clickcart.plans import funnels, landing, paths, retention, trends
from clickcart.sources.tables import read_table

READ_ONLY_MODULES = ["trends", "channels", "landing", "funnels", "paths", "products",
                     "retention", "approx", "rental"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin", "Window", "Expand"]


def _read_only_reports():
    for module_name in READ_ONLY_MODULES:
        module = importlib.import_module(f"clickcart.plans.{module_name}")
        for name, fn in sorted(vars(module).items()):
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and "out_dir" not in params \
                    and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame):
                yield module_name, name


REPORTS = list(_read_only_reports())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_found():
    assert len(REPORTS) >= 80


@pytest.mark.parametrize("module_name,name", REPORTS)
def test_no_unscalable_operators(spark, module_name, name):
    fn = getattr(importlib.import_module(f"clickcart.plans.{module_name}"), name)
    plan = _plan(fn(spark, oracle.scale_dir("sf0.01")))
    assert [op for op in FORBIDDEN if op in plan] == []


def test_date_filter_and_columns_reach_the_scan(spark):
    df = trends.monthly_conversion_rate(spark, oracle.scale_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "website_sessions.parquet" in line]
    assert scans
    assert any("PushedFilters: [IsNotNull(created_at), LessThan(created_at," in s for s in scans)
    # Two columns of nine are read.
    assert any("ReadSchema: struct<website_session_id:bigint,created_at:timestamp_ntz>" in s
               for s in scans)


def test_quarters_add_up_to_all_sessions_and_months(spark):
    data = oracle.scale_dir("sf0.01")
    quarters = trends.quarterly_volume(spark, data).collect()
    sessions = read_table(spark, data, "website_sessions")
    orders = read_table(spark, data, "shop_orders").join(sessions, "website_session_id",
                                                         "left_semi")
    assert sum(r.sessions for r in quarters) == sessions.count()
    assert sum(r.orders for r in quarters) == orders.count()
    months = trends.monthly_volume(spark, data).collect()
    assert sum(r.sessions for r in months) == sum(r.sessions for r in quarters if r.yr < 2013)
    assert sum(r.orders for r in months) == sum(r.orders for r in quarters if r.yr < 2013)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bounces_never_exceed_sessions(spark, scale):
    rows = landing.landing_test_bounce(spark, oracle.scale_dir(scale)).collect()
    assert all(0 <= r.bounced_sessions <= r.sessions for r in rows)


def test_repeat_histogram_sums_to_cohort(spark):
    data = oracle.scale_dir("sf0.01")
    histogram = retention.repeat_visit_histogram(spark, data).collect()
    new, _ = retention.cohort(spark, data)
    assert sum(r.users for r in histogram) == new.select("user_id").distinct().count()


def test_partitioning_changes_nothing(spark):
    data = oracle.scale_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            df = landing.landing_test_bounce(spark, data)
            results.append(sorted(map(tuple, df.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_sorted_reports_keep_their_order(spark):
    rows = trends.quarterly_volume(spark, oracle.scale_dir("sf0.01")).collect()
    periods = [(r.yr, r.qtr) for r in rows]
    assert periods == sorted(periods)
    lifetime = importlib.import_module("clickcart.plans.rental").customer_lifetime_value(
        spark, oracle.scale_dir("sf0.01"))
    values = [r.total_rental_amount for r in lifetime.collect()]
    assert values == sorted(values, reverse=True)


def test_ratio_never_divides_by_zero(spark):
    rows = (trends.monthly_conversion_rate(spark, oracle.scale_dir("odd"))
            .where(F.col("sessions") == 0).collect())
    assert all(r.conversion_rate is None for r in rows)


def _raw_pageviews_by_session(plan: str) -> list[str]:
    """Shuffles that send unaggregated pageviews to the one task of their session."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(website_session_id#" in line and "_part#" not in line:
            below = next(x for x in lines[i + 1:] if "Aggregate" in x or "Scan parquet" in x or "Join" in x)
            if "Scan parquet" in below and "website_pageviews" in below:
                found.append(line)
    return found


@pytest.mark.parametrize("report", [
    paths.next_page, paths.next_page_summary, paths.pages_after_anchor, landing.session_landing_pages,
    landing.bounced_sessions, landing.landing_test_bounce, landing.landing_test_conversion,
    landing.landing_test_lift, landing.bounce_rate, funnels.landing_funnel_counts])
def test_a_busy_session_is_not_sent_to_one_task(spark, report):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(report(spark, oracle.scale_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "website_pageviews" in plan and _raw_pageviews_by_session(plan) == []


def test_home_bounces_read_early_pageviews_to_pick_sessions(spark):
    plan = _plan(landing.bounce_rate(spark, oracle.scale_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(created_at), LessThan(created_at,2012-06-14T00:00" in plan


def test_pages_after_anchor_sends_pageviews_once(spark):
    """Both uses of the sessions' pageviews deal the same columns, so Spark sends these once."""
    plan = _plan(paths.pages_after_anchor(spark, oracle.scale_dir("sf0.01")))
    dealt = [re.sub(r"#\d+L?", "", line).strip(" :+-") for line in plan.splitlines()
             if re.search(r"Project .*pmod\(hash\(website_pageview_id", line)]
    assert len(dealt) == 2 and len(set(dealt)) == 1
