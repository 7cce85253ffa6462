"""Reports that look for structure: routes to an order, levels of traffic, people listed
twice, returning visitors and what they will order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio
from clickcart.operators.levels import level_starts
from clickcart.operators.names import plain_name, similar_names
from clickcart.operators.sequences import count_holders, frequent_sequences, session_page_paths
from clickcart.operators.visitors import VISITOR_DAYS_SCHEMA, rolling_visitors, visitor_days
from clickcart.plans.common import SESSION_ID, tables
from clickcart.plans.facts import job_dir
from clickcart.plans.insights import channel_group
from clickcart.streaming.sink import VersionedTable

ORDER_PLACED_PAGE = "/thank-you-for-your-order"
# A route is listed if one in so many buying sessions holds it.
ROUTE_SHARE = 100


def common_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes of two or more pages that at least 1% of buying sessions follow, and how often they end in an order.

    A session follows a route if it views the pages in that order, whatever it
    views in between. The routes are sent to all tasks: their number depends on
    how alike buying sessions are, not on how many there are.
    """
    t = tables(spark, data_dir)
    buying = t.orders.select(SESSION_ID).distinct()
    counted = F.when(F.col("pageview_url") != ORDER_PLACED_PAGE, F.col("website_pageview_id"))
    lengths = (t.pageviews.join(buying, SESSION_ID, "left_semi")
               .groupBy(SESSION_ID).agg(F.count_distinct(counted).alias("n")))
    # No longer sequence can be in 1% of the buying sessions, as fewer have so many views.
    sessions, most = lengths.agg(F.count("n"), F.expr(f"percentile_disc({1 - 1 / ROUTE_SHARE}) WITHIN GROUP (ORDER BY n)")).first()
    longest = int(most or 0) + 1
    paths = session_page_paths(t.pageviews.where(F.col("pageview_url") != ORDER_PLACED_PAGE), longest)
    alike = (paths.join(buying.withColumn("buys", F.lit(1)), SESSION_ID, "left")
             .groupBy("path").agg(F.count(F.lit(1)).alias("sessions"), F.count("buys").alias("buying")).checkpoint())
    bought = alike.where("buying > 0").select("path", F.explode(F.sequence(F.lit(1), "buying")))
    routes = frequent_sequences(bought, max(-(-sessions // ROUTE_SHARE), 1), longest).collect()
    listed = spark.createDataFrame([(i, " > ".join(r.pages), len(r.pages), r.held) for i, r in enumerate(routes)],
                                   "number bigint, route string, pages int, buying_sessions bigint")
    held = (alike.select("path", "sessions").mapInArrow(count_holders([r.pages for r in routes]), "number bigint, sessions bigint")
            .groupBy("number").agg(F.sum("sessions").alias("sessions")))
    return listed.join(held, "number").select("route", "pages", "buying_sessions", "sessions",
                                              ratio("buying_sessions", "sessions").alias("conversion_rate"))


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of dates between which a channel's daily sessions moved to a new level.

    One task splits one channel, which has a row for each date at most.
    """
    daily = (tables(spark, data_dir).sessions.groupBy(channel_group(), F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("sessions")))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        dates = pd.date_range(days["first"].iloc[0], days["last"].iloc[0])
        sessions = days.set_index(pd.to_datetime(days["day"]))["sessions"].reindex(dates, fill_value=0).to_numpy()
        starts = np.array(level_starts(np.log1p(sessions)))
        ends = np.append(starts[1:], len(dates))
        total = np.add.reduceat(sessions, starts)
        return pd.DataFrame({"channel_group": days["channel_group"].iloc[0], "starts_on": dates[starts].date,
                             "ends_on": dates[ends - 1].date, "sessions": total, "daily_sessions": total / (ends - starts)})

    return daily.join(F.broadcast(span)).groupBy("channel_group").applyInPandas(
        split, "channel_group string, starts_on date, ends_on date, sessions bigint, daily_sessions double")


def same_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customers, advisors and investors whose names differ by two characters at most.

    Many customers are namesakes, so two customers must share an email address too.
    """
    t = tables(spark, data_dir)

    def people(table: DataFrame, kind: str, *more: Column) -> DataFrame:
        who = F.struct(F.lit(kind).alias("type"), F.col(f"{kind}_id").alias("id"))
        return table.select(who.alias("who"), plain_name(F.concat_ws(" ", "first_name", "last_name")).alias("name"), *more)

    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email")
    customers = people(t.rental_customer, "customer", email)
    board = people(t.advisor, "advisor").unionByName(people(t.investor, "investor"))
    known = customers.where("email != ''")
    namesakes = (known.withColumnRenamed("who", "a").join(known.withColumnRenamed("who", "b").hint("merge"), ["email", "name"])
                 .where("a < b").select("a", "b", F.lit(0).alias("distance")))
    # Only addresses with several names are left to be compared by spelling.
    several = known.groupBy("email").agg(F.min("name").alias("least"), F.max("name").alias("most")).where("least != most")
    sharing = known.join(several.select("email"), "email", "left_semi")
    pairs = (similar_names(customers.drop("email").unionByName(board), board).unionByName(namesakes)
             .unionByName(similar_names(sharing, sharing, ["email"])))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance").distinct()
            .select(F.col("a.type").alias("type_a"), F.col("a.id").alias("id_a"),
                    F.col("b.type").alias("type_b"), F.col("b.id").alias("id_b"), "distance"))


VISITOR_WINDOW_DAYS = 28


def add_visitor_days(table: VersionedTable, sessions: DataFrame) -> None:
    """Add the dates of ``sessions``, which holds all sessions of these dates, to the written summaries."""
    table.merge_replace(visitor_days(sessions), ["session_date"], table.next_version())


def rolling_unique_visitors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions and estimated distinct visitors of the last 28 days, for every date.

    Writes a summary of each date, in place of any written before. Later dates
    are added by ``add_visitor_days`` from their own sessions alone.
    """
    table = VersionedTable(spark, f"{job_dir(spark, 'visitor_days', data_dir, out_dir)}/days", VISITOR_DAYS_SCHEMA)
    table.write(visitor_days(tables(spark, data_dir).sessions), table.latest() or 0)
    return rolling_visitors(table.read(), VISITOR_WINDOW_DAYS)


# Days that a forecast of orders covers, and how many such periods before it are learned from.
ORDER_DAYS, LEARNED_PERIODS = 90, 3
# A group's own rate of orders counts against that of all visitors as if these had so many visitors in it.
PRIOR_VISITORS = 20


def visitor_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders expected of each visitor in the next 90 days, and in the last 90 as a test.

    Visitors are grouped by days since their last visit, visits and orders. A
    group is expected to order as much as such visitors did in earlier periods
    of 90 days. The test learns only from rows before its period.
    """
    t = tables(spark, data_dir)
    visits = t.sessions.where("user_id is not null").select("user_id", SESSION_ID, F.to_date("created_at").alias("day"))
    last = t.sessions.agg(F.to_date(F.max("created_at"))).scalar()
    orders = t.orders.select(SESSION_ID, F.to_date("created_at").alias("day")).join(visits.drop("day"), SESSION_ID)
    events = (visits.select("user_id", "day", F.lit(1).alias("visit")).unionByName(orders.select("user_id", "day", F.lit(0).alias("visit")))
              .withColumn("ago", F.datediff(last, "day")))
    is_visit = F.col("visit") == 1

    def state(period: int) -> Column:
        """A visitor as known ``period`` periods before the last date, and the orders of the period after."""
        known, later = F.col("ago") >= period * ORDER_DAYS, F.col("ago") >= (period - 1) * ORDER_DAYS
        return F.struct(F.lit(period).alias("period"), F.count_if(known & is_visit).alias("visits"),
                        F.count_if(known & ~is_visit).alias("bought"), F.count_if(~known & later & ~is_visit).alias("next"),
                        (F.min(F.when(known & is_visit, F.col("ago"))) - period * ORDER_DAYS).alias("idle"))

    visitors = events.groupBy("user_id").agg(F.array(*(state(p) for p in range(LEARNED_PERIODS + 2))).alias("states"))
    group = [F.floor(F.log2(F.col("idle") + 1)).alias("idle"), F.least("visits", F.lit(4)).alias("visits"),
             F.least("bought", F.lit(2)).alias("bought")]

    # The forecast learns from the periods before the last date, its test from those one period earlier.
    forecasts = F.filter(F.array(F.lit(0), F.lit(1)), lambda f: (F.col("period") > f) & (F.col("period") <= f + LEARNED_PERIODS))
    learned = (visitors.select(F.inline("states")).where("visits > 0").groupBy("period", *group)
               .agg(F.count(F.lit(1)).alias("n"), F.sum("next").alias("orders"))
               .withColumn("period", F.explode(forecasts)).groupBy("period", "idle", "visits", "bought")
               .agg(F.sum("n").alias("n"), F.sum("orders").alias("orders")))
    of_all = Window.partitionBy("period")  # some hundred groups
    mean = F.sum("orders").over(of_all) / F.sum("n").over(of_all)
    rates = learned.select("period", "idle", "visits", "bought", mean.alias("mean"),
                           ((F.col("orders") + PRIOR_VISITORS * mean) / (F.col("n") + PRIOR_VISITORS)).alias("rate"))
    means = rates.groupBy("period").agg(F.max("mean").alias("mean"))
    now = (visitors.select("user_id", F.col("states")[1].next.alias("test_orders"), F.inline(F.slice("states", 1, 2)))
           .select("user_id", "test_orders", "period", *group)
           .join(rates.drop("mean"), ["period", "idle", "visits", "bought"], "left").join(means, "period", "left"))
    expected = F.when(F.col("visits") > 0, F.coalesce("rate", "mean", F.lit(0.0)))
    return now.groupBy("user_id").agg(
        F.max("test_orders").alias("test_orders"), F.max(F.when(F.col("period") == 1, expected)).alias("test_forecast"),
        F.max(F.when(F.col("period") == 0, expected)).alias("forecast"))
