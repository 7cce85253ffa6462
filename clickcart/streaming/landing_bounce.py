"""Bounce rate per landing page kept current from a pageview stream.

Pageviews may arrive late and more than once. Spark keeps three values per
session: its lowest pageview id, that pageview's URL (the landing page) and its
highest pageview id, which differs from the lowest once a second page was seen.
Replayed rows change nothing, and a late row with a lower id moves the session
to another landing page. The rows of a micro-batch are combined before they
are shuffled, so a session with a large share of all pageviews costs no more
than others.

A changed session leaves the landing page it counted for and joins the new one.
What it counted for is looked up in a log of changed sessions, of which now and
then one row per session is summed up; a replayed micro-batch looks up earlier
ones only. The differences are added to a versioned table of landing pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions.columns import ratio
from clickcart.sources.tables import read_table_stream
from clickcart.streaming.change_log import SUMMARY_EVERY, ChangeLog
from clickcart.streaming.sink import VersionedTable
from clickcart.streaming.start import start

SESSION_ID = "website_session_id"
RESULT_SCHEMA = "landing_page string, sessions bigint, bounced_sessions bigint"
LOG_SCHEMA = f"{SESSION_ID} bigint, landing_page string, bounced int, changed_in bigint"


def session_landings(pageviews: DataFrame) -> DataFrame:
    """Landing page of each session and whether it saw one page only (``bounced``, 1 or 0)."""
    page = F.col("website_pageview_id")
    return (pageviews.groupBy(SESSION_ID)
            .agg(F.min_by("pageview_url", page).alias("landing_page"),
                 (F.min(page) == F.max(page)).cast("int").alias("bounced")))


def newest(log: DataFrame) -> DataFrame:
    """The last change of each session."""
    return (log.groupBy(SESSION_ID).agg(F.max_by(F.struct("landing_page", "bounced", "changed_in"), "changed_in").alias("c"))
            .select(SESSION_ID, "c.*"))


def landing_changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Sessions and bounces that changed sessions add to and take from each landing page."""
    was = earlier.join(new.select(SESSION_ID), SESSION_ID, "left_semi")
    signed = [rows.select("landing_page", "bounced", F.lit(sign).alias("sign")) for rows, sign in ((new, 1), (was, -1))]
    return (signed[0].unionByName(signed[1]).groupBy("landing_page")
            .agg(F.sum("sign").alias("sessions"), F.sum(F.col("sign") * F.col("bounced")).alias("bounced_sessions")))


def run(spark: SparkSession, pageviews_path: str, out_dir: str,
        max_files_per_trigger: int | None = None, available_now: bool = True, every: int = SUMMARY_EVERY):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    table = VersionedTable(spark, f"{out_dir}/result", RESULT_SCHEMA)
    pageviews = read_table_stream(spark, pageviews_path, "website_pageviews", max_files_per_trigger)
    log = ChangeLog(spark, f"{out_dir}/sessions", LOG_SCHEMA, newest, every)

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.add(batch.withColumn("changed_in", F.lit(batch_id).cast("bigint")), batch_id)
        changes = landing_changes(log.changes(batch_id), log.read(before=batch_id))
        table.merge_add(changes, ["landing_page"], ["sessions", "bounced_sessions"], batch_id)

    return start(session_landings(pageviews), merge, out_dir, "update", available_now)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    t = VersionedTable(spark, f"{out_dir}/result", RESULT_SCHEMA).read()
    return t.select("landing_page", "sessions", "bounced_sessions",
                    ratio("bounced_sessions", "sessions").alias("bounce_rate"))
