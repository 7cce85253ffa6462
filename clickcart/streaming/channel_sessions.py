"""Daily new and repeat sessions per channel kept current from a session stream.

A plain streaming aggregation: Spark keeps one state row per (date, channel),
combines each micro-batch map-side before the shuffle, and emits the changed
groups in update mode. Each micro-batch's changed groups replace their rows in
a versioned result table, so the table always holds the counts over all rows
read so far and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.functions import channels as ch
from clickcart.sources.tables import read_table_stream
from clickcart.streaming.sink import VersionedTable
from clickcart.streaming.start import start

RESULT_SCHEMA = ("session_date date, channel_group string, new_sessions bigint, "
                 "repeat_sessions bigint")
KEYS = ["session_date", "channel_group"]


def daily_channel_counts(sessions: DataFrame) -> DataFrame:
    """New and repeat sessions per calendar date and channel (first match, paid social last)."""
    return (sessions.groupBy(F.to_date("created_at").alias("session_date"),
                             ch.first_match(ch.ORGANIC_FIRST_WITH_SOCIAL).alias("channel_group"))
            .agg(F.count_if(F.col("is_repeat_session") == 0).alias("new_sessions"),
                 F.count_if(F.col("is_repeat_session") == 1).alias("repeat_sessions")))


def run(spark: SparkSession, sessions_path: str, out_dir: str,
        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    table = VersionedTable(spark, f"{out_dir}/result", RESULT_SCHEMA)
    sessions = read_table_stream(spark, sessions_path, "website_sessions", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_replace(batch, KEYS, batch_id)

    return start(daily_channel_counts(sessions), merge, out_dir, "update", available_now)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{out_dir}/result", RESULT_SCHEMA).read()
