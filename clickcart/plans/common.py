"""Helpers shared by the bound reports: table access, grains and report outputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from clickcart.functions.columns import month_of, quarter_of, year_of
from clickcart.sources.tables import Tables

SESSION_ID = "website_session_id"

# Setting that names the folder report outputs are written under. When it is
# not set, outputs go below the cluster's shared checkpoint folder.
OUTPUT_DIR_CONF = "spark.clickcart.output.dir"

# Independent Spark jobs a job submits at once from driver threads.
CONCURRENT_JOBS = 8

T = TypeVar("T")


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def month_grain(ts: str = "created_at"):
    return [year_of(ts).alias("yr"), month_of(ts).alias("mo")]


def quarter_grain(ts: str = "created_at"):
    return [year_of(ts).alias("yr"), quarter_of(ts).alias("qtr")]


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder that written reports, clean tables and stream state go under.

    An explicit ``out_dir`` wins; otherwise ``spark.clickcart.output.dir``;
    otherwise a ``clickcart`` folder inside ``spark.checkpoint.dir``, the
    shared folder a cluster names for durable intermediate data. In local mode
    the session's warehouse directory can stand in for it. On a cluster that
    directory may be each machine's own, so the job stops there instead.
    """
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return f"{checkpoint.rstrip('/')}/clickcart"
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/clickcart"


def write_report(df: DataFrame, root: str, name: str) -> str:
    """Write a report as Parquet, replacing any earlier output of the same name."""
    path = f"{root}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def run_concurrently(jobs: Iterable[Callable[[], T]], limit: int = CONCURRENT_JOBS) -> list[T]:
    """Run independent Spark jobs from driver threads; results keep the input order.

    Spark's scheduler accepts jobs from several threads and runs their tasks
    side by side, so many small jobs no longer wait for each other's last
    straggling task. The first failure is raised once all jobs have stopped.
    """
    jobs = list(jobs)
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(limit, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [f.result() for f in futures]
