"""The load jobs' own laws on the odd tables: clean ids are unique, the clean
table holds rows_written rows, and a rerun replaces every output with the same
content."""

from __future__ import annotations

from pyspark.sql import functions as F

import oracle
from clickcart.plans import loads
from clickcart.plans.facts import job_dir
from clickcart.sources.tables import key_column


def _snapshot(spark, out, table):
    clean = sorted(map(tuple, spark.read.parquet(f"{out}/clean/{table}").collect()), key=repr)
    quarantine = sorted(map(tuple, spark.read.parquet(f"{out}/quarantine/{table}").collect()),
                        key=repr)
    return clean, quarantine


def test_shop_load_laws_and_rerun(spark, scratch):
    data = oracle.scale_dir("odd")
    report = {r.table_name: r for r in loads.shop_table_load(spark, data, out_dir=scratch).collect()}
    out = job_dir(spark, "shop_table_load", data, scratch)
    first = {}
    for table, r in report.items():
        clean = spark.read.parquet(f"{out}/clean/{table}")
        key = key_column(table)
        assert clean.count() == r.rows_written
        assert clean.select(key).distinct().count() == r.rows_written
        assert clean.where(F.col(key).isNull()).count() == 0
        assert r.rows_written == r.rows_read - r.duplicate_rows - r.quarantined_rows
        first[table] = _snapshot(spark, out, table)
    again = {r.table_name: tuple(r) for r in
             loads.shop_table_load(spark, data, out_dir=scratch).collect()}
    assert again == {t: tuple(r) for t, r in report.items()}
    for table in report:
        assert _snapshot(spark, out, table) == first[table]
