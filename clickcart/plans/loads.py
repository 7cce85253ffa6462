"""Loading jobs: raw shop and rental tables into clean tables plus a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcart.plans.facts import job_dir
from clickcart.sources.loading import (RENTAL_REQUIRED, SHOP_REQUIRED, load_rental_tables,
                                       load_shop_tables)
from clickcart.sources.tables import key_column


def shop_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the five shop tables; returns rows read, duplicates, quarantined and written."""
    return load_shop_tables(spark, data_dir, job_dir(spark, "shop_table_load", data_dir, out_dir))


def rental_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven rental tables; returns rows read, duplicates, quarantined and written."""
    return load_rental_tables(spark, data_dir,
                              job_dir(spark, "rental_table_load", data_dir, out_dir))


def _load_counts_sql(required) -> str:
    parts = []
    for table, cols in required.items():
        key = key_column(table)
        bad = " OR ".join([f"d.{key} IS NULL", *[f"d.{c} IS NULL" for c in cols], "v.versions > 1"])
        parts.append(f"""
SELECT '{table}' AS table_name, SUM(copies) AS rows_read,
       SUM(CASE WHEN NOT bad THEN copies - 1 ELSE 0 END) AS duplicate_rows,
       SUM(CASE WHEN bad THEN copies ELSE 0 END) AS quarantined_rows,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_written
FROM (SELECT d.copies, ({bad}) AS bad
      FROM (SELECT *, COUNT(*) AS copies FROM {table} GROUP BY ALL) d
      LEFT JOIN (SELECT {key}, COUNT(*) AS versions
                 FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL GROUP BY 1) v
        ON v.{key} = d.{key}) c""")
    return "\nUNION ALL".join(parts) + "\n"


SHOP_TABLE_LOAD_SQL = _load_counts_sql(SHOP_REQUIRED)
RENTAL_TABLE_LOAD_SQL = _load_counts_sql(RENTAL_REQUIRED)
