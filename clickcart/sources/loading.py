"""Load raw tables with their declared schemas into clean tables plus a quarantine.

For every table:

* exact copies of a row are kept once;
* a row is invalid when its id (first column) is NULL, when a required
  column (``created_at`` for the shop tables) is NULL, or when another row has
  the same id but differs in any column -- then every version of that id is
  invalid, since there is no telling which one is right;
* rows that only name an unknown parent stay valid.

The classification is one aggregation per id, which folds copies before the
shuffle and compares the least with the greatest row of an id. Its rows are
written once to a staging folder, which cuts the lineage; the clean table and the
counts are read from there. The quarantine holds every invalid input row as it
came, found by joining the invalid ids, which are few, with the input. Every
output is replaced, never appended, so rerunning a load -- also after a stop
half-way -- leaves the same outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.sources.tables import RENTAL_SCHEMAS, SHOP_SCHEMAS, key_column, read_table

REPORT_SCHEMA = ("table_name string, rows_read bigint, duplicate_rows bigint, "
                 "quarantined_rows bigint, rows_written bigint")

# Columns that must be present for a row to be usable, besides the id.
SHOP_REQUIRED = {table: ["created_at"] for table in SHOP_SCHEMAS}
RENTAL_REQUIRED: dict[str, list[str]] = {table: [] for table in RENTAL_SCHEMAS}


def classify(raw: DataFrame, key: str, required: Sequence[str] = ()) -> DataFrame:
    """One row per id: a ``row`` of it, the number of ``copies`` and the ``reason`` it is
    invalid for (NULL for valid ids)."""
    row = F.struct(*raw.columns)
    ids = raw.groupBy(F.col(key).alias("id")).agg(
        F.min(row).alias("row"), F.max(row).alias("_other"), F.count("*").alias("copies"))
    reason = (F.when(F.col("id").isNull(), f"null {key}")
              .when(F.col("row") != F.col("_other"), f"conflicting rows for one {key}"))
    for c in required:
        reason = reason.when(F.col(f"row.{c}").isNull(), f"null {c}")
    return ids.select("id", "row", "copies", reason.alias("reason"))


def load_table(spark: SparkSession, data_dir: str, table: str, out_dir: str,
               required: Sequence[str] = ()) -> dict:
    """Classify, stage and write one table; returns its counts."""
    raw, key = read_table(spark, data_dir, table), key_column(table)
    staging = f"{out_dir}/staging/{table}"
    classify(raw, key, required).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    valid = F.col("reason").isNull()
    staged.where(valid).select("row.*").write.mode("overwrite").parquet(f"{out_dir}/clean/{table}")
    invalid = staged.where(~valid).select("id", "reason")
    (raw.join(invalid, raw[key].eqNullSafe(invalid["id"]))
     .select(F.lit(table).alias("table_name"), "reason", *(raw[c] for c in raw.columns))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table}"))
    counts = staged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.when(valid, F.col("copies") - 1)), F.lit(0)).alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(~valid, F.col("copies"))), F.lit(0)).alias("quarantined_rows"),
        F.count_if(valid).alias("rows_written"),
    ).first()
    return {"table_name": table, **counts.asDict()}


def load_tables(spark: SparkSession, data_dir: str, out_dir: str,
                required: Mapping[str, Sequence[str]]) -> DataFrame:
    """Load each table of ``required`` and write a per-table count report."""
    # Tables load independently, so their jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(required)))) as pool:
        futures = [pool.submit(load_table, spark, data_dir, table, out_dir, cols)
                   for table, cols in required.items()]
    rows = [f.result() for f in futures]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    report.write.mode("overwrite").parquet(f"{out_dir}/load_report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/load_report")


def load_shop_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return load_tables(spark, data_dir, out_dir, SHOP_REQUIRED)


def load_rental_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return load_tables(spark, data_dir, out_dir, RENTAL_REQUIRED)
