"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from clickcart.sources.tables import SCHEMAS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in SCHEMAS:
        path = table_path(data_dir, table)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, _key_part(v)) for v in row)


def _key_part(v):
    if isinstance(v, float):
        return f"{round(v, 6):.6f}"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.6f}"
    return repr(v)


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(spark_rows, duck_rows) -> tuple[bool, str]:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_equal(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs: spark {a} vs duckdb {b}"
    return True, ""


def compare(df, sql: str, data_dir: str) -> tuple[bool, str]:
    return compare_rows([tuple(r) for r in df.collect()], sql, data_dir)


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def compare_rows(spark_rows, sql: str, data_dir: str) -> tuple[bool, str]:
    con = duck(data_dir)
    try:
        duck_rows = con.execute(sql).fetchall()
    finally:
        con.close()
    return rows_match(spark_rows, duck_rows)


def duck_columns(sql: str, data_dir: str) -> list[str]:
    """Column names of a query's result, without running it over the data."""
    con = duck(data_dir)
    try:
        return [c[0] for c in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    finally:
        con.close()
