"""Every read-only report on empty tables equals its DuckDB query.

Global reports must give one row of zero counts and NULLs, grouped reports no
rows, and none may fail for want of data.
"""

from __future__ import annotations

import importlib
import inspect
import tempfile

import pytest

import oracle
from clickcart.sources.tables import SCHEMAS, table_path

MODULES = ["trends", "channels", "landing", "funnels", "paths", "products", "retention",
           "rental", "board", "behaviour", "insights"]


def _reports():
    for module_name in MODULES:
        module = importlib.import_module(f"clickcart.plans.{module_name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn) and "out_dir" not in inspect.signature(fn).parameters:
                    yield module_name, attr[:-4].lower()


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, table))
    return folder


@pytest.mark.parametrize("module_name,name", list(_reports()))
def test_empty_tables(spark, empty_dir, module_name, name):
    module = importlib.import_module(f"clickcart.plans.{module_name}")
    df = getattr(module, name)(spark, empty_dir)
    ok, message = oracle.compare(df, getattr(module, f"{name.upper()}_SQL"), empty_dir)
    assert ok, message
