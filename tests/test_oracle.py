"""Every report with its own SQL statement matches DuckDB over the same tables.

Reports and their SQL are discovered from the plan modules: a constant
``NAME_SQL`` belongs to the function ``name`` beside it. Jobs that write
outputs get a fresh folder per test.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

import oracle

PLAN_MODULES = ["trends", "channels", "landing", "funnels", "paths", "products", "retention",
                "rental", "board", "behaviour", "insights", "audits", "facts", "loads", "streams", "reviews"]


def _cases():
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"clickcart.plans.{module_name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(module, name, None)):
                    yield module_name, name


CASES = list(_cases())


def _run(spark, module_name, name, data_dir, scratch):
    module = importlib.import_module(f"clickcart.plans.{module_name}")
    fn = getattr(module, name)
    if "out_dir" in inspect.signature(fn).parameters:
        return fn(spark, data_dir, out_dir=scratch)
    return fn(spark, data_dir)


def test_every_report_is_covered():
    assert len(CASES) >= 105


@pytest.mark.parametrize("module_name,name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "made"])
def test_matches_its_sql(spark, scratch, made_dir, module_name, name, scale):
    data_dir = made_dir if scale == "made" else oracle.scale_dir(scale)
    module = importlib.import_module(f"clickcart.plans.{module_name}")
    df = _run(spark, module_name, name, data_dir, scratch)
    rows = [tuple(r) for r in df.collect()]
    ok, message = oracle.compare_rows(rows, getattr(module, f"{name.upper()}_SQL"), data_dir)
    assert ok, message
    assert df.columns == oracle.duck_columns(getattr(module, f"{name.upper()}_SQL"), data_dir)
    if scale in ("sf0.01", "made"):
        # No empty passes: rows that are not only zeros and NULLs.
        assert rows
        assert any(v not in (None, 0, 0.0) for r in rows for v in r)
