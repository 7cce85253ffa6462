"""Run a report from the command line, for schedulers and ``spark-submit``.

    python -m clickcart list
    python -m clickcart run trends.monthly_conversion_rate s3://bucket/shop --output s3://bucket/out/t1
    python -m clickcart run reviews.seasonality_review s3://bucket/shop --out-dir s3://bucket/reviews --show 20

A report is named ``<module>.<function>`` after its place in ``clickcart.plans``.
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are whatever ``spark-submit`` or the environment provides.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["trends", "channels", "landing", "funnels", "paths", "products", "retention",
                "approx", "rental", "board", "behaviour", "audits", "facts", "loads", "streams", "reviews"]


def reports() -> dict[str, str]:
    """``module.function`` -> first docstring line, for every function of (spark, data_dir)."""
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"clickcart.plans.{module_name}")
        for name, fn in sorted(vars(module).items()):
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[f"{module_name}.{name}"] = (inspect.getdoc(fn) or "").split("\n")[0]
    return found


def resolve(report: str):
    module_name, _, name = report.partition(".")
    if module_name not in PLAN_MODULES or not name:
        raise SystemExit(f"unknown report {report!r}; see 'python -m clickcart list'")
    fn = getattr(importlib.import_module(f"clickcart.plans.{module_name}"), name, None)
    if not inspect.isfunction(fn):
        raise SystemExit(f"unknown report {report!r}; see 'python -m clickcart list'")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickcart")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports")
    run = commands.add_parser("run", help="run one report")
    run.add_argument("report", help="module.function, e.g. trends.monthly_conversion_rate")
    run.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    run.add_argument("--output", help="write the result here as Parquet, replacing it")
    run.add_argument("--out-dir", help="folder for jobs that write tables, state or reports")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, summary in reports().items():
            print(f"{name}\t{summary}")
        return 0

    from pyspark.sql import SparkSession

    fn = resolve(args.report)
    spark = SparkSession.builder.appName(f"clickcart {args.report}").getOrCreate()
    kwargs = {}
    if args.out_dir:
        if "out_dir" not in inspect.signature(fn).parameters:
            raise SystemExit(f"{args.report} writes nothing, so it takes no --out-dir")
        kwargs["out_dir"] = args.out_dir
    df = fn(spark, args.data_dir, **kwargs)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
