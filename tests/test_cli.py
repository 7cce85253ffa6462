"""The command-line runner lists reports and writes a report's result."""

from __future__ import annotations

import os

import pytest

import oracle
from clickcart import __main__ as cli
from clickcart.plans import trends


def test_list_names_every_report(capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "trends.monthly_conversion_rate\t" in listed
    assert "streams.stream_landing_bounce\t" in listed


def test_run_writes_the_report(spark, scratch):
    data = oracle.scale_dir("sf0.01")
    assert cli.main(["run", "trends.monthly_volume", data, "--output", f"{scratch}/t"]) == 0
    written = sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect()))
    assert written == sorted(map(tuple, trends.monthly_volume(spark, data).collect()))


def test_unknown_report_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["run", "trends.no_such_report", "/nowhere"])


def test_out_dir_only_for_jobs_that_write(spark, scratch):
    data = oracle.scale_dir("sf0.01")
    with pytest.raises(SystemExit):
        cli.main(["run", "trends.monthly_volume", data, "--out-dir", scratch])
    assert cli.main(["run", "facts.daily_shop_kpis", data, "--out-dir", scratch]) == 0
    assert os.listdir(scratch)
