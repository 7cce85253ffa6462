"""Jobs that stop half-way leave the right result when they are run again."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

import oracle
from clickcart.plans import loads, streams
from clickcart.plans.facts import job_dir
from clickcart.sources import loading
from clickcart.sources.tables import key_column
from clickcart.streaming import abandoned_carts
from clickcart.streaming.sink import VersionedTable


@pytest.mark.parametrize("name", ["stream_landing_bounce", "stream_monthly_conversion",
                                  "stream_daily_channel_sessions", "stream_abandoned_carts"])
def test_a_stream_stopped_between_writing_and_committing_resumes(spark, scratch, made_dir, monkeypatch, name):
    report, write = getattr(streams, name), VersionedTable.write
    monkeypatch.setattr(abandoned_carts.run, "__defaults__", (None, True, 1))  # a summary after each micro-batch

    def write_and_stop(self, df, version):
        write(self, df, version)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(VersionedTable, "write", write_and_stop)
    with pytest.raises(StreamingQueryException):
        report(spark, made_dir, out_dir=scratch)
    monkeypatch.setattr(VersionedTable, "write", write)
    rows = [tuple(r) for r in report(spark, made_dir, out_dir=scratch).collect()]
    ok, message = oracle.compare_rows(rows, getattr(streams, f"{name.upper()}_SQL"), made_dir)
    assert rows and ok, message


@pytest.mark.parametrize("job, required", [("shop_table_load", loading.SHOP_REQUIRED),
                                           ("rental_table_load", loading.RENTAL_REQUIRED)])
def test_a_load_stopped_after_some_tables_is_completed(spark, scratch, job, required):
    data = oracle.scale_dir("odd")
    whole = {r.table_name: r for r in getattr(loads, job)(spark, data, out_dir=f"{scratch}/whole").collect()}
    out = job_dir(spark, job, data, f"{scratch}/stopped")
    first, second = list(required)[:2]
    loading.load_table(spark, data, first, out, required[first])
    # The second table stopped after its staging step, with rows of another table left behind.
    loading.read_table(spark, data, first).write.parquet(f"{out}/staging/{second}")
    again = {r.table_name: r for r in getattr(loads, job)(spark, data, out_dir=f"{scratch}/stopped").collect()}
    assert again == whole
    for table, r in again.items():
        clean, quarantine = (spark.read.parquet(f"{out}/{kind}/{table}") for kind in ("clean", "quarantine"))
        assert clean.count() == clean.select(key_column(table)).distinct().count() == r.rows_written
        assert quarantine.count() == r.quarantined_rows
        assert quarantine.where("reason is null or table_name is null").isEmpty()
