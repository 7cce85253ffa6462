"""The fact table that is updated from arriving rows equals one that is built anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from clickcart.plans import facts
from clickcart.plans.common import tables


BLOCK = 3_000_000_000_000


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.drop("block").collect()), key=lambda r: r[0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updates_equal_a_new_build(spark, scratch, scale, monkeypatch):
    t = tables(spark, oracle.scale_dir(scale))
    known = [t.sessions, t.pageviews, t.orders]
    parts = [F.pmod(F.xxhash64(df.columns[0]), F.lit(4)) for df in known]  # copies of a row arrive together
    out = f"{scratch}/facts"

    def upto(n):
        return [df.where(p <= n) for df, p in zip(known, parts)]

    facts.with_block(facts.session_facts(*upto(0)), BLOCK).write.partitionBy("block").parquet(f"{out}/table")
    for n in (1, 2):
        facts.update_session_facts(upto(n), [df.where(p == n) for df, p in zip(known, parts)], out, BLOCK)
    write = facts.write_blocks
    monkeypatch.setattr(facts, "write_blocks", lambda df, path: write(df.where("block % 2 = 0"), path))  # stops half-way
    last = [df.where(p == 3) for df, p in zip(known, parts)]
    facts.update_session_facts(known, last, out, BLOCK)
    monkeypatch.setattr(facts, "write_blocks", write)
    facts.update_session_facts(known, last, out, BLOCK)
    built = rows_of(facts.session_facts(*known))
    assert rows_of(spark.read.parquet(f"{out}/table").select(*facts.session_facts(*known).columns)) == built
    assert facts.update_session_facts(known, last, out, BLOCK).count() == 0
