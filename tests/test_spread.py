"""Joins of keys that hold few or very many rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcart.operators import spread


@pytest.fixture()
def rows(spark):
    """Key 7 holds more than BUSY_ROWS rows, a thousand other keys hold one each."""
    key = F.when(F.col("id") <= spread.BUSY_ROWS, 7).otherwise(F.col("id"))
    return spark.range(spread.BUSY_ROWS + 1001).select(key.alias("key"), "id")


def test_only_a_busy_key_is_repeated(spark, rows):
    parts = dict(rows.select("key").distinct().select("key", spread.key_parts(rows, "key")).collect())
    assert parts.pop(7) == spread.PARTS
    assert len(parts) == 1000 and set(parts.values()) == {1}


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_spread_join_equals_a_plain_join(spark, rows, how):
    few = spark.createDataFrame([(7,), (spread.BUSY_ROWS + 5,), (-1,), (None,)], "key bigint")
    totals = [F.count("*"), F.sum("id"), F.count_distinct("id")]
    spread_out = spread.spread_join(rows, few, "key", "id", how)
    assert spread_out.agg(*totals).first() == rows.join(few, "key", how).agg(*totals).first()
