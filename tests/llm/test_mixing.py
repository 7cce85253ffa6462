from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickcart.llm import mixing


def shared_by_weight(sizes: dict) -> dict:
    """Targets worked out by handing the excess on again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    left, open_sources = float(sum(sizes.values())), [s for s in order if sizes[s]]
    while left > 1e-9 and open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        left = 0.0
        for s in open_sources:
            target[s] += unit * weight[s]
            left += max(0.0, target[s] - 3 * sizes[s])
            target[s] = min(target[s], 3 * sizes[s])
        open_sources = [s for s in open_sources if target[s] < 3 * sizes[s]]
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1_000, "c": 1_000}, {"a": 1, "b": 1, "c": 5_000, None: 40}, {"x": 7}, {"é": 3, "z": 9, "Z": 500},
    {"a": 0, "b": 0}, {"a": 0, "b": 6, "c": 30, "d": 1},
])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(shared_by_weight(sizes))


def test_mix_comes_near_its_targets_and_reruns_agree(documents):
    rows = [(i, "word " * (1 + i * 37 % 400), "abcd"[i % 4 if i % 3 else 0]) for i in range(4_000)]
    docs = documents(rows + [(9_000, None, "a"), (9_001, "", None), (None, "some words", "a"), (None, "some words", "a")])
    counted = mixing.with_copies(docs).collect()
    again = mixing.with_copies(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.copies) for r in counted) == Counter((r.doc_id, r.copies) for r in again)
    taken: dict = defaultdict(int)
    for r in counted:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for r in counted:
        assert taken[r.source] == pytest.approx(r.target, rel=0.02, abs=1)
    assert len(counted) == len(rows) + 4
    assert mixing.mixed(docs).count() == sum(r.copies for r in counted)


def test_columns_and_empty_tables(documents):
    docs = documents([(1, "a b"), (2, "c")]).withColumns({"row": F.lit(1), "col": F.lit(2), "size": F.lit("mine")})
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(documents([])).count() == 0
    assert {r["size"] for r in mixing.with_copies(docs).collect()} == {1, 2}


def test_word_count(documents):
    docs = documents([(1, " a\tb c\n"), (2, None), (3, ""), (4, "\x0b")])
    assert [r[0] for r in docs.select(mixing.word_count()).collect()] == [2, 0, 0, 0]
