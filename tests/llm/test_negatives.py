"""Hard negatives, compared with the scores of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcart.llm import negatives
from clickcart.llm.negatives import cells_by_bound, hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, anchor_id string"


def by_all_scores(rows: list[tuple], every: int) -> set[tuple]:
    """The same result from a table of all scores; ids are unique."""
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    vectors = np.array([r[2] for r in rows])
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if labels[k] == labels[i] and k != i][:5]:
            window = [k for k in order if labels[k] != labels[i] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            found |= {(ids[i], ids[p], n, ids[k], scores[p], scores[k]) for n, k in enumerate(window[:10], 1)}
    return found


def mined(vectors, every: int) -> list[tuple]:
    found = hard_negatives(vectors, F.col("vec_id") % every == 0)
    return [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id",
                                           "positive_score", "negative_score").collect()]


@pytest.mark.parametrize("kind", ["spread", "copies", "one label", "few values"])
def test_same_negatives_as_by_all_scores(spark, monkeypatch, kind):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 400)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    pick = np.random.default_rng(5)
    vectors = np.floor(pick.normal(size=(1_500, 12)) * 50)
    if kind == "copies":
        vectors[::3] = vectors[0]
        vectors[1::3] = np.floor(vectors[1] + pick.normal(size=(500, 12)) * 3)
    if kind == "few values":
        vectors = np.sign(vectors)
    labels = pick.integers(0, 1 if kind == "one label" else 4, 1_500)
    rows = [(int(i) * 7, int(l), v.tolist(), "x") for i, (l, v) in enumerate(zip(labels, vectors))]
    found = mined(spark.createDataFrame(rows, SCHEMA), 25)
    assert len(found) == len(set(found))
    assert set(found) == by_all_scores(rows, 25)
    assert bool(found) == (kind != "one label")


def test_odd_rows_take_no_part(spark):
    good = [(0, 1, [3.0, 4.0], "x"), (1, 1, [3.0, 3.0], "x"), (2, 2, [1.0, 1.0], "x"), (3, 2, [2.0], "x"),
            (4, 2, [0.0, 2.5, 9.0], "x"), (5, 2, [], "x")]
    odd = [(None, 1, [3.0, 4.0], "x"), (6, None, [1.0, 1.0], "x"), (7, 2, None, "x"), (8, 2, [1.0, None], "x"),
           (9, 2, [float("nan"), 1.0], "x"), (10, 2, [float("inf"), 1.0], "x"), (2, 2, [1.5, 1.0], "x"),
           (0, 1, [3.0, 4.0], "x")]
    expected = [(0, 1, 1, 4, 21.0, 10.0), (0, 1, 2, 2, 21.0, 7.0)]
    assert sorted(mined(spark.createDataFrame(good + odd, SCHEMA), 100)) == expected
    assert mined(spark.createDataFrame(odd[:-1], SCHEMA), 100) == []
    assert mined(spark.createDataFrame([], SCHEMA), 100) == []


def test_cells_come_by_bound_and_once():
    pick = np.random.default_rng(3)
    lead, rest = pick.integers(0, 9, 6).astype(float), np.r_[pick.normal(size=8), -np.inf]
    cells = list(cells_by_bound(lead, rest))
    assert sorted((i, j) for _, i, j in cells) == [(i, j) for i in range(6) for j in range(9)]
    assert [b for b, _, _ in cells] == sorted((b for b, _, _ in cells), reverse=True)
    assert all(b == lead[i] + rest[j] for b, i, j in cells)
