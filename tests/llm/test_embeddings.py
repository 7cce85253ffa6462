from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcart.llm import embeddings


def brute_force(rows: list[tuple], least: float = 0.9) -> Counter:
    usable = [(i, np.array(v, dtype=float)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    near = {(p, q) for p, (_, x) in enumerate(usable) for q, (_, y) in enumerate(usable)
            if p != q and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= least}
    label = [i for i, _ in usable]
    changed = True
    while changed:
        changed = False
        for p, q in near:
            if label[q] < label[p]:
                label[p], changed = label[q], True
    links = Counter(p for p, _ in near)
    result = Counter((i, links[p], label[p]) for p, (i, _) in enumerate(usable))
    counted = Counter(i for i, _ in usable)
    for i, _ in rows:
        if counted[i]:
            counted[i] -= 1
        else:
            result[i, 0, i] += 1
    return result


@pytest.mark.parametrize("tile_rows", [4, 2_048])
def test_matches_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(3)
    rows = []
    for size, spread in ((1, 0), (1, 0), (30, 0.25), (12, 0.45), (9, 0.1), (6, 0.0)):
        centre = rng.normal(size=8)
        for _ in range(size):
            rows.append((len(rows), [float(x) for x in (centre + spread * rng.normal(size=8)).astype(np.float32)]))
    rows += [(100, None), (101, [0.0] * 8), (102, [1.0, None] + [0.0] * 6), (103, [float("nan")] * 8), (104, []),
             (105, [float("inf")] + [1.0] * 7), (106, [1.0, 2.0]), (107, [2.0, 4.0]), (None, [1.0] * 8),
             # Exactly at the least cosine of 0.6, and just below it.
             (108, [3.0, 4.0, 0.0]), (109, [1.0, 0.0, 0.0]), (110, [1.0, 0.0, 0.001])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("node", F.lit("mine"))
    for least in (0.9, 0.6):
        got = embeddings.near_vector_groups(vectors, least).collect()
        assert Counter(map(tuple, got)) == brute_force(rows, least)


def test_empty_and_unusable_tables(spark):
    kind = "vec_id bigint, embedding array<float>"
    assert embeddings.near_vector_groups(spark.createDataFrame([], kind)).count() == 0
    got = embeddings.near_vector_groups(spark.createDataFrame([(1, None), (1, None)], kind)).collect()
    assert [tuple(r) for r in got] == [(1, 0, 1)] * 2
