from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickcart.llm import lines

SPACES = " \t\n\v\f\r"
LAST = float("inf")


def brute_force(rows: list[tuple]) -> Counter:
    """Documents without the lines of earlier ones; null ids come last."""
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))

    first: dict[str, float] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), LAST), LAST if doc is None else doc)
    result: Counter = Counter()
    for doc, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or first[key(x)] == (LAST if doc is None else doc)]
        result[doc, "\n".join(kept), len(own), len(own) - len(kept)] += 1
    return result


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_matches_brute_force_however_lines_are_spread(spark, documents, partitions):
    rng = random.Random(partitions)
    common = [f"a line that repeats {i}" for i in range(6)] + ["short", "", "  A LINE that repeats 1\t", "é" * 10]
    rows = [(rng.choice([i, i, i, 7, None]), "\n".join(rng.choice(common) if rng.random() < 0.6 else f"line {rng.random()}"
                                                       for _ in range(rng.randint(0, 8)))) for i in range(120)]
    rows += [(200 + i, "one line found everywhere") for i in range(200)] + [(500, None), (501, ""), (500, None)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = lines.without_repeated_lines(documents(rows)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == brute_force(rows)


def test_columns_and_empty_tables(documents):
    docs = documents([(1, "text")]).withColumns({"_key": F.lit(1), "n_lines": F.lit("old"), "dropped": F.lit(2)})
    got = lines.without_repeated_lines(docs)
    assert sorted(got.columns) == sorted(docs.columns + ["n_dropped"])
    assert got.first().n_lines == 1 and got.first().dropped == 2
    assert lines.without_repeated_lines(documents([])).count() == 0
