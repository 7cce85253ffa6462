from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickcart.llm import near_duplicates as near
from clickcart.llm.graph import components


def common_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], max(row[j + 1], row[j], before + 1 if x == y else 0)
    return row[-1]


def groups_of(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14), st.integers(0, 20))
def test_banded_matches_are_exact_within_the_band(a, b, band):
    exact = common_length(a, b)
    got = near.matched_in_order(a, b, band)
    assert got == exact if len(a) + len(b) - 2 * exact <= band else got <= exact


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def test_groups_match_brute_force(documents):
    rng = random.Random(5)
    texts = []
    for size in (1, 2, 3, 40, 5, 2):  # made-up families of copies with few to many edits
        base = [f"w{rng.random()}" for _ in range(rng.choice([30, 90, 200]))]
        texts += [" ".join(edited(rng, base, rng.randint(0, 4))) for _ in range(size)]
    texts += ["one two", "One  TWO", "one two three", "same " * 40, "same " * 39, "", None]
    rng.shuffle(texts)
    expected_links = []
    words = {i: Counter(near.shingles_of(t)) for i, t in enumerate(texts) if t}
    for a in words:
        for b in words:
            both = (words[a] & words[b]).total()
            if a < b and both >= 0.8 * (words[a].total() + words[b].total() - both):
                expected_links.append((a, b))
    got = {r.doc_id: r.group_id for r in near.near_duplicate_groups(documents(list(enumerate(texts)))).collect()}
    assert got == groups_of(expected_links, list(range(len(texts))))


def test_links_that_only_lie_between_members_are_found(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_ROWS", 3)  # several blocks in a small bucket
    texts = spark.createDataFrame([(i, *near.sketch(" ".join(map(str, range(i // 2, 100 + i // 2))).encode())[1:])
                                   for i in range(12)], "node bigint, size int, sketches array<bigint>, histogram binary")
    entries = texts.select("node", F.lit(1).cast("bigint").alias("bucket"))
    groups = spark.createDataFrame([(i, 0) for i in range(6)], "node bigint, component bigint")
    pairs = {tuple(r) for r in near.missing_pairs(texts, entries, groups, True).collect()}
    few = [tuple(r) for r in near.missing_pairs(texts, entries, groups, False).collect()]

    def group(i: int) -> int:
        return 0 if i < 6 else i

    close = {(a, b) for a in range(12) for b in range(a + 1, 12)
             if group(a) != group(b) and b // 2 - a // 2 <= 5}
    assert close <= pairs
    assert all(group(a) != group(b) for a, b in pairs)
    assert set(few) <= pairs
    assert set(groups_of(few + [(0, i) for i in range(6)], list(range(12))).values()) == {0}


def test_one_row_of_each_group_stays(documents):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents([(4, text), (2, text + " end"), (9, text), (5, None), (6, ""), (None, text), (7, "other words"),
                      (7, "other words"), (7, "different")])
    kept = near.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 5, 6, 7]
    assert near.without_near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in range(8, 40)] + [(1, 2), (2, 1), (50, 50)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == groups_of(links, sorted({n for link in links for n in link}))
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
