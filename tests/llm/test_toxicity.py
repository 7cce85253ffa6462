from __future__ import annotations

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickcart.llm import toxicity


def best_segments(scores: list[int], start: int, end: int) -> list[tuple[int, int, int]]:
    """The best segment between two places (shortest, then first), and those on its sides."""
    every = [(-sum(scores[a:b + 1]), b - a, a) for a in range(start, end) for b in range(a, end)]
    total, length, a = min(every, default=(0, 0, 0))
    if total >= 0:
        return []
    b = a + length
    return best_segments(scores, start, a) + [(a, b, -total)] + best_segments(scores, b + 1, end)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 3, 5, 8, -7]), max_size=18))
def test_segments_are_all_maximal_ones(scores):
    hits = [(i, float(s)) for i, s in enumerate(scores) if s != -2]
    found = toxicity.maximal_segments(hits, -2.0)
    assert sum(s for *_, s in found) == sum(s for *_, s in best_segments(scores, 0, len(scores)))
    assert max((s for *_, s in found), default=0) == max((s for *_, s in best_segments(scores, 0, len(scores))), default=0)


def positions(scores: list[float], start: int, end: int) -> list[tuple[int, int]]:
    """Places of the best segment between two places, and of those on its sides."""
    if start == end:
        return []
    total, a, b = max((sum(scores[a:b + 1]), a, b) for a in range(start, end) for b in range(a, end))
    return positions(scores, start, a) + [(a, b)] + positions(scores, b + 1, end) if total > 0 else []


def test_segments_lie_where_a_search_of_all_finds_them():
    pick = random.Random(8)
    for _ in range(200):
        scores = [pick.choice([-2.0, -2.0, pick.uniform(-6, 9)]) for _ in range(pick.randint(0, 25))]
        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s != -2.0], -2.0)
        assert [(a, b) for a, b, _ in found] == positions(scores, 0, len(scores))


@pytest.mark.parametrize("gap", [1, 3, 7])
def test_a_million_hits_take_seconds(gap):
    hits = [(i * gap, 1.0 + i % 3) for i in range(1_000_000)]
    began = time.process_time()
    toxicity.maximal_segments(hits, -0.9)
    assert time.process_time() - began < 20


def test_held_out_documents(large_sample):
    documents, labels = large_sample
    even = F.col("doc_id") % 2 == 0
    model = toxicity.learn_toxic_words(documents, labels, even)
    scored = (documents.select("doc_id", toxicity.toxicity_score(model).alias("score"))
              .join(labels.where(~even), "doc_id").toPandas())
    assert ((scored.score >= 0.5) == (scored.toxic == 1)).mean() > 0.95


def test_passages_and_odd_rows(documents, spark):
    # Words in "nast" stand for insults in these made-up documents.
    plain = " ".join(f"w{i % 90}" for i in range(300))
    docs = documents([(i, f"{plain} v{i}" + (f" nasty nast{i}" if i % 2 else "")) for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxic_words(docs, labels)
    assert set(model.scores) == {"nasty", "nast-", "nasty-"}
    odd = documents([(1, None), (2, ""), (3, "x " * 50 + "Nasty, nasties nastier!" + " y" * 50)])
    rows = odd.select(toxicity.toxicity_score(model).alias("score"), toxicity.toxic_passages(model).alias("p")).collect()
    assert rows[0].score == rows[1].score < 0.5 < rows[2].score
    assert [(p.start, p.end) for p in rows[2].p] == [(50, 52)] and rows[0].p == []


def test_a_much_copied_text_leaves_other_toxic_words_their_scores(documents, spark):
    # "nasty" and "vilain" stand for insults of two languages in these made-up documents.
    plain = " ".join(f"w{i}" for i in range(90))
    insults = ["nasty"] * 30 + ["vilain"] * 30 + [""] * 60
    texts = [f"{plain} v{i} {insult}" for i, insult in enumerate(insults)] + [f"{plain} nasty"] * 1_000
    labels = spark.createDataFrame([(i, int("nasty" in t or "vilain" in t)) for i, t in enumerate(texts)], "doc_id bigint, toxic int")
    scores = toxicity.learn_toxic_words(documents(list(enumerate(texts))), labels).scores
    assert {"nasty", "vilain"} <= set(scores) and not any(w.startswith(("v1", "w")) for w in scores)


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(0, 1), (1, 1)], 2.5 / 3)])
def test_without_both_labels_every_score_is_their_share(documents, spark, labels, share):
    docs = documents([(0, "a"), (1, None)])
    model = toxicity.learn_toxic_words(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert [r[0] for r in docs.select(toxicity.toxicity_score(model)).collect()] == pytest.approx([share] * 2)
