from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickcart.llm import quality, rules
from clickcart.llm.labels import labelled_sample
from clickcart.llm.text import text_stats

SPACES = " \t\n\v\f\r"


def words_of(text: str) -> list[str]:
    for space in SPACES:
        text = text.replace(space, " ")
    return [w for w in text.split(" ") if w]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aab# \n\té漢\xa0", max_size=40))
def test_text_counts_match_their_definitions(text):
    words, lines = words_of(text), text.split("\n")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
    with_word = [line for line in lines if words_of(line)]
    got = text_stats(text.encode())
    assert got[:3] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
    assert got[4] == len(with_word) - len(set(with_word))
    assert got[5] == len(repeated)


def test_rules_find_planted_thresholds():
    rng = np.random.default_rng(1)
    rows = {"a": rng.random(3_000), "b": rng.random(3_000), "c": rng.random(3_000)}
    bad = ((rows["a"] > 0.7) & (rows["b"] < 0.4)) | (rows["c"] > 0.9)
    learned = rules.learn_rules(rows, bad)
    failed = np.zeros(3_000, dtype=bool)
    for rule in learned:
        failed |= rules.covered(rule, rows, 3_000)
    assert (failed == bad).mean() > 0.95
    assert rules.learn_rules(rows, np.zeros(3_000, dtype=bool)) == []


def test_rules_keep_good_and_drop_bad_documents(sample):
    documents, labels = sample
    even = F.col("doc_id") % 2 == 0
    learned = rules.learn_quality_rules(documents, labels.where(even))
    unseen = rules.apply_quality_rules(documents, learned).join(labels.where(~even), "doc_id").toPandas()
    assert learned
    assert unseen[unseen.quality == 1].failed_rule.isna().mean() > 0.97
    assert unseen[unseen.quality == 0].kept.mean() < 0.2


def test_rules_on_odd_rows(documents):
    empty = documents([]).select("doc_id", F.lit(1).alias("quality"))
    rows = documents([(1, None), (2, ""), (None, "word " * 60), (2, "")])
    assert rules.learn_quality_rules(rows, empty) == []
    got = rules.apply_quality_rules(rows.withColumn("stats", F.lit("mine")), []).collect()
    assert len(got) == 4
    assert all(r.base_failed and not r.kept for r in got)
    assert rules.apply_quality_rules(documents([]), []).count() == 0


def test_classifier_on_held_out_labels(sample):
    documents, labels = sample
    even = F.col("doc_id") % 2 == 0
    model = quality.learn_quality(documents, labels, even)
    scored = (documents.select("doc_id", quality.quality_score(model).alias("score"))
              .join(labels.where(~even), "doc_id").toPandas())
    assert ((scored.score >= 0.7) == (scored.quality == 1)).mean() > 0.95


def test_classifier_without_one_class_scores_the_share_of_labels(documents, spark):
    docs = documents([(i, f"some words {i}") for i in range(4)] + [(None, None)])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    model = quality.learn_quality(docs, labels)
    assert [r.s for r in docs.select(quality.quality_score(model).alias("s")).collect()] == [1.0] * 5
    assert quality.fit_discriminant(np.empty((0, 10)), np.empty(0)).score(np.zeros((1, 10))) == [0.5]


def test_filter_keeps_the_columns_it_was_given(documents):
    docs = documents([(1, "text"), (2, None)]).withColumn("_score_6", F.lit("mine"))
    kept = quality.keep_good(docs, quality.Discriminant(0.9), 0.7)
    assert kept.columns == docs.columns and kept.count() == 2
    assert quality.keep_good(docs, quality.Discriminant(0.5), 0.7).count() == 0


@pytest.mark.parametrize("most, least_rows, most_rows", [(100, 60, 140), (5_000, 1_000, 1_000)])
def test_training_sample_is_bounded_and_leaves_contradictions_out(documents, spark, most, least_rows, most_rows):
    docs = documents([(i, "x") for i in range(1_001)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(1_000)] + [(1_000, 0), (1_000, 1), (5, 1)],
                                   "doc_id bigint, quality int")
    assert least_rows <= labelled_sample(docs, labels, "quality", max_rows=most).count() <= most_rows
