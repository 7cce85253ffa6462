"""Toxic passages by maximum-scoring segments of word log-odds.

A word's score is the log-odds of seeing it in toxic rather than other
documents, under a Dirichlet prior that follows the words' overall frequencies.
A word counts once per document, as its repetitions say little more, and so does
a text that several documents hold. As words inflect, their beginnings are scored
like words. Only words that stand out clearly keep a score, however clear others
are, and all others share one small negative score.

A linear scan finds every segment of a text whose total score cannot be raised by
extending or splitting it. By extreme-value theory the best segment of ``n``
unsuspicious words exceeds a total ``s`` with a chance that falls with
``s - log(n)``; this excess says which segments are significant, and a logistic
curve over the greatest one gives the document's score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import exp, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.labels import TRAINING_ROWS, calibrated, labelled_sample
from clickcart.llm.text import text_column

TOKEN = re.compile(r"\w+")

# Letters of the word beginnings that are scored; a beginning ends in BEGINNING.
BEGINNINGS = (4, 5, 6)
BEGINNING = "-"

# Weight of the prior as a share of all counts, the standard errors by which a
# word must stand out, and the number of words that shorter texts count as.
PRIOR_SHARE = 0.05
LEAST_DEVIATION = 3.0
SHORTEST = 50

PASSAGES = "array<struct<start: int, end: int, excess: double>>"


def forms(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(word[:n] + BEGINNING for n in BEGINNINGS if n <= len(word))]


@dataclass(frozen=True)
class ToxicWords:
    """Scores of the words and beginnings that stand out, of any other word, and the curve."""

    scores: dict[str, float]
    other: float
    slope: float = 1.0
    offset: float = 0.0

    def segments(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal segments as (first word, last word, excess), and the number of words."""
        words = TOKEN.findall(text.lower())
        known = {w: max((self.scores[f] for f in forms(w) if f in self.scores), default=None) for w in set(words)}
        hits = [(i, known[w]) for i, w in enumerate(words) if known[w] is not None]
        chance = log(max(len(words), SHORTEST))
        return [(a, b, s - chance) for a, b, s in maximal_segments(hits, self.other)], len(words)

    def excess(self, text: str) -> float:
        segments, n = self.segments(text)
        return max((s for _, _, s in segments), default=-log(max(n, SHORTEST)))

    def score(self, text: str) -> float:
        z = self.slope * self.excess(text) + self.offset
        return 1 / (1 + exp(-max(min(z, 500.0), -500.0)))


def maximal_segments(hits: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text, as (first place, last place, total).

    ``hits`` are the places with a score of their own, in order; every other
    place scores ``other``, which is negative. Each candidate keeps the running
    total before and after it, and which earlier one was the latest to begin
    lower. A new one joins those back to that candidate, unless it ended higher.
    Following these links passes over each candidate once, so the time grows in
    proportion to the hits.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in hits:
        total += other * (place - last - 1)
        last = place
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, lower = place, before, len(found) - 1
        while lower >= 0:
            if found[lower][2] >= low:
                lower = found[lower][4]
            elif found[lower][3] < total:
                start, _, low, _, before_it = found[lower]
                del found[lower:]
                lower = before_it
            else:
                break
        found.append((start, place, low, total, lower))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def learn_toxic_words(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                      max_rows: int = TRAINING_ROWS) -> ToxicWords:
    """Fit word scores and the curve on the distinct texts of about ``max_rows`` labelled documents.

    Without toxic or without other documents no word has a score, and every
    document gets the share of toxic texts (one half without labels).
    """
    sample = (labelled_sample(documents, labels, "toxic", learn_from, max_rows)
              .dropDuplicates(["label", "text"]).checkpoint())

    def all_forms(text: bytes) -> list[str]:
        words = set(TOKEN.findall(text.decode("utf-8", "replace").lower()))
        return sorted({f for w in words for f in forms(w)})

    tokens = text_column(lambda: all_forms, "array<string>")
    toxic, clean = (F.sum(F.when(F.col("label") == k, 1).otherwise(0)) for k in (1, 0))
    counts = (sample.select("label", tokens.alias("words")).select("label", F.explode("words").alias("word"))
              .groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean"))).checkpoint()
    n_toxic, n_clean = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                                  F.coalesce(F.sum("clean"), F.lit(0))).first()
    if not n_toxic or not n_clean:
        rows, bad = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        share = (bad + 0.5) / (rows + 1)
        return ToxicWords({}, -1.0, 0.0, log(share / (1 - share)))

    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    all_prior = PRIOR_SHARE * (n_toxic + n_clean)

    def log_odds(count: str, n: int) -> Column:
        own = F.col(count) + prior
        return F.log(own / (n + all_prior - own))

    deviation = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    scored = counts.withColumn("score", log_odds("toxic", n_toxic) - log_odds("clean", n_clean))
    words = scored.withColumn("z", F.col("score") / deviation).where(F.col("z") >= LEAST_DEVIATION).collect()
    # How much rarer all other words are in toxic documents: each one's small negative score.
    other = log((n_toxic - sum(w.toxic for w in words) + 1) / (n_toxic + 1)
                / ((n_clean - sum(w.clean for w in words) + 1) / (n_clean + 1)))
    raw = ToxicWords({w.word: w.score for w in words}, min(other, -1e-4))
    rows = sample.select("label", text_column(
        lambda: lambda text: raw.excess(text.decode("utf-8", "replace")), "double").alias("excess")).collect()
    slope, offset = calibrated(np.array([r.excess for r in rows]), np.array([r.label for r in rows]))
    return ToxicWords(raw.scores, raw.other, slope, offset)


def toxicity_score(model: ToxicWords) -> Column:
    """Probability (0 to 1) that column ``text`` is toxic; null texts count as empty."""
    return text_column(lambda: lambda text: model.score(text.decode("utf-8", "replace")), "double")


def toxic_passages(model: ToxicWords) -> Column:
    """Significant segments of column ``text``: first and last word (from 0) and excess over chance."""
    def find():
        return lambda text: [{"start": a, "end": b, "excess": s} for a, b, s in
                             model.segments(text.decode("utf-8", "replace"))[0] if s > 0]

    return text_column(find, PASSAGES)
