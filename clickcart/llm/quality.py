"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents gets a normal density over transformed text
statistics, with its covariance shrunk towards its diagonal. A document's score
comes from the difference of the two log-densities, whose Mahalanobis distances
use Cholesky factors computed once at fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.labels import TRAINING_ROWS, calibrated, labelled_sample
from clickcart.llm.text import batch_column, text_column, text_stats

# Pull of each class covariance towards its diagonal, and the floor of a variance.
SHRINKAGE = 0.2
LEAST_VARIANCE = 0.01


def transformed(stats: np.ndarray) -> np.ndarray:
    """Text counts (rows of TEXT_STATS) as statistics that are close to normal.

    Shares are logits with half a count added on each side, so that short texts
    give mild values and an empty text a defined one.
    """
    (words, chars, symbols, lines, dup_lines, repeats, distinct, upper, digits,
     marks) = np.asarray(stats, dtype=float).reshape(-1, 10).T

    def logit(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))

    return np.column_stack([
        np.log1p(words),
        np.log((chars + 5) / (words + 1)),
        logit(np.minimum(symbols, chars), chars),
        logit(repeats, words),
        logit(dup_lines, lines),
        logit(distinct, words),
        logit(upper, chars),
        logit(digits, chars),
        logit(marks, chars),
    ])


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: per class its mean, inverse Cholesky factor and log-determinant.

    ``slope`` and ``offset`` turn log-density differences into probabilities.
    With fewer than two rows of a class there is no density, and ``prior``, the
    share of label 1 among the training rows, is every document's score.
    """

    prior: float
    means: tuple[np.ndarray, ...] = ()
    factors: tuple[np.ndarray, ...] = ()
    log_dets: tuple[float, ...] = ()
    slope: float = 1.0
    offset: float = 0.0

    def log_ratio(self, x: np.ndarray) -> np.ndarray:
        density = [-0.5 * np.square((x - m) @ f.T).sum(axis=1) - d
                   for m, f, d in zip(self.means, self.factors, self.log_dets)]
        return density[1] - density[0]

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of text counts."""
        x = transformed(stats)
        if not self.means:
            return np.full(len(x), self.prior)
        z = np.clip(self.slope * self.log_ratio(x) + self.offset, -500, 500)
        return 1 / (1 + np.exp(-z))


def fit_discriminant(stats: np.ndarray, labels: np.ndarray,
                     shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both densities and calibrate their log-ratio on labelled text counts."""
    x, y = transformed(stats), np.asarray(labels, dtype=int)
    prior = float(y.mean()) if len(y) else 0.5
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        return Discriminant(prior)
    means, factors, log_dets = [], [], []
    for k in (0, 1):
        own = x[y == k]
        cov = np.cov(own.T)
        own_variance = np.diag(np.diag(cov)) + LEAST_VARIANCE * np.eye(x.shape[1])
        lower = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * own_variance
                                   + LEAST_VARIANCE * np.eye(x.shape[1]))
        means.append(own.mean(axis=0))
        factors.append(np.linalg.inv(lower))
        log_dets.append(float(np.log(np.diag(lower)).sum()))
    raw = Discriminant(prior, tuple(means), tuple(factors), tuple(log_dets))
    slope, offset = calibrated(raw.log_ratio(x), y)
    return Discriminant(prior, raw.means, raw.factors, raw.log_dets, slope, offset)


def learn_quality(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  max_rows: int = TRAINING_ROWS) -> Discriminant:
    """Fit the classifier on about ``max_rows`` labelled documents (see labelled_sample)."""
    sample = labelled_sample(documents, labels, "quality", learn_from, max_rows)
    rows = sample.select(text_column(lambda: text_stats, "array<bigint>").alias("stats"),
                         "label").collect()
    return fit_discriminant(np.array([r.stats for r in rows]), np.array([r.label for r in rows]))


def quality_score(model: Discriminant) -> Column:
    """Probability (0 to 1) that the document in column ``text`` is good.

    Null and empty texts are scored as texts without words.
    """
    def scorer():
        return lambda texts: model.score(np.array([text_stats(t) for t in texts]))

    return batch_column(scorer, "double", "text", empty=b"")


def keep_good(documents: DataFrame, model: Discriminant, least: float) -> DataFrame:
    """The documents that score at least ``least``, with the columns they came with."""
    scored = documents.select(F.struct("*").alias("row"), quality_score(model).alias("score"))
    return scored.where(F.col("score") >= least).select("row.*")
