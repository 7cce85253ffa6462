"""Bounded samples of labelled documents, and what models fitted on them share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a model is fitted on, about; documents beyond it are scored, not learned from.
TRAINING_ROWS = 20_000


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold a document belongs to: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    learn_from: Column | None = None,
                    max_rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``max_rows`` documents (all, if fewer are labelled) with their 0/1 ``label``.

    The sample is picked by a hash of the id, so reruns agree. Ids labelled in
    contradiction, null ids and null labels are left out. ``learn_from`` is a
    condition on ``doc_id`` that training rows must meet. The result holds
    ``text`` and ``label``; the sampled labels are broadcast, which ``max_rows``
    bounds.
    """
    clean = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null")
    if learn_from is not None:
        clean = clean.where(learn_from)
    clean = (clean.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("high"))
             .where("label = high and label in (0, 1)").drop("high"))
    share = max_rows / max(clean.count(), 1)
    if share < 1:
        clean = clean.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003))
    return documents.select("doc_id", "text").join(F.broadcast(clean), "doc_id").select("text", "label")


def calibrated(z: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a ridge logistic regression of ``y`` on ``z``, by Newton steps."""
    spread = max(float(np.median(np.abs(z))), 1e-9)
    design = np.column_stack([np.clip(z / spread, -10, 10), np.ones(len(z))])
    weights, ridge = np.zeros(2), np.diag([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ weights))
        curve = (design * (p * (1 - p))[:, None]).T @ design + ridge + 1e-9 * np.eye(2)
        move = np.linalg.solve(curve, design.T @ (y - p) - ridge @ weights)
        weights = weights + np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-8:
            break
    return max(float(weights[0]), 0.0) / spread, float(weights[1])
