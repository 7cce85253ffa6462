"""Approximate distinct counts and quantiles with bounded error.

Both are mergeable sketches Spark keeps per partition and combines after the
shuffle (HyperLogLog++ for distinct counts, a Greenwald-Khanna style summary
for quantiles), so memory per group stays fixed however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd).cast("double")


def approx_quantiles(c: str | Column, probabilities: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """An array with one approximate quantile per probability."""
    value = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(value.cast("double"), list(probabilities), accuracy)
