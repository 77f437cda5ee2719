"""Least squares from aggregated normal equations.

One pass computes column means, a second the centred cross-products X'X and
X'y as plain sums (partial aggregation, one small row per task).  Only the
p×p system reaches the driver, where it is solved; p is the number of
features, never the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearFit:
    features: list[str]
    intercept: float
    coefficients: np.ndarray
    n: int
    rank: int

    @property
    def full_rank(self) -> bool:
        return self.rank == len(self.features)

    def predict(self) -> Column:
        """The fitted value as a column expression."""
        expr = F.lit(float(self.intercept))
        for name, b in zip(self.features, self.coefficients):
            expr = expr + F.col(name).cast("double") * F.lit(float(b))
        return expr


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str, weight: str | None = None) -> LinearFit:
    """Ordinary least squares with intercept over rows with no nulls.

    A rank-deficient design (for example one indicator per level of a
    category, all kept) gets the minimum-norm solution, so predictions are
    still the unique least-squares fit.
    """
    features = list(features)
    cols = [*features, label]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    means = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(means["_n"])
    p = len(features)
    if n == 0:
        return LinearFit(features, float("nan"), np.full(p, np.nan), 0, 0)
    mu = np.array([means[c] for c in cols], dtype=float)
    centred = rows.select(*[(F.col(c) - F.lit(float(m))).alias(c) for c, m in zip(cols, mu)])
    aggs = []
    for i in range(p + 1):
        for j in range(i, p + 1):
            aggs.append(F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"s_{i}_{j}"))
    s = centred.agg(*aggs).first()
    m = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            m[i, j] = m[j, i] = s[f"s_{i}_{j}"]
    xtx = m[:p, :p]
    xty = m[:p, p]
    scale = np.sqrt(np.maximum(np.diag(xtx), 0.0))
    scale[scale == 0] = 1.0
    xs = xtx / np.outer(scale, scale)
    rank = int(np.linalg.matrix_rank(xs, tol=1e-10 * max(1.0, float(np.abs(xs).max()))))
    beta = (np.linalg.pinv(xs, rcond=1e-12) @ (xty / scale)) / scale
    intercept = float(mu[p] - mu[:p] @ beta)
    return LinearFit(features, intercept, beta, n, rank)
