"""Feature scaling and projection: min-max, z-score (population deviation), principal components.

Statistics come from one aggregate over the fitting rows; applying them is one
projection, so a scaler fitted on a training split can be applied to any other split.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of


def min_max_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.struct(F.min(col_of(c).cast("double")).alias("lo"),
                            F.max(col_of(c).cast("double")).alias("hi")).alias(f"_{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: (row[f"_{i}"]["lo"], row[f"_{i}"]["hi"]) for i, c in enumerate(columns)}


def _min_max(column: str, lo: float | None, hi: float | None, low: float = 0.0, high: float = 1.0) -> Column:
    x = col_of(column).cast("double")
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(float(low)))
    return F.lit(float(low)) + (x - F.lit(lo)) * F.lit((high - low) / (hi - lo))


def min_max_scale(df: DataFrame, omit: Sequence[str] = (), low: float = 0.0, high: float = 1.0,
                  fit_on: DataFrame | None = None) -> DataFrame:
    """Rescale every column not in ``omit`` to [low, high] by its own minimum and maximum;
    a constant column gives ``low``. Scaled columns become double; column order is kept."""
    columns = [c for c in df.columns if c not in omit]
    stats = min_max_stats(fit_on if fit_on is not None else df, columns)
    out = []
    for c in df.columns:
        if c in omit:
            out.append(col_of(c))
            continue
        out.append(_min_max(c, *stats[c], low, high).alias(c))
    return df.select(*out)


class Standardizer:
    """Z-scores with the mean and *population* standard deviation of the fitting rows;
    a zero deviation divides by 1."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        self.means: dict[str, float] = {}
        self.scales: dict[str, float] = {}

    def fit(self, df: DataFrame) -> "Standardizer":
        row = df.agg(*[F.struct(F.avg(col_of(c).cast("double")).alias("m"),
                                F.stddev_pop(col_of(c).cast("double")).alias("s")).alias(f"_{i}")
                       for i, c in enumerate(self.columns)]).first()
        for i, c in enumerate(self.columns):
            m, s = row[f"_{i}"]["m"], row[f"_{i}"]["s"]
            self.means[c] = 0.0 if m is None else float(m)
            self.scales[c] = 1.0 if (s is None or s == 0.0) else float(s)
        return self

    def expressions(self) -> list:
        return [((col_of(c).cast("double") - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(c)
                for c in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        scaled = {c: e for c, e in zip(self.columns, self.expressions())}
        return df.select(*[scaled.get(c, col_of(c)) for c in df.columns])


def covariance(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Column means, population covariance and row count, from one distributed pass of
    per-partition cross-products (the driver receives d x d numbers, not rows)."""
    from seasoncast.operators.linear import moments
    n, sums, cross = moments(df, list(columns))
    if n == 0:
        d = len(columns)
        return np.zeros(d), np.zeros((d, d)), 0
    mean = sums / n
    cov = cross / n - np.outer(mean, mean)
    return mean, cov, n


def projections(df: DataFrame, columns: Sequence[str], components: int = 2, scale_first: bool = True) -> list[Column]:
    """The top principal components of ``df`` as expressions, which hold for any rows with the same columns.

    Columns are first min-max scaled to [0, 1] (when ``scale_first``), then centred by
    their means; components are eigenvectors of the population covariance with the
    largest eigenvalues, each made to have its largest-magnitude loading positive.
    """
    cols = list(columns)
    stats = min_max_stats(df, cols) if scale_first else {}
    scaled = {c: _min_max(c, *stats[c]) if scale_first else col_of(c).cast("double") for c in cols}
    mean, cov, _ = covariance(df.select(*(x.alias(c) for c, x in scaled.items())), cols)
    values, vectors = np.linalg.eigh(cov)
    out = []
    for j in np.argsort(values)[::-1][:components]:
        v = vectors[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        expr = F.lit(0.0)
        for c, m, w in zip(cols, mean, v):
            if w != 0.0:
                expr = expr + (scaled[c] - F.lit(float(m))) * F.lit(float(w))
        out.append(expr)
    return out


def pca(df: DataFrame, key: str, columns: Sequence[str], components: int = 2,
        scale_first: bool = True) -> DataFrame:
    """Rows projected onto their own top principal components, as ``d0``, ``d1``, ..."""
    return df.select(col_of(key), *(x.alias(f"d{i}") for i, x in enumerate(projections(df, columns, components, scale_first))))
