"""Linear regression from sufficient statistics: mean baseline, ridge and lasso.

One distributed pass computes, per fold, the row count, column sums and the cross-
product matrix of [features, label] (each partition multiplies its own rows with NumPy
in an Arrow batch; Spark sums the partial results by (fold, entry)). Training on "all
folds but f" is then total minus fold f, so every fold's fit and the final refit come
from the same pass. The driver receives O(folds x d^2) numbers, never rows, and solves
exactly: ridge by a linear solve, lasso by coordinate descent on the covariance.
Scoring is a plain column expression, so it stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of

ALL_ROWS = -1


def _column_means(df: DataFrame, columns: list[str]) -> np.ndarray:
    row = df.agg(*[F.avg(col_of(c).cast("double")).alias(f"_{i}") for i, c in enumerate(columns)]).first()
    return np.array([0.0 if row[f"_{i}"] is None else float(row[f"_{i}"]) for i in range(len(columns))])


def grouped_moments(df: DataFrame, columns: list[str], group: str | None = None,
                    shift: np.ndarray | None = None) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per group value: (rows, sums, cross-products) of ``columns`` minus ``shift``."""
    d = len(columns)
    shift = np.zeros(d) if shift is None else np.asarray(shift, dtype=float)
    gcol = col_of(group).cast("int") if group else F.lit(ALL_ROWS)
    data = df.select(gcol.alias("_g"), *[F.coalesce(col_of(c).cast("double"), F.lit(0.0)).alias(f"_{i}")
                                         for i, c in enumerate(columns)])

    def partial(batches):
        acc: dict[int, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            g = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.column_stack([batch.column(i + 1).to_numpy(zero_copy_only=False) for i in range(d)]) - shift
            for value in np.unique(g):
                xs = x[g == value]
                cur = acc.setdefault(int(value), [0, np.zeros(d), np.zeros((d, d))])
                cur[0] += xs.shape[0]
                cur[1] += xs.sum(axis=0)
                cur[2] += xs.T @ xs
        for value, (n, s, c) in acc.items():
            flat = np.concatenate([[float(n)], s, c.ravel()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(flat.size, value, dtype=np.int32)), pa.array(np.arange(flat.size, dtype=np.int32)),
                 pa.array(flat)], names=["g", "i", "v"])

    parts = data.mapInArrow(partial, "g int, i int, v double")
    # O(groups x d^2) numbers, fetched as one Arrow table rather than as Python rows.
    table = parts.groupBy("g", "i").agg(F.sum("v").alias("v")).toArrow()
    out: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    size = 1 + d + d * d
    flat_by_group: dict[int, np.ndarray] = {}
    gs = table.column("g").to_numpy()
    idx = table.column("i").to_numpy()
    vals = table.column("v").to_numpy()
    for g in np.unique(gs):
        sel = gs == g
        flat = np.zeros(size)
        flat[idx[sel]] = vals[sel]
        flat_by_group[int(g)] = flat
    for g, flat in flat_by_group.items():
        out[g] = (int(round(flat[0])), flat[1:1 + d], flat[1 + d:].reshape(d, d))
    return out


def moments(df: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, sums, cross-products) of ``columns`` over all rows, unshifted."""
    shift = _column_means(df, columns)
    got = grouped_moments(df, columns, None, shift)
    if not got:
        d = len(columns)
        return 0, np.zeros(d), np.zeros((d, d))
    n, s, c = got[ALL_ROWS]
    # Undo the shift: sum(x) = s + n p ; sum(x x') = C + s p' + p s' + n p p'.
    sums = s + n * shift
    cross = c + np.outer(s, shift) + np.outer(shift, s) + n * np.outer(shift, shift)
    return n, sums, cross


@dataclass
class LinearModel:
    """``prediction = intercept + coef . features``."""

    features: list[str]
    intercept: float
    coef: np.ndarray

    def expression(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coef):
            if w != 0.0:
                expr = expr + col_of(c).cast("double") * F.lit(float(w))
        return expr

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.expression())


def lasso_homotopy(cxx: np.ndarray, cxy: np.ndarray, lam: float, max_steps: int = 20_000) -> np.ndarray | None:
    """Solution of 1/2 |y - Xw|^2 + lam |w|_1 by following the lasso path from w = 0
    (least-angle regression with the lasso modification, Efron et al. 2004) down to
    ``lam``, using only X'X and X'y. Returns None if the path does not finish."""
    d = cxy.size
    w = np.zeros(d)
    usable = np.diag(cxx) > 0
    c = cxy.astype(float).copy()
    if not usable.any():
        return w
    big = float(np.max(np.abs(c[usable])))
    if big <= lam:
        return w
    tiny = 1e-12 * max(big, 1.0)
    first = int(np.argmax(np.where(usable, np.abs(c), -1.0)))
    active, signs = [first], [float(np.sign(c[first]))]
    level = big
    for _ in range(max_steps):
        idx = np.array(active)
        direction = np.linalg.lstsq(cxx[np.ix_(idx, idx)], np.array(signs), rcond=None)[0]
        move = cxx[:, idx] @ direction
        free = usable.copy()
        free[idx] = False
        with np.errstate(divide="ignore", invalid="ignore"):
            g1 = np.where(free & (1.0 - move > tiny), (level - c) / (1.0 - move), np.inf)
            g2 = np.where(free & (1.0 + move > tiny), (level + c) / (1.0 + move), np.inf)
        g_add = np.minimum(g1, g2)
        g_add[g_add <= tiny] = np.inf
        j_add = int(np.argmin(g_add))
        gam_add = float(g_add[j_add])
        with np.errstate(divide="ignore", invalid="ignore"):
            g_drop = np.where(direction != 0.0, -w[idx] / direction, np.inf)
        g_drop[g_drop <= tiny] = np.inf
        k_drop = int(np.argmin(g_drop)) if g_drop.size else 0
        gam_drop = float(g_drop[k_drop]) if g_drop.size else np.inf
        gam_stop = level - lam
        gam = min(gam_add, gam_drop, gam_stop)
        if not np.isfinite(gam):
            return None
        w[idx] += gam * direction
        c -= gam * move
        level -= gam
        if gam == gam_stop:
            return w
        if gam_drop <= gam_add:
            j = active.pop(k_drop)
            signs.pop(k_drop)
            w[j] = 0.0
        else:
            active.append(j_add)
            signs.append(float(np.sign(c[j_add])) if c[j_add] != 0 else 1.0)
    return None


def lasso_descent(cxx: np.ndarray, cxy: np.ndarray, n: int, alpha: float, tol: float = 1e-12,
                  max_sweeps: int = 100_000, start: np.ndarray | None = None) -> np.ndarray:
    """Minimise (1/2n)|y - Xw|^2 + alpha |w|_1 for centred data given X'X and X'y.

    The lasso path gives the exact solution; cyclic coordinate descent on the covariance,
    started from it, confirms or improves it.
    """
    d = cxy.size
    w = lasso_homotopy(cxx, cxy, n * alpha) if start is None else start.copy()
    if w is None:
        w = np.zeros(d)
    diag = np.diag(cxx).copy()
    live = [int(j) for j in np.flatnonzero(diag > 0)]
    threshold = n * alpha
    scale = max(float(np.sqrt(np.abs(cxy) @ np.abs(cxy))), 1e-300)
    grad = cxy - cxx @ w  # X'(y - Xw) for the current w
    diag_l = diag.tolist()
    root = np.sqrt(np.maximum(diag, 0.0)).tolist()
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in live:
            wj = w[j]
            rho = grad[j] + diag_l[j] * wj
            if rho > threshold:
                new = (rho - threshold) / diag_l[j]
            elif rho < -threshold:
                new = (rho + threshold) / diag_l[j]
            else:
                new = 0.0
            delta = new - wj
            if delta != 0.0:
                grad -= cxx[:, j] * delta
                w[j] = new
                step = abs(delta) * root[j]
                if step > biggest:
                    biggest = step
        if biggest <= tol * scale:
            return w
    raise ArithmeticError(f"lasso did not converge in {max_sweeps} sweeps")


def solve_fold_models(stats: dict[int, tuple[int, np.ndarray, np.ndarray]], shift: np.ndarray,
                      features: list[str], method: str, alpha: float,
                      holdouts: Sequence[int]) -> dict[int, LinearModel]:
    """Fit on all rows except each holdout fold (and on all rows, key ``ALL_ROWS``)."""
    d = len(features)
    total_n = sum(v[0] for v in stats.values())
    total_s = sum((v[1] for v in stats.values()), np.zeros(d + 1))
    total_c = sum((v[2] for v in stats.values()), np.zeros((d + 1, d + 1)))
    models: dict[int, LinearModel] = {}
    for hold in [ALL_ROWS, *holdouts]:
        n, s, c = total_n, total_s, total_c
        if hold != ALL_ROWS and hold in stats:
            n, s, c = n - stats[hold][0], s - stats[hold][1], c - stats[hold][2]
        if n <= 0:
            continue
        mu = s / n
        centred = c - n * np.outer(mu, mu)
        cxx, cxy = centred[:d, :d], centred[:d, d]
        if method == "mean":
            coef = np.zeros(d)
        elif method == "ridge":
            coef = np.linalg.lstsq(cxx + alpha * np.eye(d), cxy, rcond=None)[0]
        elif method == "lasso":
            coef = lasso_descent(cxx, cxy, n, alpha)
        else:
            raise ValueError(f"unknown method {method!r}")
        intercept = (mu[d] + shift[d]) - float((mu[:d] + shift[:d]) @ coef)
        models[hold] = LinearModel(features, float(intercept), coef)
    return models


def linear_stats(df: DataFrame, features: Sequence[str], label: str,
                 fold: str | None = None) -> tuple[dict[int, tuple[int, np.ndarray, np.ndarray]], np.ndarray]:
    """Per-fold sufficient statistics of [features, label], shifted by their means."""
    cols = list(features) + [label]
    shift = _column_means(df, cols)
    return grouped_moments(df, cols, fold, shift), shift


def holdout_errors(stats: dict[int, tuple[int, np.ndarray, np.ndarray]], shift: np.ndarray,
                   models: dict[int, LinearModel], holdouts: Sequence[int]) -> dict[int, float]:
    """Mean squared error of each holdout fold under the model fitted without it, exactly,
    from the fold's own statistics (no pass over the rows)."""
    out = {}
    d = shift.size - 1
    for hold in holdouts:
        if hold not in models or hold not in stats or stats[hold][0] == 0:
            continue
        n, s, c = stats[hold]
        m = models[hold]
        u = np.concatenate([-m.coef, [1.0]])
        c0 = shift[d] - m.intercept - float(shift[:d] @ m.coef)
        sse = float(u @ c @ u + 2.0 * c0 * (u @ s) + n * c0 * c0)
        out[hold] = max(sse, 0.0) / n
    return out


def fit_linear_folds(df: DataFrame, features: Sequence[str], label: str, method: str,
                     alpha: float = 0.0, fold: str | None = None,
                     holdouts: Sequence[int] = ()) -> dict[int, LinearModel]:
    """Fit ``method`` (mean, ridge or lasso) on all rows and without each holdout fold.

    Ridge minimises |y - Xw - b|^2 + alpha |w|^2; lasso minimises
    (1/2n)|y - Xw - b|^2 + alpha |w|_1; the intercept b is never penalised.
    """
    stats, shift = linear_stats(df, features, label, fold)
    return solve_fold_models(stats, shift, list(features), method, alpha, holdouts)
