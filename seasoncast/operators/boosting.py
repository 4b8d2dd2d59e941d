"""Least-squares gradient boosting for many models at once: all folds and learning rates share every pass.

Feature values are cut into bins once. Each level of each tree then needs one pass, in which every
partition sums its residuals by model, node, feature and bin; the best splits of all models follow
from the summed histograms, in the tasks. A fit of 100 trees of depth 3 thus takes 300 short passes,
however many models it fits and however many rows there are. Only splits reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of
from seasoncast.operators.linear import ALL_ROWS
from seasoncast.session import cut_lineage

BINS = 64
ROWS_PER_TASK = 50_000
#: Partial histograms that are added up at a time.
PARTS = 8
#: Trees between two times that the running forecasts are stored with the rows.
STORED_EVERY = 10


@dataclass(frozen=True)
class BoostSpec:
    """A model to fit: without the rows of fold ``hold`` (or on ``ALL_ROWS``), at a learning rate."""

    hold: int
    rate: float = 0.1


@dataclass
class BoostedTrees:
    """The training mean and the trees, each as a full binary tree of ``depth`` levels.

    Row t of ``features`` and ``cuts`` has the inner nodes of tree t from the root down, that of
    ``values`` its leaves. A row goes left when the feature's bin is at most the cut.
    """

    start: float
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def rules(self, tree: int, thresholds: list[np.ndarray], node: int = 0) -> tuple:
        """A tree as nested ``("split", feature, threshold, left, right)`` and ``("leaf", value)``."""
        inner = self.features.shape[1]
        if node >= inner:
            return ("leaf", float(self.values[tree, node - inner]))
        feature, cut = int(self.features[tree, node]), int(self.cuts[tree, node])
        left = self.rules(tree, thresholds, 2 * node + 1)
        if cut >= len(thresholds[feature]):
            return left
        return ("split", feature, float(thresholds[feature][cut]), left, self.rules(tree, thresholds, 2 * node + 2))


def bin_thresholds(rows: DataFrame, features: Sequence[str], bins: int = BINS) -> list[np.ndarray]:
    """For each feature, up to ``bins - 1`` cuts halfway between neighbouring quantiles."""
    found = rows.select(*(col_of(c).cast("double").alias(f"f{i}") for i, c in enumerate(features))).approxQuantile(
        [f"f{i}" for i in range(len(features))], np.linspace(0, 1, bins).tolist(), 0.2 / bins)
    levels = [np.unique(np.array(q, float)) for q in found]
    return [(q[1:] + q[:-1]) / 2 for q in levels]


def _binned(rows: DataFrame, features: Sequence[str], label: str, fold: str | None, thresholds: list[np.ndarray], parts: int) -> DataFrame:
    """Rows as (fold, label, one byte for each feature)."""
    data = rows.select((col_of(fold).cast("int") if fold else F.lit(ALL_ROWS)).alias("fold"), col_of(label).cast("double").alias("label"),
                       *(col_of(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A missing value is beyond every cut.
            columns = [np.searchsorted(cuts, batch.column(i + 2).to_numpy(zero_copy_only=False).astype(float)).astype(np.uint8) for i, cuts in enumerate(thresholds)]
            codes = np.stack(columns, axis=1) if columns else np.zeros((batch.num_rows, 0), np.uint8)
            yield pa.record_batch({"fold": batch.column(0), "label": batch.column(1), "bins": pa.array([r.tobytes() for r in codes], pa.binary())})

    return data.repartition(parts, F.xxhash64(*data.columns)).mapInArrow(run, "fold int, label double, bins binary")


def _places(codes: np.ndarray, features: np.ndarray, cuts: np.ndarray, levels: int) -> np.ndarray:
    """Each row's node, counted within its level, after ``levels`` splits of one tree."""
    node, each = np.zeros(len(codes), np.int64), np.arange(len(codes))
    for _ in range(levels):
        node = 2 * node + 1 + (codes[each, features[node]] > cuts[node])
    return node - (2 ** levels - 1)


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width)


class Booster:
    """Fits several :class:`BoostSpec` over the same rows."""

    def __init__(self, rows: DataFrame, features: Sequence[str], label: str, fold: str | None, specs: Sequence[BoostSpec], depth: int = 3):
        self.specs, self.depth, self.width = list(specs), depth, len(features)
        self.thresholds = bin_thresholds(rows, features)
        labelled = rows.where(col_of(label).isNotNull())
        data = cut_lineage(_binned(labelled, features, label, fold, self.thresholds, max(1, -(-labelled.count() // ROWS_PER_TASK))))
        totals = {r["fold"]: (r["total"], r["n"]) for r in data.groupBy("fold").agg(F.sum("label").alias("total"), F.count("*").alias("n")).collect()}
        kept = [[v for f, v in totals.items() if f != s.hold or s.hold == ALL_ROWS] for s in self.specs]
        if not all(kept):
            raise ArithmeticError("a model has no training rows")
        self.starts = np.array([sum(t for t, _ in k) / sum(n for _, n in k) for k in kept])
        self.data = data.withColumn("forecasts", F.lit(self.starts.tobytes()))
        self.parts = data.rdd.getNumPartitions()
        inner = 2 ** depth - 1
        self.features, self.cuts = (np.zeros((0, len(self.specs), inner), np.int64) for _ in range(2))
        self.values = np.zeros((0, len(self.specs), inner + 1))
        self.stored = 0

    def fit(self, trees: int = 100) -> list[BoostedTrees]:
        inner = 2 ** self.depth - 1
        for _ in range(trees):
            features, cuts = (np.zeros((len(self.specs), inner), np.int64) for _ in range(2))
            for level in range(self.depth):
                at = slice(2 ** level - 1, 2 ** (level + 1) - 1)
                found = self.splits(features, cuts, level).toArrow().sort_by("cell")
                features[:, at], cuts[:, at], left, right = (found[c].to_numpy().reshape(len(self.specs), -1) for c in ("feature", "cut", "left", "right"))
            values = np.stack([left, right], axis=2).reshape(len(self.specs), inner + 1)
            self.features, self.cuts = np.concatenate([self.features, features[None]]), np.concatenate([self.cuts, cuts[None]])
            self.values = np.concatenate([self.values, values[None]])
            if len(self.values) - self.stored == STORED_EVERY:
                self.data, self.stored = cut_lineage(self._with_forecasts()), len(self.values)
        return [BoostedTrees(float(self.starts[i]), self.features[:, i], self.cuts[:, i], self.values[:, i] * s.rate) for i, s in enumerate(self.specs)]

    def holdout_errors(self) -> dict[int, float]:
        """Mean squared error of each spec over its fold, by the spec's place; folds without rows are left out."""
        holds = np.array([s.hold for s in self.specs])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fold, label = batch.column("fold").to_numpy(zero_copy_only=False), batch.column("label").to_numpy(zero_copy_only=False)
                squares = (_matrix(batch.column("forecasts"), np.float64, len(holds)) - label[:, None]) ** 2
                row, spec = np.nonzero(fold[:, None] == holds)
                yield pa.record_batch({"spec": pa.array(spec, pa.int32()), "square": pa.array(squares[row, spec])})

        errors = self._with_forecasts().mapInArrow(run, "spec int, square double").groupBy("spec").agg(F.avg("square").alias("mse"))
        return {r["spec"]: r["mse"] for r in errors.collect() if self.specs[r["spec"]].hold != ALL_ROWS}

    def _forecaster(self):
        """A function that gives a batch's bins and its forecasts by all trees so far."""
        features, cuts, values = (x[self.stored:] for x in (self.features, self.cuts, self.values))
        rates, width, depth = [s.rate for s in self.specs], self.width, self.depth

        def run(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            codes = _matrix(batch.column("bins"), np.uint8, width)
            forecasts = _matrix(batch.column("forecasts"), np.float64, len(rates)).copy()
            for tree in range(len(values)):
                for i, rate in enumerate(rates):
                    forecasts[:, i] += rate * values[tree, i][_places(codes, features[tree, i], cuts[tree, i], depth)]
            return codes, forecasts

        return run

    def _with_forecasts(self) -> DataFrame:
        forecast = self._forecaster()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                now = pa.array([r.tobytes() for r in forecast(batch)[1]], pa.binary())
                yield pa.record_batch({"fold": batch.column("fold"), "label": batch.column("label"), "bins": batch.column("bins"), "forecasts": now})

        return self.data.mapInArrow(run, self.data.schema)

    def splits(self, features: np.ndarray, cuts: np.ndarray, level: int) -> DataFrame:
        """The best split of every spec and node of a level, numbered together as ``cell``, and the mean residual on each side."""
        forecast, holds, width = self._forecaster(), [s.hold for s in self.specs], self.width
        nodes, size = 2 ** level, 2 ** level * self.width * BINS
        whole = self.parts == 1

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, len(holds), size))
            for batch in batches:
                codes, forecasts = forecast(batch)
                fold, label = batch.column("fold").to_numpy(zero_copy_only=False), batch.column("label").to_numpy(zero_copy_only=False)
                cells = codes + np.arange(width) * BINS
                for i, hold in enumerate(holds):
                    used = np.flatnonzero((fold != hold) | (hold == ALL_ROWS))
                    at = (cells[used] + (_places(codes[used], features[i], cuts[i], level) * width * BINS)[:, None]).ravel()
                    total[0, i] += np.bincount(at, np.repeat(label[used] - forecasts[used, i], width), size)
                    total[1, i] += np.bincount(at, minlength=size)
            total = total.reshape(2, len(holds) * nodes, width, BINS)
            if whole:
                yield _split_rows(np.arange(len(holds) * nodes), total)
                return
            part = TaskContext.get().partitionId()
            for cell in range(len(holds) * nodes):
                yield pa.record_batch({"cell": pa.array([cell], pa.int32()), "part": pa.array([part], pa.int32()), "histogram": pa.array([total[:, cell].tobytes()], pa.binary())})

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (cell, _), total in _sums(batches):
                yield _split_rows(np.array([cell]), total.reshape(2, 1, width, BINS))

        found = "cell int, feature long, cut long, left double, right double"
        if whole:
            return self.data.mapInArrow(run, found)
        # Parts are added in their order, so that rounding is the same each time.
        parts, left = self.data.mapInArrow(run, "cell int, part int, histogram binary"), self.parts
        while left > 1:
            left = -(-left // PARTS)
            group = F.floor(F.col("part") / PARTS).cast("int")
            dealt = parts.withColumn("group", group).repartition(min(left * len(holds) * nodes, self.parts), "group", "cell").sortWithinPartitions("group", "cell", "part")
            parts = dealt.select("cell", F.col("group").alias("part"), "histogram").mapInArrow(*((_added, parts.schema) if left > 1 else (best, found)))
        return parts


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Neighbouring histograms of the same cell and part, added up."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, held in groupby(rows, key=lambda row: row[:2]):
        yield key, sum(np.frombuffer(h, np.float64) for *_, h in held)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (cell, part), total in _sums(batches):
        yield pa.record_batch({"cell": pa.array([cell], pa.int32()), "part": pa.array([part], pa.int32()), "histogram": pa.array([total.tobytes()], pa.binary())})


def _split_rows(cells: np.ndarray, histograms: np.ndarray) -> pa.RecordBatch:
    """Best splits of cells, given their sums and counts by feature and bin."""
    feature, cut, left, right = (x[0] for x in _best_splits(histograms[:1], histograms[1:]))
    return pa.record_batch({"cell": pa.array(cells, pa.int32()), "feature": pa.array(feature, pa.int64()), "cut": pa.array(cut, pa.int64()), "left": pa.array(left), "right": pa.array(right)})


def _best_splits(sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each spec and node the split that lowers the squared error most, and the mean residual on each side.

    A node that no split improves sends all rows left: its cut is the last bin.
    """
    left, n = np.cumsum(sums, axis=3), np.cumsum(counts, axis=3)
    total, rows = left[:, :, :1, -1:], n[:, :, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left ** 2 / n + (total - left) ** 2 / (rows - n) - total ** 2 / rows
        gain = np.where((n > 0) & (rows > n), gain, 0)
        flat = gain.reshape(*gain.shape[:2], -1)
        best = flat.argmax(axis=2)
        some = np.take_along_axis(flat, best[..., None], 2)[..., 0] > 1e-12
        feature, cut = best // BINS, np.where(some, best % BINS, BINS - 1)
        pick = lambda x: np.take_along_axis(x.reshape(*gain.shape[:2], -1), (feature * BINS + cut)[..., None], 2)[..., 0]
        held, size = pick(left), pick(n)
        low = np.where(size > 0, held / size, 0)
        high = np.where(rows[..., 0, 0] > size, (total[..., 0, 0] - held) / (rows[..., 0, 0] - size), low)
    return feature, cut, low, high
