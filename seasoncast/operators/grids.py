"""Searches of parameter grids by cross-validated error, each family of models in the cheapest exact way.

Lasso solves every penalty from one pass of statistics. Boosting grows the models of all rates and
folds in the same passes. Forests are nested: the first trees of a large forest are a smaller forest,
and a deep tree cut at a level is the shallower tree, so one fit for each fold and leaf size serves
every number of trees and every depth. Any other candidate can be searched one combination at a time.
"""

from __future__ import annotations

import itertools
import logging
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of
from seasoncast.operators.boosting import Booster, BoostSpec
from seasoncast.operators.linear import holdout_errors, linear_stats, solve_fold_models
from seasoncast.operators.selection import FIT_THREADS, BoostingCandidate, Candidate, ForestCandidate, LinearCandidate, Predictor, cross_validate
from seasoncast.session import checkpoint_dir

log = logging.getLogger(__name__)


@dataclass
class GridPoint:
    """A combination of parameters with its mean error over the folds that have rows; None if a fit failed."""

    params: dict
    cv_mse: float | None


@dataclass
class Grid:
    """A family of models over a grid; ``make`` gives the candidate for a combination."""

    name: str
    values: dict[str, Sequence]
    make: Callable[[dict], Candidate]

    def combinations(self) -> list[dict]:
        return [dict(zip(self.values, x, strict=True)) for x in itertools.product(*self.values.values())]

    def search(self, train: DataFrame, features: list[str], label: str, fold: str, k: int) -> list[GridPoint]:
        return [GridPoint(p, cross_validate(self.make(p), train, features, label, fold, k, refit=False).score) for p in self.combinations()]

    def refit_best(self, points: list[GridPoint], train: DataFrame, features: list[str], label: str) -> tuple[GridPoint | None, Predictor | None]:
        """The point with the lowest error, the first in the grid's order on a tie, fitted on all rows."""
        scored = [p for p in points if p.cv_mse is not None]
        if not scored:
            return None, None
        best = min(scored, key=lambda p: p.cv_mse)
        return best, self.make(best.params).fit(train, features, label)


def _mean(errors: Sequence[float]) -> float | None:
    mean = sum(errors) / len(errors) if errors else math.nan
    return mean if math.isfinite(mean) else None


class LassoGrid(Grid):
    def __init__(self, alphas: Sequence[float] = (1e-4, 1e-3, 1e-2, 1e-1)):
        super().__init__("lasso", {"alpha": sorted(alphas)}, lambda p: LinearCandidate("lasso", "lasso", p["alpha"]))

    def search(self, train, features, label, fold, k):
        stats, shift = linear_stats(train, features, label, fold)
        points = []
        for params in self.combinations():
            try:
                models = solve_fold_models(stats, shift, features, "lasso", params["alpha"], list(range(k)))
                points.append(GridPoint(params, _mean(list(holdout_errors(stats, shift, models, list(range(k))).values()))))
            except (ArithmeticError, np.linalg.LinAlgError) as err:
                log.warning("lasso failed at %s: %s", params, err)
                points.append(GridPoint(params, None))
        return points


class BoostingGrid(Grid):
    def __init__(self, rates: Sequence[float] = (1e-4, 1e-3, 1e-2, 1e-1), trees: int = 100, depth: int = 3):
        super().__init__("boosting", {"rate": sorted(rates)}, lambda p: BoostingCandidate("boosting", trees, depth, p["rate"]))
        self.trees, self.depth = trees, depth

    def search(self, train, features, label, fold, k):
        rates = [p["rate"] for p in self.combinations()]
        folds = BoostingCandidate.filled(train, fold, range(k))
        if not folds:
            return [GridPoint(p, None) for p in self.combinations()]
        specs = [BoostSpec(hold, rate) for rate in rates for hold in folds]
        booster = Booster(train, features, label, fold, specs, self.depth)
        booster.fit(self.trees)
        errors = booster.holdout_errors()
        return [GridPoint({"rate": rate}, _mean([e for i, e in errors.items() if specs[i].rate == rate])) for rate in rates]


class ForestGrid(Grid):
    def __init__(self, depths: Sequence[int] = (10, 12, 14, 16, 18), leaves: Sequence[int] = (3, 4, 5, 6, 7), trees: Sequence[int] = (10, 15, 20, 25)):
        super().__init__("forest", {"max_depth": sorted(depths), "min_leaf": sorted(leaves), "trees": sorted(trees)}, self.candidate)

    @staticmethod
    def candidate(params: dict) -> ForestCandidate:
        return ForestCandidate("forest", {"maxDepth": params["max_depth"], "minInstancesPerNode": params["min_leaf"], "numTrees": params["trees"]})

    def search(self, train, features, label, fold, k):
        depths, trees = self.values["max_depth"], self.values["trees"]
        folds = [r[0] for r in train.select(col_of(fold)).distinct().collect() if r[0] is not None]

        def errors_of(leaf: int) -> dict[tuple[int, int], list[float]]:
            largest = self.candidate({"max_depth": depths[-1], "min_leaf": leaf, "trees": trees[-1]})
            found: dict[tuple[int, int], list[float]] = {}
            for hold, model in largest.fit_folds(train, features, label, fold, sorted(folds), refit=False).items():
                for key, error in nested_errors(model.model, train.where(col_of(fold) == F.lit(hold)), features, label, depths, trees).items():
                    found.setdefault(key, []).append(error)
            return found

        with ThreadPoolExecutor(max_workers=min(FIT_THREADS, len(self.values["min_leaf"]))) as pool:
            errors = dict(zip(self.values["min_leaf"], pool.map(errors_of, self.values["min_leaf"]), strict=True))
        return [GridPoint(p, _mean(errors[p["min_leaf"]].get((p["max_depth"], p["trees"]), []))) for p in self.combinations()]


def forest_nodes(model, spark: SparkSession) -> list[dict[str, np.ndarray]]:
    """The nodes of a fitted Spark ML forest, tree by tree: ``feature`` (-1 in a leaf), ``threshold``,
    ``left`` and ``right`` child and ``prediction``, which inner nodes have too.

    They are read from the model's saved form; calls to the model would take one for each node.
    """
    path = f"{checkpoint_dir(spark)}/forest-{uuid.uuid4().hex}"
    model.save(path)
    node = F.col("nodeData")
    rows = spark.read.parquet(f"{path}/data").select(
        "treeID", node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"), node["prediction"].alias("prediction"),
        F.when(node["leftChild"] < 0, -1).otherwise(node["split"]["featureIndex"]).alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold")).orderBy("treeID", "id").toPandas()
    return [{c: tree[c].to_numpy() for c in ("feature", "threshold", "left", "right", "prediction")} for _, tree in rows.groupby("treeID")]


def nested_errors(model, rows: DataFrame, features: Sequence[str], label: str, depths: Sequence[int], trees: Sequence[int]) -> dict[tuple[int, int], float]:
    """Mean squared error over ``rows`` of the forest cut at each of ``depths`` and after each number of ``trees``."""
    nodes = forest_nodes(model, rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((len(depths), len(trees))), 0
        for batch in batches:
            target = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]], axis=1)
            sums, each = np.zeros((len(depths), len(target))), np.arange(len(target))
            for number, tree in enumerate(nodes, 1):
                at, level = np.zeros(len(target), np.int64), 0
                for i, depth in enumerate(depths):
                    for _ in range(level, depth):
                        feature = tree["feature"][at]
                        goes_left = x[each, np.maximum(feature, 0)] <= tree["threshold"][at]
                        at = np.where(feature < 0, at, np.where(goes_left, tree["left"][at], tree["right"][at]))
                    level = depth
                    sums[i] += tree["prediction"][at]
                if number in trees:
                    total[:, list(trees).index(number)] += ((sums / number - target) ** 2).sum(axis=1)
            count += len(target)
        if count:
            depth, number = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch({"depth": pa.array(depth), "trees": pa.array(number), "total": pa.array(total.ravel()), "n": pa.array(np.full(total.size, count))})

    data = rows.select(col_of(label).cast("double"), *(col_of(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)))
    sums = data.mapInArrow(run, "depth long, trees long, total double, n long").groupBy("depth", "trees").agg((F.sum("total") / F.sum("n")).alias("mse"))
    return {(depths[r["depth"]], trees[r["trees"]]): r["mse"] for r in sums.collect()}
