"""Model candidates, contiguous-fold cross-validation, model selection and grid search.

A candidate fits one model per held-out fold plus a refit on all rows. Each kind does
this the cheapest way it can: linear models and the mean baseline from one pass of
sufficient statistics, networks in one data-parallel pass for all folds, tree
ensembles as Spark ML fits run concurrently from a small driver thread pool. Fold
errors are computed by Spark; only scores and parameters reach the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of
from seasoncast.operators.boosting import ROWS_PER_TASK, BoostedTrees, Booster, BoostSpec
from seasoncast.operators.linear import ALL_ROWS, fit_linear_folds, holdout_errors, linear_stats, solve_fold_models

log = logging.getLogger(__name__)

# Concurrent Spark ML fits submitted from the driver.
FIT_THREADS = 6
# Least partitions of a forest's training input; larger inputs have one for every ROWS_PER_TASK rows.
TREE_PARTITIONS = 4


class Predictor:
    """A fitted model: adds a ``prediction`` column to a frame holding the feature columns."""

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        raise NotImplementedError


@dataclass
class Candidate:
    """A named model recipe; ``fit_folds`` returns {holdout fold or ALL_ROWS: Predictor}."""

    name: str

    #: Whether a selection refits this candidate beside its folds, before it is known to win: worth it where
    #: a refit on its own leaves most executors idle for long.
    early_refit: ClassVar[bool] = False

    def fit_folds(self, train: DataFrame, features: list[str], label: str, fold: str | None,
                  holdouts: Sequence[int], refit: bool = True) -> dict[int, Predictor]:
        """Models fitted without each holdout fold, and on all rows (key ALL_ROWS) when
        ``refit``; candidates whose refit is free may add it regardless."""
        raise NotImplementedError

    def fit_and_score(self, train: DataFrame, features: list[str], label: str, fold: str,
                      holdouts: Sequence[int], refit: bool = True) -> tuple[dict[int, Predictor], dict[int, float]]:
        """Fold models and each holdout fold's mean squared error."""
        models = self.fit_folds(train, features, label, fold, holdouts, refit)
        return models, fold_errors(train, models, label, fold, holdouts)

    def fit(self, train: DataFrame, features: list[str], label: str) -> Predictor:
        return self.fit_folds(train, features, label, None, [])[ALL_ROWS]


@dataclass
class LinearCandidate(Candidate):
    """Mean baseline (``method="mean"``), ridge or lasso on unscaled features."""

    method: str = "mean"
    alpha: float = 0.0

    def fit_folds(self, train, features, label, fold, holdouts, refit=True):
        return fit_linear_folds(train, self._used(features), label, self.method, self.alpha, fold, holdouts)

    def _used(self, features) -> list[str]:
        """The mean needs no statistics of the features."""
        return [] if self.method == "mean" else list(features)

    def fit_and_score(self, train, features, label, fold, holdouts, refit=True):
        stats, shift = linear_stats(train, self._used(features), label, fold)
        models = solve_fold_models(stats, shift, self._used(features), self.method, self.alpha, holdouts)
        return models, holdout_errors(stats, shift, models, holdouts)


class _MLPredictor(Predictor):
    def __init__(self, assembler: VectorAssembler, model, offset: float = 0.0):
        self.assembler, self.model, self.offset = assembler, model, offset

    def predict(self, df, output="prediction"):
        scored = self.model.transform(self.assembler.transform(df)).drop("_features")
        return scored.withColumn(output, F.col("_pred") + F.lit(self.offset)).drop("_pred")


@dataclass
class EstimatorCandidate(Candidate):
    """Any Spark ML regressor as a candidate; its feature, label and prediction columns are set here."""

    estimator: Estimator

    def fit_folds(self, train, features, label, fold, holdouts, refit=True):
        assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
        rows = assembler.transform(train.withColumn("_target", col_of(label).cast("double"))).persist()
        chosen = self.estimator
        learner = chosen.copy({chosen.featuresCol: "_features", chosen.labelCol: "_target", chosen.predictionCol: "_pred"})
        fitted = {}
        for hold in ([ALL_ROWS] if refit else []) + list(holdouts):
            part = rows if hold == ALL_ROWS else rows.where(col_of(fold) != F.lit(hold))
            if not part.isEmpty():
                fitted[hold] = _MLPredictor(assembler, learner.fit(part))
        rows.unpersist()
        return fitted


def rules_expression(rules: tuple, features: Sequence[str]) -> Column:
    """A tree, nested as :meth:`BoostedTrees.rules` gives it, as one SQL CASE expression over the raw
    feature columns. A missing or NaN value fails every test and goes right, as it does in fitting."""
    if rules[0] == "leaf":
        return F.lit(rules[1])
    _, index, threshold, left, right = rules
    return F.when(col_of(features[index]).cast("double") <= F.lit(threshold), rules_expression(left, features)).otherwise(rules_expression(right, features))


class _BoostedPredictor(Predictor):
    """Training mean plus the shrunken sum of the boosted trees' predictions, scored as one
    projection of CASE expressions (no per-tree model transforms)."""

    def __init__(self, features: Sequence[str], start: float, rate: float, trees: list[tuple]):
        self.features, self.start, self.rate, self.trees = list(features), start, rate, trees

    def predict(self, df, output="prediction"):
        acc = F.lit(self.start)
        for rules in self.trees:
            acc = acc + F.lit(self.rate) * rules_expression(rules, self.features)
        return df.withColumn(output, acc)


def boosted_predictor(booster: Booster, features: Sequence[str], trees: BoostedTrees) -> _BoostedPredictor:
    """A fitted model of a :class:`Booster` as a predictor over the raw feature columns."""
    return _BoostedPredictor(features, trees.start, 1.0, [trees.rules(i, booster.thresholds) for i in range(len(trees.values))])


@dataclass
class BoostingCandidate(Candidate):
    """Least-squares gradient boosting from the training mean; every fold's model grows in the same passes."""

    trees: int = 100
    depth: int = 3
    rate: float = 0.1

    def fit_and_score(self, train, features, label, fold, holdouts, refit=True):
        # Another model in the same passes costs next to nothing, so the refit is always there.
        specs = [BoostSpec(hold, self.rate) for hold in [ALL_ROWS, *self.filled(train, fold, holdouts)]]
        booster = Booster(train, features, label, fold, specs, self.depth)
        models = {spec.hold: boosted_predictor(booster, features, trees) for spec, trees in zip(specs, booster.fit(self.trees), strict=True)}
        errors = booster.holdout_errors() if holdouts else {}
        return models, {specs[i].hold: error for i, error in errors.items()}

    def fit_folds(self, train, features, label, fold, holdouts, refit=True):
        return self.fit_and_score(train, features, label, fold, holdouts, refit)[0]

    @staticmethod
    def filled(train, fold, holdouts) -> list[int]:
        """Folds without which some rows are left to train on."""
        held = {r[0] for r in train.select(col_of(fold)).distinct().collect()} if holdouts else set()
        return [hold for hold in holdouts if held - {hold}]


@dataclass
class ForestCandidate(Candidate):
    """Random forest (Spark ML)."""

    params: dict = field(default_factory=dict)
    seed: int = 0
    early_refit: ClassVar[bool] = True

    def _forest(self):
        p = {"numTrees": 25, "minInstancesPerNode": 6, "maxDepth": 30, "featureSubsetStrategy": "all"}
        p.update(self.params)
        return RandomForestRegressor(featuresCol="_features", labelCol="_target", predictionCol="_pred",
                                     seed=self.seed, **p)

    def fit_folds(self, train, features, label, fold, holdouts, refit=True):
        assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
        base = assembler.transform(train.select(*[col_of(c) for c in features], col_of(label),
                                                *([col_of(fold)] if fold else [])))
        # Bagging draws per partition, so the partitions follow from the rows and not from their order.
        base = base.repartition(max(TREE_PARTITIONS, -(-base.count() // ROWS_PER_TASK)), F.xxhash64(*[col_of(c) for c in features], col_of(label)))
        base = base.sortWithinPartitions(col_of(label), *[col_of(c) for c in features]).persist()
        jobs = ([ALL_ROWS] if refit else []) + list(holdouts)

        def fit_one(hold: int):
            part = base if hold == ALL_ROWS else base.where(col_of(fold) != F.lit(hold))
            if part.limit(1).count() == 0:
                return hold, None
            target = part.withColumn("_target", col_of(label).cast("double"))
            return hold, _MLPredictor(assembler, self._forest().fit(target))

        with ThreadPoolExecutor(max_workers=min(FIT_THREADS, max(1, len(jobs)))) as pool:
            fitted = dict(pool.map(fit_one, jobs))
        base.unpersist()
        return {k: v for k, v in fitted.items() if v is not None}


def fold_errors(train: DataFrame, models: dict[int, Predictor], label: str, fold: str,
                holdouts: Sequence[int]) -> dict[int, float]:
    """Mean squared error of each holdout fold's rows under the model fitted without it."""
    scored = None
    for hold in holdouts:
        if hold not in models:
            continue
        part = models[hold].predict(train.where(col_of(fold) == F.lit(hold)))
        part = part.select(col_of(fold).alias("_fold"),
                           ((col_of(label).cast("double") - F.col("prediction")) ** 2).alias("_se"))
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return {}
    return {r["_fold"]: float(r["mse"]) for r in
            scored.groupBy("_fold").agg(F.avg("_se").alias("mse")).collect() if r["mse"] is not None}


@dataclass
class CVResult:
    candidate: str
    fold_mse: dict[int, float]
    model: Predictor | None
    error: str | None = None

    @property
    def score(self) -> float | None:
        """Unweighted mean of the fold errors (folds without rows do not count); None if not finite."""
        if self.error is not None or not self.fold_mse:
            return None
        mean = sum(self.fold_mse.values()) / len(self.fold_mse)
        return mean if math.isfinite(mean) else None


def cross_validate(candidate: Candidate, train: DataFrame, features: list[str], label: str,
                   fold: str, k: int, refit: bool = True) -> CVResult:
    """Fit without each of the ``k`` folds (and on all rows when ``refit``); score each fold.
    A fit that fails numerically is recorded, so that it does not end a search; errors of Spark
    or of the code are raised."""
    holdouts = list(range(k))
    try:
        models, errors = candidate.fit_and_score(train, features, label, fold, holdouts, refit)
        return CVResult(candidate.name, errors, models.get(ALL_ROWS))
    except (ArithmeticError, np.linalg.LinAlgError) as err:
        log.warning("candidate %s failed: %s", candidate.name, err)
        return CVResult(candidate.name, {}, None, str(err))


def cross_validate_all(candidates: Sequence[Candidate], train: DataFrame, features: list[str], label: str,
                       fold: str, k: int, refit: bool = True) -> list[CVResult]:
    """:func:`cross_validate` for every candidate, submitted concurrently (their Spark jobs are
    independent and mostly small, so they overlap); results keep the candidates' order.
    Without ``refit``, candidates with an early refit still have one."""
    with ThreadPoolExecutor(max_workers=max(1, min(FIT_THREADS, len(candidates)))) as pool:
        return list(pool.map(lambda c: cross_validate(c, train, features, label, fold, k, refit or c.early_refit), candidates))


def pick_best(results: Sequence[CVResult]) -> int | None:
    """Index of the lowest score, earliest on a tie; failures never win."""
    best = None
    for i, r in enumerate(results):
        if r.score is not None and (best is None or r.score < results[best].score):
            best = i
    return best


def selection_table(spark: SparkSession, results: Sequence[CVResult]) -> DataFrame:
    best = pick_best(results)
    rows = [(r.candidate, r.score, i == best) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "candidate string, score double, chosen boolean")
