"""Network gradients, planted-signal learning, landing idempotence and next-season pairing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seasoncast import jobs
from seasoncast.operators.linear import ALL_ROWS
from seasoncast.operators import boosting
from seasoncast.operators.grids import BoostingGrid, ForestGrid, Grid, LassoGrid
from seasoncast.operators.selection import CVResult, BoostingCandidate, ForestCandidate, LinearCandidate, boosted_predictor, cross_validate, pick_best


def _planted(spark, n=200, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 1.5 * x[:, 0] - np.maximum(x[:, 1], 0) + 0.1 * rng.normal(size=n)
    rows = [(i, float(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "k long, label double, a double, b double, c double")
    return df.where("k < 150"), df.where("k >= 150")


def _mse(df):
    return df.select(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]


def _delivery(spark, rows):
    schema = "game_pk long, at_bat_number int, pitch_number int, game_date timestamp_ntz, loaded_at timestamp_ntz, release_speed double"
    return spark.createDataFrame(rows, schema)


def _plain_tree(x, residual, depth, cuts, rows=None):
    """A regression tree by trying every cut of every feature."""
    rows = np.arange(len(x)) if rows is None else rows
    best = (1e-12, None)
    for feature in range(x.shape[1]) if depth else ():
        for cut in cuts[feature]:
            if not 0 < (x[rows, feature] <= cut).sum() < len(rows):
                continue
            left, right = residual[rows[x[rows, feature] <= cut]], residual[rows[x[rows, feature] > cut]]
            gain = left.sum() ** 2 / len(left) + right.sum() ** 2 / len(right) - residual[rows].sum() ** 2 / len(rows)
            best = max(best, (gain, (feature, cut)), key=lambda b: b[0])
    if best[1] is None:
        return lambda row: residual[rows].mean()
    feature, cut = best[1]
    low, high = (_plain_tree(x, residual, depth - 1, cuts, rows[side]) for side in (x[rows, feature] <= cut, x[rows, feature] > cut))
    return lambda row: low(row) if row[feature] <= cut else high(row)


def test_boosting_equals_plain_boosting_in_every_fold(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 7)
    monkeypatch.setattr(boosting, "PARTS", 3)
    rng = np.random.default_rng(7)
    x = rng.integers(0, 40, (90, 3)) / 8
    y = np.where(x[:, 0] > 2, 2.0, -1.0) + 0.5 * x[:, 1] + rng.normal(0, 0.1, 90)
    fold = np.arange(90) % 3
    rows = [(int(f), *map(float, r), float(t)) for f, r, t in zip(fold, x, y)]
    df = spark.createDataFrame(rows, "fold int, a double, b double, c double, y double")
    models, errors = BoostingCandidate("gb", trees=12, rate=0.3).fit_and_score(df, ["a", "b", "c"], "y", "fold", [0, 1, 2])
    cuts = boosting.bin_thresholds(df, ["a", "b", "c"])
    assert all(len(c) > 25 for c in cuts)
    for hold in (ALL_ROWS, 0, 1, 2):
        used = fold != hold
        forecast = np.full(90, y[used].mean())
        for _ in range(12):
            tree = _plain_tree(x[used], (y - forecast)[used], 3, cuts)
            forecast += 0.3 * np.array([tree(row) for row in x])
        found = {(r.a, r.b, r.c): r.prediction for r in models[hold].predict(df).collect()}
        assert np.allclose([found[tuple(row)] for row in x], forecast)
        if hold != ALL_ROWS:
            assert np.isclose(errors[hold], ((y - forecast)[~used] ** 2).mean())


def test_only_splits_reach_the_driver(spark, monkeypatch):
    df = spark.range(60).selectExpr("id % 7 * 1.0D AS a", "id % 5 * 1.0D AS b", "id % 3 * 1.0D AS y", "cast(id % 2 AS int) AS fold")
    for rows_per_task in (1000, 9):
        monkeypatch.setattr(boosting, "ROWS_PER_TASK", rows_per_task)
        booster = boosting.Booster(df, ["a", "b"], "y", "fold", [boosting.BoostSpec(hold) for hold in (ALL_ROWS, 0, 1)])
        root = np.zeros((3, 7), int)
        found = booster.splits(root, root, 1).toArrow()
        assert sorted(found["cell"].to_pylist()) == list(range(6)) and found.nbytes < 300


def test_missing_values_take_the_same_branch_in_fitting_and_scoring(spark):
    rows = [(float(i % 7) if i % 5 else None, float("nan") if i % 3 else 1.0, 3.0 * (i % 7 > 3 or i % 5 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, y double").withColumn("fold", F.lit(1))
    booster = boosting.Booster(df, ["a", "b"], "y", "fold", [boosting.BoostSpec(ALL_ROWS, 1.0)])
    fitted = boosted_predictor(booster, ["a", "b"], booster.fit(3)[0]).predict(df)
    assert fitted.select(F.max(F.abs(F.col("y") - F.col("prediction")))).first()[0] < 1e-9


def test_cut_forests_are_as_good_as_directly_fitted_ones(spark):
    train, _ = _planted(spark)
    train = train.withColumn("fold", (F.col("k") % 3).cast("int"))
    feats = ["a", "b", "c"]
    grid = ForestGrid(depths=(2, 5, 9), leaves=(3, 8), trees=(5, 20))
    points = grid.search(train, feats, "label", "fold", 3)
    assert [p.params for p in points] == grid.combinations() and len(points) == 12
    spread = train.select(F.var_pop("label")).first()[0]
    for point in points:
        direct = cross_validate(grid.make(point.params), train, feats, "label", "fold", 3, refit=False).score
        # The largest forest is fitted directly; the others draw other samples.
        assert point.cv_mse == pytest.approx(direct, rel=1e-9 if point.params["max_depth"] == 9 and point.params["trees"] == 20 else 0.35, abs=0.03 * spread)


def test_grids_of_lasso_and_boosting_equal_single_fits(spark):
    train, _ = _planted(spark)
    train = train.withColumn("fold", (F.col("k") % 3).cast("int"))
    feats = ["a", "b", "c"]
    for grid in (LassoGrid((0.001, 0.1)), BoostingGrid((0.01, 0.2), trees=8)):
        points = grid.search(train, feats, "label", "fold", 3)
        singles = Grid.search(grid, train, feats, "label", "fold", 3)
        assert [p.params for p in points] == [p.params for p in singles]
        assert [p.cv_mse for p in points] == pytest.approx([p.cv_mse for p in singles])
        best, model = grid.refit_best(points, train, feats, "label")
        assert best.cv_mse == min(p.cv_mse for p in points) and model.predict(train).count() == train.count()


def test_selection_takes_the_earliest_of_equal_scores_and_never_a_failure():
    results = [CVResult("diverged", {0: float("nan")}, None), CVResult("a", {0: 2.0, 1: 4.0}, None),
               CVResult("b", {0: 3.0}, None), CVResult("none", {}, None, "singular")]
    assert [r.score for r in results] == [None, 3.0, 3.0, None]
    assert pick_best(results) == 1


def diverging(spark):
    """Rows made up for the test, on which a rate of 1000 ends in weights that are not numbers."""
    return spark.createDataFrame([(i, float(i % 7), float(i % 5), float(i % 7) - 0.5 * (i % 5)) for i in range(60)], "player_id long, a double, b double, label double")


def test_a_grid_search_marks_diverged_combinations_as_failed(spark, monkeypatch):
    monkeypatch.setattr(jobs, "NETWORK_GRID", {"rate": (1000.0, 0.001), "batch": (7,), "hidden1": (4,), "hidden2": (0,)})
    rows, best = jobs._network_grid(jobs.ForecastData.of(diverging(spark), ["a", "b"], 3), epochs=20)
    assert [(r["rate"], r["failed"], r["best"]) for r in rows] == [(1000.0, True, False), (0.001, False, True)]
    assert best == 1 and rows[0]["cv_mse"] is None


def test_a_forest_is_refitted_beside_its_folds(spark, monkeypatch):
    rows = spark.range(60).selectExpr("id AS player_id", "CAST(id % 7 AS double) AS a", "CAST(id % 5 AS double) AS b", "CAST(3 * (id % 7) + id % 5 AS double) AS label")
    forest, data = ForestCandidate("random_forest", {"numTrees": 3}), jobs.ForecastData.of(rows, ["a", "b"], 3)
    alone = forest.fit(rows, data.features, "label")
    monkeypatch.setattr(ForestCandidate, "fit", lambda *args: pytest.fail("the winner was fitted once more after the folds"))
    chosen = jobs.select_candidate(data, [LinearCandidate("mean_baseline", "mean"), forest])
    forecasts = lambda model: [r.prediction for r in model.predict(rows).orderBy("player_id").collect()]
    assert chosen.candidate == "random_forest" and forecasts(chosen.model) == pytest.approx(forecasts(alone))
