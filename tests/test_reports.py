"""Rankings, reports and searches on small tables whose results are worked out by hand."""

from __future__ import annotations

import logging
import math
import os
import tempfile
import threading
from types import SimpleNamespace

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from seasoncast import insights, jobs
from seasoncast.functions.columns import residual
from seasoncast.operators import aggregates, binning, ordering
from seasoncast.operators.joins import align_keys
from seasoncast.operators.scaling import pca
from seasoncast.operators.selection import EstimatorCandidate, LinearCandidate, cross_validate
from seasoncast.plans import recipes
from seasoncast.operators.setops import union_tables
from seasoncast.plans.training import check_shapes
from seasoncast.sources.tables import scan_csv


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def test_head_per_group_takes_the_first_rows_in_order(spark):
    rows = spark.createDataFrame([(1, 3), (1, 1), (1, 2), (2, 9)], "game long, at_bat int")
    assert sorted(_tuples(ordering.head_per_group(rows, ["game"], ["at_bat"], 2))) == [(1, 1, 1), (1, 2, 2), (2, 9, 1)]


def test_ranks_and_slices_follow_the_order(spark):
    rows = spark.createDataFrame([(7, 0.5), (3, -1.0), (5, 0.5)], "player_id long, error double")
    ranked = ordering.rank_rows(rows, ["error", "player_id"]).orderBy("rank")
    assert [(r["rank"], r["player_id"]) for r in ranked.collect()] == [(1, 3), (2, 5), (3, 7)]
    assert _tuples(ordering.slice_rows(rows, ["error", "player_id"], [(1, 1)])) == [(5, 0.5, 1)]


def test_extremes_break_ties_by_key_and_may_overlap(spark):
    rows = spark.createDataFrame([(2, 1.0), (1, 1.0), (3, 0.0)], "player_id long, error double")
    got = [(r["side"], r["player_id"]) for r in ordering.extremes(rows, "error", "player_id", 2).collect()]
    assert sorted(got) == [("over", 1), ("over", 3), ("under", 1), ("under", 2)]


def test_errors_are_actual_minus_forecast(spark):
    rows = spark.createDataFrame([(3.0, 1.0), (0.0, 4.0)], "label double, prediction double")
    assert [r[0] for r in rows.select(residual()).collect()] == [2.0, -4.0]
    assert _tuples(aggregates.mse(rows)) == [(2, 10.0)]


def test_aligned_tables_share_their_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "player_id long, x string")
    right = spark.createDataFrame([(1, 0.1), (3, 0.3)], "player_id long, y double")
    a, b = align_keys(left, right, ["player_id"])
    assert sorted(_tuples(a)) == [(1, "a"), (1, "b")] and _tuples(b) == [(1, 0.1)]


def test_hexagons_are_the_nearer_lattice_point(spark):
    points = spark.createDataFrame([(0.0, 0.0), (2.0, 1.0), (0.5, 0.5), (0.6, 0.4), (None, 1.0)], "x double, y double")
    assert sorted(_tuples(binning.hexbin(points, "x", "y", 2))) == [(0.0, 0.0, 1), (0.5, 0.5, 2), (2.0, 1.0, 1)]


def test_principal_component_of_a_line(spark):
    rows = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 2.0), (3, 2.0, 4.0)], "k long, a double, b double")
    got = {r["k"]: (r["d0"], r["d1"]) for r in pca(rows, "k", ["a", "b"]).collect()}
    for key, along in ((1, -math.sqrt(0.5)), (2, 0.0), (3, math.sqrt(0.5))):
        assert math.isclose(got[key][0], along, abs_tol=1e-9) and math.isclose(got[key][1], 0.0, abs_tol=1e-9)


def test_shape_check_finds_a_repeated_key_and_a_missing_label(spark):
    sets = spark.createDataFrame([("train", 1, 1.0, 0), ("train", 1, 1.0, 0), ("test", 2, 1.0, 0), ("test", 3, None, 0), ("spare", 4, 1.0, 0)],
                                 "split string, player_id long, label double, a int")
    assert sorted(_tuples(check_shapes(sets))) == [("spare", 1, 1, 1, 1, True), ("test", 2, 2, 1, 1, False), ("train", 2, 1, 1, 2, False)]


def test_stacked_tables_match_columns_by_name(spark):
    one, two = spark.createDataFrame([(1, "x")], "a int, b string"), spark.createDataFrame([("x", 1), ("y", 2)], "b string, a int")
    three = spark.createDataFrame([(3,)], "a int")
    assert sorted(_tuples(union_tables([one, two, three])), key=str) == [(1, "x"), (1, "x"), (2, "y"), (3, None)]


def test_csv_with_byte_order_mark_quoted_commas_and_quoted_numbers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "speed.csv")
    with open(path, "w", encoding="utf-8-sig") as file:
        file.write('"last_name, first_name",player_id,speed\n"Doe, Sam",1,"27.5"\n"O""Hara, Al",2,\n')
    rows = scan_csv(spark, path)
    assert rows.columns == ["last_name, first_name", "player_id", "speed"]
    assert _tuples(rows) == [("Doe, Sam", 1, 27.5), ('O"Hara, Al', 2, None)]


def test_any_spark_estimator_can_be_a_candidate(spark):
    rows = spark.createDataFrame([(float(i), float(i % 3), 2.0 * i + 1, i % 2) for i in range(20)], "a double, b double, label double, fold int")
    found = cross_validate(EstimatorCandidate("plain", LinearRegression()), rows, ["a", "b"], "label", "fold", 2)
    assert found.score < 1e-6
    assert all(abs(r["label"] - r["prediction"]) < 1e-3 for r in found.model.predict(rows).collect())


@pytest.fixture
def planted(spark, monkeypatch):
    """Six training and seven test players, made up; candidates are two equal mean forecasts."""
    schema = "player_id long, label double, a double"
    train = spark.createDataFrame([(i, float(i), 0.0) for i in range(1, 7)], schema)
    test = spark.createDataFrame([(11 + i, float(i), 0.0) for i in range(7)], schema)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(f"p{i}", i, i, f"b{i}", f"Last{i}", f"First{i}", i) for i in range(11, 18)],
                          "key_person string, key_mlbam long, key_fangraphs long, key_bbref string, name_last string, "
                          "name_first string, reg_order long").write.parquet(f"{root}/player_register.parquet")

    def data(spark, root, feature_set="both", folds=5):
        return SimpleNamespace(features=["a"], train=train, test=test, folds=folds,
                               train_folds=train.withColumn("fold", (F.col("player_id") % folds).cast("int")))

    monkeypatch.setattr(jobs, "ForecastData", data)
    monkeypatch.setattr(jobs, "default_candidates", lambda: [LinearCandidate("first", "mean"), LinearCandidate("second", "mean")])
    return root


def test_evaluation_names_players_and_reports_the_extremes(spark, planted, caplog):
    with caplog.at_level(logging.INFO, logger="seasoncast.jobs"):
        rows = jobs.evaluate_next_season(spark, planted).collect()
    assert [(r["player_id"], r["prediction"], r["error"]) for r in rows] == [(11 + i, 3.5, i - 3.5) for i in range(7)]
    assert (rows[0]["player_first"], rows[0]["player_last"]) == ("First11", "Last11")
    lines = [r.getMessage() for r in caplog.records]
    assert any("first chosen, test mse 4.25 over 7 rows" in line for line in lines)
    assert [line[line.index("'player_id'"):][:15] for line in lines if "over-forecast" in line] == [f"'player_id': {i}" for i in range(11, 16)]
    assert [line[line.index("'player_id'"):][:15] for line in lines if "under-forecast" in line] == [f"'player_id': {i}" for i in range(17, 12, -1)]


def test_the_first_of_equal_candidates_is_selected(spark, planted):
    # Three folds of two players three apart: each fold's mean forecast misses as the others' means say.
    folds = [(1, 4), (2, 5), (3, 6)]
    expected = sum(sum((x - (21 - a - b) / 4) ** 2 for x in (a, b)) / 2 for a, b in folds) / 3
    rows = jobs.select_model(spark, planted, folds=3).collect()
    assert [(r["candidate"], r["chosen"]) for r in rows] == [("first", True), ("second", False)]
    assert all(math.isclose(r["score"], expected) for r in rows)


def test_feature_sets_are_compared_by_their_own_selection(spark, planted):
    rows = jobs.compare_feature_sets(spark, planted).collect()
    assert sorted(r["feature_set"] for r in rows) == ["both", "conventional", "tracking"]
    assert {(r["train_rows"], r["test_rows"], r["candidate"], r["test_mse"]) for r in rows} == {(6, 7, "first", 4.25)}


def test_feature_sets_are_compared_side_by_side(spark, planted, monkeypatch):
    together, select = threading.Barrier(3), jobs._select

    def selected(*args):
        together.wait(30)
        return select(*args)

    monkeypatch.setattr(jobs, "_select", selected)
    assert [r["feature_set"] for r in jobs.compare_feature_sets(spark, planted).collect()] == ["conventional", "tracking", "both"]


def test_coverage_cleans_all_seasons_side_by_side(spark, planted, monkeypatch):
    together = threading.Barrier(3)

    def materialize(spark, table_dir, season, build):
        if table_dir.endswith("pitch_events"):
            together.wait(30)
        raise LookupError(table_dir)

    monkeypatch.setattr(recipes, "materialize", materialize)
    with pytest.raises(LookupError, match="pitch_events"):
        insights.source_coverage(spark, planted)


def test_one_failed_grid_point_does_not_spoil_the_others(spark, planted, monkeypatch):
    def train_specs(rows, features, label, fold, specs):
        """Errors as training would report them: point 0 diverges, points 5 and 7 are the best."""
        points = {s.key: s.key // 3 for s in specs}
        return {}, {key: (6, math.nan if point == 0 else 0.3 if point in (5, 7) else 1.0) for key, point in points.items()}

    monkeypatch.setattr(jobs, "train_specs", train_specs)
    rows = jobs.search_network_grid(spark, planted, folds=2).collect()
    assert len(rows) == 24
    assert [i for i, r in enumerate(rows) if r["failed"]] == [0] and rows[0]["cv_mse"] is None
    assert [i for i, r in enumerate(rows) if r["best"]] == [5]
    for threshold, passed in ((0.3, False), (0.31, True)):
        got = jobs.screen_experiments(spark, planted, threshold=threshold, folds=2).collect()
        assert _tuples(spark.createDataFrame(got)) == [("search_network_grid", 0.3, 0.3, passed)]
