"""Level ranks, team schedules and per-series histograms on small tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seasoncast.operators.binning import histogram
from seasoncast.operators.ordering import rank_levels
from seasoncast.plans.schedules import league_schedule


def test_ranks_of_many_levels(spark):
    rows = spark.range(40_000).select(F.format_string("v%05d", F.col("id") % 20_000).alias("team"), "id")
    ranked = rank_levels(rows, "team", "code")
    assert ranked.count() == 40_000
    assert ranked.where(F.col("code") != F.col("id") % 20_000).count() == 0


def test_ranks_sort_upper_case_first_and_keep_missing_values(spark):
    rows = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "team string")
    got = sorted(((r["team"], r["code"]) for r in rank_levels(rows, "team", "code").collect()), key=str)
    assert got == [("B", 0), ("a", 1), ("b", 2), ("b", 2), (None, None)]


def test_league_schedule_lists_a_game_once_for_each_team(spark):
    day = dt.datetime(2023, 5, 1)
    pitches = spark.createDataFrame(
        [(1, day, "A", "B"), (1, day, "A", "B"), (2, day, "B", "C"), (3, dt.datetime(2022, 5, 1), "A", "C"), (4, day, None, "C")],
        "game_pk long, game_date timestamp, home_team string, away_team string")
    got = sorted((r["team"], r["game_pk"], str(r["opponent"]), r["home"]) for r in league_schedule(pitches, 2023).collect())
    assert got == [("A", 1, "B", True), ("B", 1, "A", False), ("B", 2, "C", True), ("C", 2, "B", False), ("C", 4, "None", False)]


def test_each_series_has_its_own_histogram_range(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 2.0), ("b", 5.0), ("b", None)], "split string, x double")
    got = sorted(tuple(r) for r in histogram(rows, "x", 2, series="split").collect())
    assert got == [("a", 0, 0.0, 1.0, 1), ("a", 1, 1.0, 2.0, 2), ("b", 0, 4.5, 5.0, 0), ("b", 1, 5.0, 5.5, 1)]
