"""Reports about players and sources: laws that hold on landed tables, and small tables built for one case."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasoncast import insights, jobs
from seasoncast.operators import ordering
from seasoncast.operators.neighbours import nearest_rows
from seasoncast.operators.selection import LinearCandidate
from seasoncast.plans import profiles, recipes, training
from seasoncast.sources.leaderboards import land_csv_seasons
from tests.conftest import data_dir


def test_attrition_keeps_exactly_the_players_of_the_sets(spark):
    folder = data_dir("sf0.01")
    found = insights.training_attrition(spark, folder).collect()
    assert len({(r.season, r.idfg) for r in found}) == len(found)
    sets = jobs.next_season_sets(spark, folder, "conventional").select("split", "player_id").distinct().collect()
    for season, split in ((2022, "train"), (2023, "test")):
        assert {r.player_id for r in found if r.season == season and r.fate == "kept"} == {r.player_id for r in sets if r.split == split}
    assert len({r.fate for r in found}) > 2


def test_correlations_equal_numpy(spark):
    folder = data_dir("sf0.01")
    sets = jobs.next_season_sets(spark, folder).toPandas()
    found = insights.feature_war_correlation(spark, folder).collect()
    assert len(found) == 2 * len(training.feature_columns(jobs.next_season_sets(spark, folder)))
    for row in found:
        part = sets[sets["split"] == row.split]
        x, y = part[row.feature].astype(float), part["label"].astype(float)
        assert row.rows == len(part)
        if x.min() == x.max():
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6)


def test_upcoming_forecast_covers_every_current_player(spark):
    folder = data_dir("sf0.01")
    mean = LinearCandidate("mean_baseline", "mean")
    found = insights.forecast_upcoming_season(spark, folder, candidates=[mean]).collect()
    players = training.season_features(spark, folder, 2024, "both").select("player_id").collect()
    assert Counter(r.player_id for r in found) == Counter(r.player_id for r in players)
    labels = [float(r.label) for r in jobs.next_season_sets(spark, folder).select("label").collect()]
    assert {(r.season, r.candidate) for r in found} == {(2025, "mean_baseline")}
    assert all(r.prediction == pytest.approx(np.mean(labels), abs=1e-6) for r in found)
    lasso = insights.forecast_upcoming_season(spark, folder, "conventional", candidates=[mean, LinearCandidate("lasso", "lasso", 0.1)]).collect()
    assert all(r.prediction is not None for r in lasso)


def test_comparables_equal_a_plain_search(spark):
    folder = data_dir("sf0.01")
    sets = jobs.next_season_sets(spark, folder)
    features = training.feature_columns(sets)
    past = sets.toPandas()
    players = training.conform(training.season_features(spark, folder, 2024, "both"), sets, ["player_id", *features]).toPandas()
    known, asked = past[features].to_numpy(float), players[features].to_numpy(float)
    spread = np.where(known.min(0) == known.max(0), 1, known.std(0))
    expected = []
    for player, point in zip(players["player_id"], asked):
        gaps = np.sqrt((((known - point) / spread) ** 2).sum(1))
        best = sorted((round(g, 6), p, 2022 if s == "train" else 2023) for g, p, s in zip(gaps, past["player_id"], past["split"]) if p != player)[:3]
        expected += [(player, i + 1, *near) for i, near in enumerate(best)]
    found = insights.player_comparables(spark, folder, k=3).collect()
    assert sorted((r.player_id, r.rank, round(r.distance, 6), r.past_player_id, r.past_season) for r in found) == sorted(expected)


@pytest.mark.parametrize("rows_per_block", [3, 1000])
def test_nearest_rows_with_ties_and_repeats(spark, rows_per_block):
    rows = spark.createDataFrame([(i % 4, i // 4, float(i % 3)) for i in range(24)] + [(9, 0, 50.0)] * 2, "id long, note int, x double")
    queries = spark.createDataFrame([(1, 0.0), (1, 0.0), (9, 49.0), (7, 1.0)], "id long, x double")
    found = nearest_rows(queries, rows, ["x"], "id", ["note"], 5, rows_per_block).collect()
    expected = Counter()
    for query in queries.collect():
        near = sorted((abs(r.x - query.x), r.id, r.note) for r in rows.collect() if r.id != query.id)[:5]
        expected.update((query.id, i + 1, key, note, gap) for i, (gap, key, note) in enumerate(near))
    assert Counter(map(tuple, found)) == expected
    assert nearest_rows(queries, rows.limit(0), ["x"], "id", ["note"]).count() == nearest_rows(queries.limit(0), rows, ["x"], "id", ["note"]).count() == 0


def test_sources_own_the_features_named_after_them(spark):
    folder = data_dir("sf0.01")
    sets = jobs.next_season_sets(spark, folder)
    found = training.feature_sources(spark, folder, sets, "both")
    assert [c for names in found.values() for c in names] == training.feature_columns(sets)
    for source in ("exit_velocity", "outfield_jump_features", "catcher_framing_features", "sprint_speed_features"):
        plain = [c for c in recipes.season_table(spark, folder, source, 2022).columns if c not in ("player_id", "season")]
        assert [c.removesuffix("_drop").removesuffix("_drop") for c in found[source]] == plain


def test_only_sources_that_a_model_uses_matter(spark):
    folder = data_dir("sf0.01")
    mean, lasso = LinearCandidate("mean_baseline", "mean"), LinearCandidate("lasso", "lasso", 0.1)
    found = insights.source_importance(spark, folder, candidates=[mean]).collect()
    assert len(found) == 11 and {r.rise for r in found} == {0.0}
    data = jobs.ForecastData(spark, folder)
    train, test = data.train.toPandas(), data.test
    model = lasso.fit(data.train, data.features, "label")
    owned = training.feature_sources(spark, folder, data.train, "both")
    for row in insights.source_importance(spark, folder, candidates=[lasso]).collect():
        levelled = test.withColumns({c: F.lit(float(train[c].astype(float).mean())) for c in owned[row.source]})
        for frame, mse in ((test, row.mse), (levelled, row.mse_without)):
            assert model.predict(frame).agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0] == pytest.approx(mse, rel=1e-6)


def test_tributaries_are_components_of_the_training_rows(spark):
    folder = data_dir("sf0.01")
    found = insights.tributary_forecast(spark, folder, candidates=[LinearCandidate("mean_baseline", "mean"), LinearCandidate("lasso", "lasso", 0.1)]).toPandas()
    sets = jobs.next_season_sets(spark, folder, "tracking")
    columns = training.feature_sources(spark, folder, sets, "tracking")["sprint_speed_features"]
    rows = sets.toPandas()
    train, test = (rows[rows["split"] == s] for s in ("train", "test"))
    assert sorted(found["player_id"]) == sorted(test["player_id"])
    low, high = train[columns].astype(float).min(), train[columns].astype(float).max()
    scaled = lambda part: np.where(high > low, (part[columns].astype(float) - low) / (high - low).replace(0, 1), 0.0)
    centre = scaled(train).mean(0)
    _, _, axes = np.linalg.svd(scaled(train) - centre, full_matrices=False)
    expected = (scaled(test) - centre) @ axes[:2].T
    for i in range(2):
        assert np.sort(np.abs(found[f"running_{i}"])) == pytest.approx(np.sort(np.abs(expected[:, i])), abs=1e-5)


def test_coverage_agrees_with_profiles_and_matrix(spark):
    folder = data_dir("sf0.01")
    found = insights.source_coverage(spark, folder).where("season = 2023").collect()
    assert len({r.player_id for r in found}) == len(found) and all(any(r[2:]) for r in found)
    ids = lambda df: {r.player_id for r in df.select("player_id").collect()}
    assert {r.player_id for r in found if r.pitched and r.exit_velocity and r.active_spin_features} == ids(profiles.pitcher_profile(spark, folder, 2023))
    assert {r.player_id for r in found if r.conventional_batting} == ids(profiles.conventional_matrix(spark, folder, 2023))


def test_repeated_seasons_are_found(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    nan = float("nan")
    rows = [("a", 0.0, 1), ("a", 0.0, 1), ("b", nan, 1), (None, None, 1), ("a", -0.0, 2), ("a", -0.0, 2), ("b", nan, 2), (None, None, 2), ("a", 0.0, 3), ("B", nan, 3), ("b", None, 3)]
    spark.createDataFrame(rows, "name string, value double, year long").write.parquet(f"{folder}/made_up.parquet")
    monkeypatch.setattr(insights, "LEADERBOARDS", {"made_up": "year"})
    assert sorted(tuple(r) for r in insights.repeated_seasons(spark, folder).collect()) == [
        ("made_up", 1, 2, 4, 4, 4, True), ("made_up", 1, 3, 4, 3, 1, False), ("made_up", 2, 3, 4, 3, 1, False)]


def test_slices_by_position(spark):
    rows = spark.range(1000).select((F.lit(999) - F.col("id")).alias("value"), F.lit(1).alias("_offset_note")).repartition(7)
    for slices in ([(0, 5), (3, 4), (998, 10), (5000, 2)], [(400, 0)], [(120, 300)], []):
        found = ordering.slice_rows(rows, ["value"], slices, rows_per_range=50).collect()
        expected = sorted({i for start, length in slices for i in range(start, start + length) if i < 1000})
        assert sorted((r.position, r.value) for r in found) == [(i, i) for i in expected]


def test_csv_files_land_as_one_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = '"player_name","player_id","pop_time"\n'
    # Names made up for the test.
    for name, text in {"speed_2022.csv": '" O""Hara, Ål ",1,"1.95"\n"Two\r\nLines\n",2,\n', "speed_2023.csv": ',3,"NaN"\n"",4,2\n" ",4,2\n" ",4,2\n'}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8-sig", newline="") as file:
            file.write(header + text)
    schema = spark.createDataFrame([], "player_name string, player_id long, pop_time double").schema
    paths = [f"{folder}/speed_{year}.csv" for year in (2022, 2023)]
    for _ in range(2):
        landed = land_csv_seasons(spark, paths, schema, f"{folder}/landed")
        assert sorted(map(tuple, landed.collect()), key=repr) == sorted([
            (' O"Hara, Ål ', 1, 1.95, 2022), ("Two\r\nLines\n", 2, None, 2022), (None, 3, None, 2023), (None, 4, 2.0, 2023), (" ", 4, 2.0, 2023), (" ", 4, 2.0, 2023)], key=repr)


def test_catcher_rows_without_a_team_are_pruned_when_rare(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, f"player {i}", None if i == 7 else "AAA", 2023, 2023, 1.5, 2023) for i in range(200)]
    spark.createDataFrame(rows, "player_id long, player_name string, team_name string, start_year long, end_year long, pop_time double, season int").write.parquet(f"{folder}/catcher_throwing.parquet")
    found = recipes.season_table(spark, folder, "catcher_throwing_features", 2023)
    assert found.columns == ["player_id", "start_year", "end_year", "pop_time", "season"]
    assert {r.player_id for r in found.collect()} == set(range(200)) - {7}
