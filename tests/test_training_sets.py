"""Next-season pairing and the conventional matrix on tables built in the test (made-up players)."""

from __future__ import annotations

import os
import tempfile
import threading

from seasoncast.plans import profiles, training


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def _landed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bat = "idfg long, season long, name string, team string, age long, pa long, war double"
    pit = "idfg long, season long, name string, team string, age long, ip double, war double"
    # Invented players: ids 1 and 2 bat, 2 and 3 pitch; 1 plays 2022 and 2023, 2 plays 2022 and 2024.
    _write(spark, root, "batting_season", [(1, 2022, "A", "X", 25, 100, 1.0), (1, 2023, "A", "X", 26, 90, 2.0),
                                           (2, 2022, "B", "Y", 30, 50, 0.5), (2, 2024, "B", "Y", 32, 40, 0.7)], bat)
    _write(spark, root, "pitching_season", [(2, 2022, "B", "Y", 30, 40.0, 3.0), (3, 2022, "C", "Z", 28, 60.0, 2.5)], pit)
    _write(spark, root, "player_register",
           [("p1", 101, 1, "A", "a", 1, None), ("p2", 102, 2, "B", "b", 2, None), ("p3", 103, 3, "C", "c", 3, None)],
           "key_person string, key_mlbam long, key_fangraphs long, name_last string, name_first string, "
           "reg_order long, key_bbref string")
    return root


def test_conventional_matrix_keeps_batting_side(spark):
    root = _landed(spark)
    store = os.path.join(root, "store")
    rows = {r["player_id"]: r for r in profiles.conventional_matrix(spark, root, 2022, store).collect()}
    assert sorted(rows) == [101, 102]
    assert rows[101]["ip"] == 0.0 and rows[101]["age_p"] == 0
    assert rows[102]["war"] == 0.5 and rows[102]["ip"] == 40.0


def test_pairs_join_on_the_key_not_the_position(spark):
    root = _landed(spark)
    store = os.path.join(root, "store")
    sets = training.next_season_sets(spark, root, "conventional", store)
    got = [(r["split"], r["player_id"], r["label"]) for r in sets.collect()]
    assert got == [("train", 101, 2.0)]


def test_spin_gaps_are_filled_not_pruned(spark):
    from seasoncast import jobs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spin_cols = ["active_spin_4s", "active_spin_si", "active_spin_fc", "active_spin_ch", "active_spin_cu",
                 "active_spin_sl", "active_spin_st"]
    # Made-up pitchers: 101 of them, one with a single missing spin value (under 1% of the season).
    spin = [(f"Pitcher{i}, Test", "R" if i % 2 else "L", *([None] if i == 7 else [0.5]), *[0.4] * 6, 2023)
            for i in range(101)]
    _write(spark, root, "active_spin", spin,
           "last_name_first_name string, pitch_hand string, " + ", ".join(f"{c} double" for c in spin_cols)
           + ", season int")
    register = [(f"p{i}", 1000 + i, None, None, f"Pitcher{i}", "Test", 2020.0, 2024.0, i) for i in range(101)]
    _write(spark, root, "player_register", register,
           "key_person string, key_mlbam long, key_fangraphs long, key_bbref string, name_last string, "
           "name_first string, mlb_played_first double, mlb_played_last double, reg_order long")
    out = {r["player_id"]: r for r in jobs.active_spin_features(spark, root, 2023).collect()}
    assert len(out) == 101
    assert out[1007]["active_spin_4s"] == 0.0 and out[1007]["pitch_hand_R"] == 1.0


def test_seasons_of_a_forecast_are_cleaned_side_by_side(monkeypatch):
    together, built = threading.Barrier(3), []

    def season_table(spark, root, name, season, store):
        if name == "pitch_events":
            together.wait(30)

    monkeypatch.setattr(training, "season_table", season_table)
    monkeypatch.setattr(training, "stored_matrix", lambda spark, root, name, season, store: built.append((name, season)))
    training.store_matrices(None, "", "both", tracked=(2022, 2023, 2024))
    assert sorted(built) == [(name, season) for name in ("conventional_matrix", "tracking_matrix") for season in (2022, 2023, 2024)]
