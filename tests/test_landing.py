"""Landing corrections that move an event, and the recipes that the season store reports."""

from __future__ import annotations

import datetime
import glob
import tempfile

from pyspark.sql import functions as F

from seasoncast.plans.recipes import RECIPES, STORED_RECIPES, clean_season, season_table
from seasoncast.session import season_store


def delivery(spark, *rows):
    day = datetime.datetime
    return spark.createDataFrame([(g, 1, 1, day(y, 5, 1), speed, day(2025, 1, 1 + loaded)) for g, y, speed, loaded in rows],
                                 "game_pk long, at_bat_number int, pitch_number int, game_date timestamp, release_speed double, loaded_at timestamp")


def test_replaced_tables_are_cleaned_again(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for speed in (27.0, 28.5):
        rows = spark.createDataFrame([(1, "A, B", 50, speed, 2023)], "player_id long, last_name_first_name string, competitive_runs long, sprint_speed double, season long")
        rows.withColumn("position", F.lit("CF")).write.mode("overwrite").parquet(f"{folder}/sprint_speed.parquet")
        for _ in range(2):
            assert season_table(spark, folder, "sprint_speed_features", 2023).first()["sprint_speed"] == speed


def test_eight_recipes_are_stored():
    assert len(STORED_RECIPES) == 8
    assert not {"active_spin_features", "catcher_throwing_features"} & set(STORED_RECIPES)


def test_indicators_are_stored_as_one_column_of_codes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, "A, B", 50, 27.0, 2023, p) for i, p in enumerate(["CF", "1B", None, "CF"])]
    spark.createDataFrame(rows, "player_id long, last_name_first_name string, competitive_runs long, sprint_speed double, season long, position string").write.parquet(f"{folder}/sprint_speed.parquet")
    table = season_table(spark, folder, "sprint_speed_features", 2023)
    recipe = RECIPES["sprint_speed_features"]
    plain = clean_season(spark, folder, recipe, 2023)
    assert table.columns == plain.columns and table.dtypes == plain.dtypes
    assert sorted(table.collect()) == sorted(plain.collect())
    stored = spark.read.parquet(f"{season_store(spark, folder)}/sprint_speed_features/season=2023")
    assert "position" in stored.columns and not any(c.startswith("position_") for c in stored.columns)
