"""Next-season training and test sets.

Season t's features are paired with season t+1's WAR by joining on the player key,
never by row position, so a player missing in t+1 simply drops out. Season t's own
WAR is never a feature. The test split is conformed to the training split's columns
by name; a column the test season lacks is 0.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.operators.joins import suffix_clashes
from seasoncast.plans.profiles import PROFILE_COLUMNS, stored_matrix
from seasoncast.plans.recipes import STORED_RECIPES, season_table
from seasoncast.session import season_store
from seasoncast.sources.store import materialize

FEATURE_SETS = ("conventional", "tracking", "both")
NON_FEATURES = ("split", "player_id", "label")
TRAIN_SEASON, TEST_SEASON = 2022, 2023


def season_features(spark: SparkSession, root: str, season: int, feature_set: str,
                    store: str | None = None) -> DataFrame:
    """Feature rows of one season for ``feature_set`` (conventional, tracking or both)."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"feature set must be one of {FEATURE_SETS}, not {feature_set!r}")
    if feature_set == "tracking":
        return stored_matrix(spark, root, "tracking_matrix", season, store).drop("season")
    conv = stored_matrix(spark, root, "conventional_matrix", season, store).drop("war", "season")
    if feature_set == "conventional":
        return conv
    track = stored_matrix(spark, root, "tracking_matrix", season, store).drop("season")
    clash = suffix_clashes(conv.columns, track, ["player_id"], "_x")
    if clash.columns != track.columns:
        raise ValueError("conventional and tracking features share column names")
    return conv.join(track, ["player_id"], "left").na.fill(0)


def season_labels(spark: SparkSession, root: str, season: int, store: str | None = None) -> DataFrame:
    """The season's WAR per player, the label of the previous season's features."""
    return stored_matrix(spark, root, "conventional_matrix", season, store).select(
        "player_id", F.col("war").alias("label"))


def conform(df: DataFrame, template: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` with the template's types; a column ``df`` lacks becomes 0."""
    types = {f.name: f.dataType for f in template.schema.fields}
    have = set(df.columns)
    return df.select(*[(F.col(f"`{c}`") if c in have else F.lit(0)).cast(types[c]).alias(c) for c in columns])


def next_season_sets(spark: SparkSession, root: str, feature_set: str = "both",
                     store: str | None = None, train_season: int = TRAIN_SEASON,
                     test_season: int = TEST_SEASON) -> DataFrame:
    """Training (train_season -> +1) and test (test_season -> +1) rows:
    split, player_id, label, then the training season's feature columns."""
    train_x = season_features(spark, root, train_season, feature_set, store)
    test_x = season_features(spark, root, test_season, feature_set, store)
    train = train_x.join(season_labels(spark, root, train_season + 1, store), ["player_id"], "inner")
    test = test_x.join(season_labels(spark, root, test_season + 1, store), ["player_id"], "inner")
    features = [c for c in train_x.columns if c != "player_id"]
    head = ["split", "player_id", "label"]
    train = train.withColumn("split", F.lit("train"))
    test = test.withColumn("split", F.lit("test"))
    train = train.select(*head, *[F.col(f"`{c}`") for c in features])
    test = conform(test, train, head + features)
    return train.unionByName(test)


def stored_sets(spark: SparkSession, root: str, feature_set: str = "both", store: str | None = None) -> DataFrame:
    """:func:`next_season_sets` kept in the season store (one table per feature set), so model
    jobs read the assembled rows instead of re-running the joins."""
    table_dir = f"{store or season_store(spark, root)}/next_season_sets_{feature_set}"

    def build() -> DataFrame:
        store_matrices(spark, root, feature_set, store)
        return next_season_sets(spark, root, feature_set, store)

    return materialize(spark, table_dir, TRAIN_SEASON, build)[0].drop("season")


def store_matrices(spark: SparkSession, root: str, feature_set: str, store: str | None = None,
                   tracked: tuple[int, ...] = (TRAIN_SEASON, TEST_SEASON), threads: int = 8) -> None:
    """Build the season matrices a pair of sets reads, and the cleaned seasons before them, as concurrent
    Spark jobs. Tracking matrices are built for the ``tracked`` seasons."""
    needed = {("conventional_matrix", s) for s in (TRAIN_SEASON, TRAIN_SEASON + 1, TEST_SEASON, TEST_SEASON + 1)}
    if feature_set != "conventional":
        needed |= {("tracking_matrix", s) for s in tracked}
    recipes = {"conventional_matrix": CONVENTIONAL_SOURCES, "tracking_matrix": [name for name in STORED_RECIPES if name not in CONVENTIONAL_SOURCES]}
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        # Pitch events take longest and start first.
        cleaned = sorted({(name, s) for matrix, s in needed for name in recipes[matrix]}, key=lambda item: (item[0] != "pitch_events", item))
        list(pool.map(lambda item: season_table(spark, root, *item, store), cleaned))
        list(pool.map(lambda item: stored_matrix(spark, root, item[0], item[1], store), sorted(needed)))


def feature_columns(sets: DataFrame) -> list[str]:
    return [c for c in sets.columns if c not in NON_FEATURES]


#: Where the features of each set come from, in the order in which the set holds them.
CONVENTIONAL_SOURCES = ("conventional_batting", "conventional_pitching")
TRACKING_SOURCES = ("pitcher_rollup", "exit_velocity", "active_spin_features", "batter_profile", "catch_probability_features", "outfield_jump_features",
                    "catcher_throwing_features", "catcher_framing_features", "sprint_speed_features")
SOURCES = {"conventional": CONVENTIONAL_SOURCES, "tracking": TRACKING_SOURCES, "both": CONVENTIONAL_SOURCES + TRACKING_SOURCES}


def feature_sources(spark: SparkSession, root: str, sets: DataFrame, feature_set: str) -> dict[str, list[str]]:
    """The features of ``sets`` that each source gives.

    Joins rename clashing columns but keep their order, so a feature's place tells its source.
    """
    left, out = feature_columns(sets), {}
    for source in SOURCES[feature_set]:
        rolled = source in ("pitcher_rollup", "batter_profile")
        columns = PROFILE_COLUMNS if rolled else season_table(spark, root, source, TRAIN_SEASON).columns
        size = sum(c not in ("idfg", "player_id", "season", "war") for c in columns)
        out[source], left = left[:size], left[size:]
    if left:
        raise ValueError(f"features of no known source: {left}")
    return out


def check_shapes(sets: DataFrame) -> DataFrame:
    """One row per split: rows, distinct keys, feature columns, label rows, and ``ok`` = every
    row has a label and keys are unique. The splits share one table, hence their columns."""
    cols = feature_columns(sets)
    stats = sets.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("keys"),
        F.count("label").alias("label_rows"))
    return stats.select(
        "split", "rows", "keys", F.lit(len(cols)).cast("int").alias("columns"), "label_rows",
        ((F.col("rows") == F.col("label_rows")) & (F.col("keys") == F.col("rows"))).alias("ok"))
