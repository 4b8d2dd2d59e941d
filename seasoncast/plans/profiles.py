"""Per-player season profiles built from the cleaned season tables.

* pitcher and batter profiles roll the cleaned pitch events up to one row per player;
  the pitcher profile is inner-joined with contact allowed and spin;
* the fielding profile full-outer-joins catch probability, jump, throwing and framing;
* the conventional matrix joins cleaned batting and pitching on the conventional id and
  maps it to the tracking id; the tracking matrix joins the four tracking profiles.

Roll-ups aggregate before any join, so only one row per player crosses the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.operators.aggregates import rollup_indicators
from seasoncast.operators.joins import crosswalk_ids, join_chain, join_two_sided
from seasoncast.plans.recipes import DESCRIPTIONS, EVENTS, PITCH_TYPES, RELEASE_MEASURES, season_table
from seasoncast.session import season_store
from seasoncast.sources.store import materialize
from seasoncast.sources.tables import read_table

# Roll-up columns in output order: pitch-type counts, release means, outcome and result counts.
PROFILE_INDICATORS = ([f"pitch_type_{c}" for c in PITCH_TYPES] + [f"events_{c}" for c in EVENTS]
                      + [f"description_{c}" for c in DESCRIPTIONS])
PROFILE_COLUMNS = ([f"pitch_type_{c}" for c in PITCH_TYPES] + list(RELEASE_MEASURES)
                   + [f"events_{c}" for c in EVENTS] + [f"description_{c}" for c in DESCRIPTIONS])


def _with_season(df: DataFrame, season: int) -> DataFrame:
    return df.drop("season").withColumn("season", F.lit(int(season)))


def role_profile(spark: SparkSession, root: str, season: int, role: str,
                 store: str | None = None) -> DataFrame:
    """One row per player in ``role`` (pitcher or batter): code counts and release means
    over the season's cleaned pitch events (filled values count, as stored)."""
    events = season_table(spark, root, "pitch_events", season, store)
    rolled = rollup_indicators(events, role, PROFILE_INDICATORS, RELEASE_MEASURES)
    return _with_season(rolled.select(F.col(role).alias("player_id"), *PROFILE_COLUMNS), season)


def batter_profile(spark: SparkSession, root: str, season: int, store: str | None = None) -> DataFrame:
    return role_profile(spark, root, season, "batter", store)


def pitcher_profile(spark: SparkSession, root: str, season: int, store: str | None = None) -> DataFrame:
    """Pitcher roll-up inner-joined with contact allowed and spin; later clashing names get ``_drop``."""
    rolled = role_profile(spark, root, season, "pitcher", store).drop("season")
    velo = season_table(spark, root, "exit_velocity", season, store).drop("season")
    spin = season_table(spark, root, "active_spin_features", season, store).drop("season")
    return _with_season(join_chain([rolled, velo, spin], ["player_id"], "inner", "_drop"), season)


def fielding_profile(spark: SparkSession, root: str, season: int, store: str | None = None) -> DataFrame:
    """Catch probability, jump, throwing and framing, full-outer-joined and zero-filled."""
    parts = [season_table(spark, root, name, season, store).drop("season")
             for name in ("catch_probability_features", "outfield_jump_features",
                          "catcher_throwing_features", "catcher_framing_features")]
    return _with_season(join_chain(parts, ["player_id"], "full", "_drop").na.fill(0), season)


def stored_matrix(spark: SparkSession, root: str, name: str, season: int, store: str | None = None) -> DataFrame:
    """A season of ``conventional_matrix`` or ``tracking_matrix``, kept in the season store so
    that the wide join plans run once per season and later jobs read a plain table."""
    build = {"conventional_matrix": conventional_matrix, "tracking_matrix": tracking_matrix}[name]
    table_dir = f"{store or season_store(spark, root)}/{name}"
    return materialize(spark, table_dir, season, lambda: build(spark, root, season, store))[0]


def conventional_matrix(spark: SparkSession, root: str, season: int, store: str | None = None) -> DataFrame:
    """Batting and pitching joined on the conventional id; the batting side's id, mapped to the
    tracking id, keys the row, and the batting WAR is the season's score.

    Rows whose id does not map (including pitchers without a batting row) are dropped;
    holes are filled with 0.
    """
    bat = season_table(spark, root, "conventional_batting", season, store).drop("season")
    pit = season_table(spark, root, "conventional_pitching", season, store).drop("season")
    bat = bat.withColumn("_batting_id", F.col("idfg"))
    joined = join_two_sided(bat, pit, ["idfg"], "_h", "_p", "full")
    joined = joined.withColumnRenamed("war_h", "war").drop("war_p")
    register = read_table(spark, root, "player_register")
    mapped = crosswalk_ids(joined, register, "key_fangraphs", "key_mlbam", "_batting_id")
    mapped = mapped.where(F.col("player_id").isNotNull())
    rest = [c for c in mapped.columns if c not in ("player_id", "idfg", "_batting_id")]
    return _with_season(mapped.select("player_id", *rest).na.fill(0), season)


def tracking_matrix(spark: SparkSession, root: str, season: int, store: str | None = None) -> DataFrame:
    """Pitcher, batter, fielding and running profiles full-outer-joined; a name already taken
    by an earlier input gets ``_drop``; holes are filled with 0."""
    parts = [pitcher_profile(spark, root, season, store), batter_profile(spark, root, season, store),
             fielding_profile(spark, root, season, store),
             season_table(spark, root, "sprint_speed_features", season, store)]
    parts = [p.drop("season") for p in parts]
    return _with_season(join_chain(parts, ["player_id"], "full", "_drop").na.fill(0), season)
