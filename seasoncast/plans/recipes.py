"""Dataset recipes: how each landed season table becomes a cleaned, numeric season table.

A recipe names its source table, how a season is selected (a period column or the
regular-season date window), minimum-volume qualifiers, an optional preparation step,
and a :class:`CleanSpec`. The cleaner is fitted on each season separately. Stored
recipes go through the season store, so a season is cleaned once and read back after.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.operators.cleaning import Canonicalizer, CanonicalModel, CleanSpec, with_indicators
from seasoncast.operators.joins import resolve_names
from seasoncast.session import season_store
from seasoncast.sources.store import materialize
from seasoncast.sources.tables import read_table, scan_event_range, scan_qualified, season_window

# Pitch-type codes counted by the pitcher and batter roll-ups.
PITCH_TYPES = ("CH", "CS", "CU", "EP", "FA", "FC", "FF", "KC", "KN", "PO", "SI", "SL", "SV")
# Plate-appearance outcomes counted by the roll-ups.
EVENTS = ("catcher_interf", "double", "double_play", "field_error", "field_out", "fielders_choice",
          "fielders_choice_out", "force_out", "grounded_into_double_play", "hit_by_pitch", "home_run",
          "sac_bunt", "sac_fly", "sac_fly_double_play", "single", "strikeout", "strikeout_double_play",
          "triple", "triple_play", "truncated_pa", "walk")
# Pitch results counted by the roll-ups.
DESCRIPTIONS = ("ball", "blocked_ball", "bunt_foul_tip", "called_strike", "foul", "foul_bunt", "foul_tip",
                "hit_by_pitch", "hit_into_play", "missed_bunt", "pitchout", "swinging_strike",
                "swinging_strike_blocked")
# Release measures averaged by the roll-ups.
RELEASE_MEASURES = ("release_speed", "release_pos_x", "release_pos_z")
# Pitch-type codes that exist in only some seasons; their indicators are removed.
UNSTABLE_PITCH_TYPES = ("FO", "FS", "ST", "SC")

ROLLUP_CODES = {"pitch_type": PITCH_TYPES, "events": EVENTS, "description": DESCRIPTIONS}

NAME_COLUMN = "last_name_first_name"


def _frame_id_to_long(df: DataFrame, spark: SparkSession, root: str, season: int) -> DataFrame:
    """Framing ids arrive as numeric text, sometimes with a zero fraction ("512345.0")."""
    return df.withColumn("player_id", F.col("player_id").cast("decimal(38,6)").cast("long"))


def _spin_ids(df: DataFrame, spark: SparkSession, root: str, season: int) -> DataFrame:
    """Spin rows carry only a name: attach the tracking id by exact register match (as the last column)."""
    register = read_table(spark, root, "player_register")
    return resolve_names(df, register, NAME_COLUMN).drop("_last", "_first_name")


@dataclass(frozen=True)
class Recipe:
    """How one landed table becomes a cleaned season table."""

    name: str
    table: str
    spec: CleanSpec
    period: str | None = "season"
    window_column: str | None = None
    minimums: tuple[tuple[str, float], ...] = ()
    prepare: Callable[[DataFrame, SparkSession, str, int], DataFrame] | None = None
    renames: dict[str, str] = field(default_factory=dict)
    required_key: str | None = None
    stored: bool = True


RECIPES: dict[str, Recipe] = {r.name: r for r in [
    Recipe("conventional_batting", "batting_season", CleanSpec(
        exclude=("name", "team", "season", "wrc_plus", "minus_wpa", "pace_pi", "ev", "barrel_pct"), keys=("idfg",)),
        minimums=(("pa", 1),)),
    Recipe("conventional_pitching", "pitching_season", CleanSpec(
        exclude=("name", "team", "season", "wpa_li", "fa_pct_sc", "stuff_plus"), keys=("idfg",)),
        minimums=(("ip", 10),)),
    Recipe("pitch_events", "pitches", CleanSpec(
        exclude=("player_name", "des", "home_team", "away_team", "game_year"),
        onehot=("pitch_type", "events", "description", "stand", "p_throws", "bb_type"),
        flags=("on_3b", "on_2b", "on_1b"), keys=("game_pk", "pitcher", "batter"),
        drop_levels={"pitch_type": UNSTABLE_PITCH_TYPES},
        layout=("key", "game_date", "flag", "float", "onehot", "nanos", "int")),
        period=None, window_column="game_date"),
    Recipe("exit_velocity", "pitcher_contact", CleanSpec(
        exclude=(NAME_COLUMN,), keys=("player_id",)), period="year"),
    Recipe("active_spin_features", "active_spin", CleanSpec(
        exclude=(NAME_COLUMN, "season"), onehot=("pitch_hand",), keys=("player_id",),
        layout=("key", "onehot", "float"), threshold=0.0),  # spin gaps are filled, never pruned
        prepare=_spin_ids, required_key="player_id", stored=False),
    Recipe("catch_probability_features", "catch_probability", CleanSpec(
        exclude=(NAME_COLUMN, "year", "outs_above_average"), keys=("player_id",)), period="year"),
    Recipe("outfield_jump_features", "outfield_jump", CleanSpec(
        exclude=(NAME_COLUMN, "year", "outs_above_average"), keys=("resp_fielder_id",)),
        period="year", renames={"resp_fielder_id": "player_id"}),
    Recipe("catcher_throwing_features", "catcher_throwing", CleanSpec(
        exclude=("season",), keys=("player_id",)), stored=False),
    Recipe("catcher_framing_features", "catcher_framing", CleanSpec(
        exclude=("player_name", "year"), keys=("player_id",)),
        period="year", prepare=_frame_id_to_long),
    Recipe("sprint_speed_features", "sprint_speed", CleanSpec(
        exclude=(NAME_COLUMN, "team_id", "team", "season"), onehot=("position",), keys=("player_id",),
        layout=("key", "int", "float", "onehot")),
        minimums=(("competitive_runs", 1),)),
]}

# Recipes whose cleaned seasons are kept in the season store.
STORED_RECIPES = tuple(name for name, r in RECIPES.items() if r.stored)


def raw_season(spark: SparkSession, root: str, recipe: Recipe, season: int) -> DataFrame:
    """The landed rows of one season that the recipe cleans."""
    df = read_table(spark, root, recipe.table)
    if recipe.window_column:
        start, end = season_window(season)
        df = scan_event_range(df, start, end, recipe.window_column)
    else:
        df = scan_qualified(df, season, recipe.minimums, recipe.period)
    if recipe.window_column and recipe.minimums:
        df = scan_qualified(df, None, recipe.minimums)
    if recipe.prepare is not None:
        df = recipe.prepare(df, spark, root, season)
    return df


def fit_season(spark: SparkSession, root: str, recipe: Recipe, season: int) -> tuple[CanonicalModel, DataFrame]:
    """Fit the recipe's cleaner on one season; returns the model and the raw rows."""
    raw = raw_season(spark, root, recipe, season)
    return Canonicalizer(recipe.spec).fit(raw), raw


def clean_season(spark: SparkSession, root: str, recipe: Recipe, season: int, coded: bool = False) -> DataFrame:
    """Cleaned rows of one season, with ``season`` as the last column; with level codes for indicators if ``coded``."""
    model, raw = fit_season(spark, root, recipe, season)
    out = model.transform_coded(raw) if coded else model.transform(raw)
    if recipe.renames:
        out = out.withColumnsRenamed(recipe.renames)
    if recipe.required_key:
        out = out.where(F.col(recipe.required_key).isNotNull())
    return out.withColumn("season", F.lit(int(season)))


def season_table(spark: SparkSession, root: str, name: str, season: int,
                 store: str | None = None) -> DataFrame:
    """One cleaned season of recipe ``name``: from the store for stored recipes, else computed."""
    return season_table_built(spark, root, name, season, store)[0]


def season_table_built(spark: SparkSession, root: str, name: str, season: int,
                       store: str | None = None) -> tuple[DataFrame, bool]:
    """Like :func:`season_table`, also telling whether this call built the stored season."""
    recipe = RECIPES[name]
    if not recipe.stored:
        return clean_season(spark, root, recipe, season), True
    table_dir = f"{store or season_store(spark, root)}/{name}"
    stored, built = materialize(spark, table_dir, season, lambda: clean_season(spark, root, recipe, season, coded=True))
    return with_indicators(stored), built


# Movement leaderboards (one row per pitcher and pitch type) have no landed table of their
# own; callers pass the leaderboard frame.
MOVEMENT_SPEC = CleanSpec(
    exclude=("year", "team_name", "team_name_abbrev", NAME_COLUMN, "pitch_type_name", "league_break_z"),
    onehot=("pitch_hand", "pitch_type"), keys=("pitcher_id",))


def pitch_movement_features(leaderboard: DataFrame, season: int, period: str = "year") -> DataFrame:
    """Clean one season of a movement leaderboard: hand and pitch-type indicators, numeric rest."""
    rows = leaderboard.where(F.col(period) == F.lit(season))
    model = Canonicalizer(MOVEMENT_SPEC).fit(rows)
    return model.transform(rows).withColumn("season", F.lit(int(season)))
