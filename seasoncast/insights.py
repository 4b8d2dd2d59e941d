"""Jobs about players and sources: who is forecast and who drops out, what the sources say and where they differ.

Like those in :mod:`seasoncast.jobs`, each takes ``(spark, root)`` and keyword parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasoncast.functions.columns import col_of
from seasoncast.jobs import SEASONS, ForecastData, default_candidates, materialize_seasons, select_candidate
from seasoncast.operators.joins import attach_names, crosswalk_ids
from seasoncast.operators.neighbours import nearest_rows
from seasoncast.operators.scaling import Standardizer, projections
from seasoncast.plans import training
from seasoncast.plans.profiles import stored_matrix
from seasoncast.plans.recipes import season_table
from seasoncast.session import cut_lineage
from seasoncast.sources.landing import PITCH_KEY
from seasoncast.sources.tables import day_window, read_table, scan_season, season_window

#: Leaderboards and the column that names a row's season.
LEADERBOARDS = {
    "batting_season": "season", "pitching_season": "season", "pitcher_contact": "year", "active_spin": "season", "catch_probability": "year",
    "outfield_jump": "year", "catcher_throwing": "season", "catcher_framing": "year", "sprint_speed": "season"}


def _past_and_current(spark: SparkSession, root: str, feature_set: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Players of past seasons with the WAR that followed (``label``), those of the latest season, and the features of both."""
    training.store_matrices(spark, root, feature_set, tracked=SEASONS)
    sets = training.stored_sets(spark, root, feature_set)
    features = training.feature_columns(sets)
    season = F.when(F.col("split") == "train", training.TRAIN_SEASON).otherwise(training.TEST_SEASON)
    past = sets.withColumn("past_season", season).drop("split")
    return past, training.conform(training.season_features(spark, root, max(SEASONS), feature_set), past, ["player_id", *features]), features


def forecast_upcoming_season(spark: SparkSession, root: str, feature_set: str = "both", folds: int = 5, candidates=None) -> DataFrame:
    """WAR that every player of the latest season is expected to reach in the next, by the candidate with the lowest
    cross-validated error over all past pairs of seasons."""
    past, players, features = _past_and_current(spark, root, feature_set)
    data = ForecastData.of(past, features, folds, ("player_id", "past_season", "label"))
    result = select_candidate(data, candidates or default_candidates())
    scored = result.model.predict(players).select("player_id", F.lit(max(SEASONS) + 1).alias("season"), F.col("prediction").cast("double").alias("prediction"),
                                                  F.lit(result.candidate).alias("candidate"))
    return attach_names(scored, read_table(spark, root, "player_register")).select(*scored.columns, "player_first", "player_last")


def player_comparables(spark: SparkSession, root: str, feature_set: str = "both", k: int = 10) -> DataFrame:
    """The ``k`` past player-seasons most like each current player, and the WAR that followed them.

    Features are standardised over the past rows; a player's own past does not count.
    """
    past, players, features = _past_and_current(spark, root, feature_set)
    scaler = Standardizer(features).fit(past)
    found = nearest_rows(scaler.transform(players), scaler.transform(past), features, "player_id", ["past_season", "label"], k)
    return found.select("player_id", "rank", F.col("near_player_id").alias("past_player_id"), "past_season", "distance", F.col("label").alias("next_war"))


#: Parts of a player's game and the sources that measure them.
TRIBUTARIES = {
    "pitching": ("pitcher_rollup", "exit_velocity", "active_spin_features"), "batting": ("batter_profile",),
    "fielding": ("catch_probability_features", "outfield_jump_features", "catcher_throwing_features", "catcher_framing_features"),
    "running": ("sprint_speed_features",)}


def tributary_forecast(spark: SparkSession, root: str, components: int = 2, folds: int = 5, candidates=None) -> DataFrame:
    """Next-season WAR from a few principal components each of pitching, batting, fielding and running.

    The components come from the training rows alone. The candidate with the lowest cross-validated
    error on them forecasts the test rows.
    """
    sets = training.stored_sets(spark, root, "tracking")
    train = sets.where("split = 'train'")
    sources = training.feature_sources(spark, root, sets, "tracking")
    flows = {f"{part}_{i}": x for part, names in TRIBUTARIES.items()
             for i, x in enumerate(projections(train, [c for name in names for c in sources[name]], components))}
    compressed = cut_lineage(sets.select("split", "player_id", "label", *(x.alias(name) for name, x in flows.items())))
    data = ForecastData.of(compressed.where("split = 'train'").drop("split"), list(flows), folds)
    best = select_candidate(data, candidates or default_candidates())
    return best.model.predict(compressed.where("split = 'test'").drop("split")).select(
        "player_id", F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"), F.lit(best.candidate).alias("candidate"), *flows)


def source_importance(spark: SparkSession, root: str, folds: int = 5, candidates=None) -> DataFrame:
    """How much the test error of the best model rises when all features of one source are set to their training means."""
    data = ForecastData(spark, root, "both", folds)
    sources = training.feature_sources(spark, root, data.train, "both")
    best = select_candidate(data, candidates or default_candidates())
    means = data.train.agg(*(F.avg(col_of(c).cast("double")).alias(c) for c in data.features)).first()
    # Every test row once as it is (without a source's name) and once for each source.
    tests = cut_lineage(data.test.withColumn("_row", F.monotonically_increasing_id()))
    variants = tests.withColumn("_without", F.explode(F.array(F.lit(""), *map(F.lit, sources))))
    levelled = [F.when(F.col("_without") == source, F.lit(means[c])).otherwise(col_of(c).cast("double")).alias(c) for source, names in sources.items() for c in names]
    scored = best.model.predict(variants.select("_row", "_without", "label", *levelled))
    errors = scored.select("_row", "_without", ((F.col("label").cast("double") - F.col("prediction")) ** 2).alias("error"))
    # Differences are taken row by row, so a model that ignores a source has a rise of exactly 0.
    whole = F.max(F.when(F.col("_without") == "", F.col("error"))).over(Window.partitionBy("_row"))
    found = {r["_without"]: r for r in errors.withColumn("rise", F.col("error") - whole).groupBy("_without").agg(F.avg("error").alias("mse"), F.avg("rise").alias("rise")).collect()}
    mse = found[""]["mse"] if found else None
    rows = [(name, len(columns), best.candidate, mse, *((mse + found[name]["rise"], found[name]["rise"]) if found else (None, None))) for name, columns in sources.items()]
    return spark.createDataFrame(rows, "source string, features long, candidate string, mse double, mse_without double, rise double")


def reconcile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Plate appearances and home runs as listed per batter and as the pitches show them.

    Only the latest delivery of a pitch counts. Listed batters without a tracking id have no counts,
    and batters that only the pitches know have no listed values.
    """
    pitches = read_table(spark, root, "pitches")
    in_season = reduce(Column.__or__, (day_window("game_date", *season_window(s), pitches.schema["game_date"].dataType) for s in SEASONS))
    # Distributed by plate appearance, which serves both the choice of deliveries and the first count.
    rows = pitches.select(*PITCH_KEY, "loaded_at", "game_date", "batter", "events").repartition("game_pk", "at_bat_number")
    latest = rows.withColumn("_rank", F.rank().over(Window.partitionBy(*PITCH_KEY).orderBy(F.desc("loaded_at")))).where((F.col("_rank") == 1) & in_season)
    ended = F.coalesce(F.bool_or(F.col("events") != "truncated_pa"), F.lit(False))
    appearances = latest.groupBy("game_pk", "at_bat_number", F.year("game_date").alias("season"), F.col("batter").alias("player_id")).agg(
        ended.alias("ended"), F.coalesce(F.bool_or(F.col("events") == "home_run"), F.lit(False)).alias("homer"))
    counted = appearances.groupBy("season", "player_id").agg(F.count_if("ended").alias("pa_counted"), F.count_if("homer").alias("hr_counted"))
    batting = read_table(spark, root, "batting_season").where(F.col("season").isin(*SEASONS)).select(
        F.col("season").cast("int").alias("season"), "idfg", F.col("pa").cast("long").alias("pa_listed"), F.col("hr").cast("long").alias("hr_listed"))
    listed = crosswalk_ids(batting, read_table(spark, root, "player_register"), "key_fangraphs", "key_mlbam", "idfg")
    both = listed.join(counted, ["season", "player_id"], "full")
    counts = [F.when(F.col("player_id").isNotNull(), F.coalesce(c, F.lit(0))).alias(c) for c in ("pa_counted", "hr_counted")]
    out = both.select("season", "idfg", "player_id", "pa_listed", counts[0], "hr_listed", counts[1])
    agrees = (F.col("pa_listed") == F.col("pa_counted")) & (F.col("hr_listed") == F.col("hr_counted"))
    return out.withColumn("agrees", F.coalesce(agrees, F.lit(False)))


def training_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Why players of a season are or aren't in the conventional training and test sets.

    ``fate`` is the first that holds: ``no_batting`` (no qualified batting row), ``no_id`` (no
    tracking id), ``no_next_season`` (no row in the next season's matrix), else ``kept``.
    """
    register = read_table(spark, root, "player_register")
    parts = []
    for season in (training.TRAIN_SEASON, training.TEST_SEASON):
        seen = reduce(DataFrame.union, [scan_season(read_table(spark, root, t), season).select("idfg") for t in ("batting_season", "pitching_season")]).distinct()
        batting = season_table(spark, root, "conventional_batting", season).select("idfg", F.lit(True).alias("batted")).distinct()
        following = stored_matrix(spark, root, "conventional_matrix", season + 1).select("player_id", F.lit(True).alias("next")).distinct()
        players = crosswalk_ids(seen, register, "key_fangraphs", "key_mlbam", "idfg").join(batting, "idfg", "left").join(following, "player_id", "left")
        fate = (F.when(F.col("batted").isNull(), "no_batting").when(F.col("player_id").isNull(), "no_id")
                .when(F.col("next").isNull(), "no_next_season").otherwise("kept"))
        parts.append(players.select(F.lit(season).alias("season"), "idfg", "player_id", fate.alias("fate")))
    return parts[0].union(parts[1])


def feature_war_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every feature with the next season's WAR, per split; null for constants."""
    sets = training.stored_sets(spark, root, "both")
    conventional = set(stored_matrix(spark, root, "conventional_matrix", training.TRAIN_SEASON).columns)
    features = training.feature_columns(sets)
    values = sets.select("split", F.col("label").cast("double").alias("label"), *(col_of(c).cast("double").alias(c) for c in features))
    rows = values.unpivot(["split", "label"], [col_of(c) for c in features], "feature", "value")
    spread = F.when((F.min("value") < F.max("value")) & (F.min("label") < F.max("label")), F.stddev_pop("value") * F.stddev_pop("label"))
    correlation = F.covar_pop("value", "label") / F.nullif(spread, F.lit(0.0))
    # A null stays null, which the bounds alone would not keep.
    bounded = F.when(F.col("correlation").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation")))
    source = F.when(F.col("feature").isin(sorted(conventional)), "conventional").otherwise("tracking")
    return (rows.groupBy("split", "feature").agg(F.count("*").alias("rows"), correlation.alias("correlation"))
            .select("split", "feature", source.alias("source"), "rows", bounded.alias("correlation")))


def team_batting_totals(spark: SparkSession, root: str) -> DataFrame:
    """Home runs, walks and players per season and franchise; rows whose team no code matches have a null franchise.

    A team may be written as any of its codes of that year, in any case. Of several franchises the first counts.
    """
    codes = F.explode(F.array(*(F.lower(c) for c in ("teamID", "franchID", "teamIDBR", "teamIDretro"))))
    franchises = (read_table(spark, root, "team_codes").select(F.col("yearID").alias("season"), codes.alias("code"), "franchID")
                  .where("code IS NOT NULL").groupBy("season", "code").agg(F.min("franchID").alias("franchise")))
    batting = read_table(spark, root, "batting_season").withColumn("code", F.lower("team"))
    walks = F.col("pa") * F.col("bb_pct")
    return (batting.join(franchises, ["season", "code"], "left").groupBy("season", "franchise")
            .agg(F.coalesce(F.sum("hr"), F.lit(0)).cast("long").alias("home_runs"),
                 F.coalesce(F.sum(F.when(~F.isnan(walks), walks)), F.lit(0.0)).alias("walks"), F.count_distinct("idfg").alias("players")))


def arsenal_change(spark: SparkSession, root: str, early: int = 4, late: int = 8) -> DataFrame:
    """Each pitcher's pitch types in two months of a season: number, mean speed and share in the strike zone."""
    pitches = read_table(spark, root, "pitches").withColumn("month", F.month("game_date")).where(F.col("month").isin(early, late) & F.col("pitch_type").isNotNull())
    speed = F.when(~F.isnan("release_speed"), F.col("release_speed"))
    in_zone = F.when(F.col("zone").isNotNull(), F.col("zone").between(1, 9).cast("int"))
    columns = [measure(month).alias(f"{name}_{what}") for what, measure in (
        ("pitches", lambda m: F.count_if(F.col("month") == m)), ("speed", lambda m: F.avg(F.when(F.col("month") == m, speed))),
        ("in_zone", lambda m: F.avg(F.when(F.col("month") == m, in_zone)))) for name, month in (("early", early), ("late", late))]
    return pitches.groupBy(F.year("game_date").alias("season"), "pitcher", "pitch_type").agg(*columns)


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season and player, which sources have a row for them."""
    register = read_table(spark, root, "player_register")
    recipes = ("conventional_batting", "conventional_pitching", "exit_velocity", "active_spin_features", "catch_probability_features", "outfield_jump_features",
               "catcher_throwing_features", "catcher_framing_features", "sprint_speed_features")
    names = ["pitched", "batted", *recipes]
    # All seasons that are not stored yet are cleaned side by side.
    materialize_seasons(spark, root, SEASONS)
    parts = []
    for season in SEASONS:
        events = season_table(spark, root, "pitch_events", season)
        ids = {"pitched": events.select(F.col("pitcher").alias("player_id")), "batted": events.select(F.col("batter").alias("player_id"))}
        for name in recipes:
            table = season_table(spark, root, name, season)
            ids[name] = crosswalk_ids(table.select("idfg"), register, "key_fangraphs", "key_mlbam", "idfg") if name.startswith("conventional") else table
        parts += [rows.select(F.lit(season).alias("season"), F.col("player_id").cast("long").alias("player_id"), F.lit(name).alias("source")).distinct() for name, rows in ids.items()]
    found = reduce(DataFrame.union, parts).where("player_id IS NOT NULL")
    return found.groupBy("season", "player_id").agg(*(F.bool_or(F.col("source") == name).alias(name) for name in names))


def repeated_seasons(spark: SparkSession, root: str) -> DataFrame:
    """For each leaderboard and pair of its seasons, how many rows they share but for the season; ``repeated`` if all."""
    parts = []
    for source, period in LEADERBOARDS.items():
        table = read_table(spark, root, source)
        rest = [col_of(c) for c in table.columns if c != period]
        held = table.groupBy(F.struct(*rest).alias("row"), col_of(period).cast("int").alias("season")).agg(F.count("*").alias("n"))
        sizes = held.groupBy("season").agg(F.sum("n").alias("rows"))
        # A row has at most one entry per season here.
        seasons = held.groupBy("row").agg(F.collect_list(F.struct("season", "n")).alias("held")).where(F.size("held") > 1).select("held")
        pairs = (seasons.select("held", F.explode("held").alias("a")).select("a", F.explode("held").alias("b")).where("a.season < b.season")
                 .groupBy(F.col("a.season").alias("season_a"), F.col("b.season").alias("season_b")).agg(F.sum(F.least("a.n", "b.n")).alias("shared")))
        both = (sizes.agg(F.collect_list(F.struct("season", "rows")).alias("held")).select("held", F.explode("held").alias("a")).select("a", F.explode("held").alias("b"))
                .where("a.season < b.season").select(F.col("a.season").alias("season_a"), F.col("b.season").alias("season_b"), F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b")))
        parts.append(both.join(pairs, ["season_a", "season_b"], "left").select(
            F.lit(source).alias("source"), "season_a", "season_b", "rows_a", "rows_b", F.coalesce("shared", F.lit(0)).cast(T.LongType()).alias("shared")))
    return reduce(DataFrame.union, parts).withColumn("repeated", (F.col("shared") == F.col("rows_a")) & (F.col("shared") == F.col("rows_b")))
