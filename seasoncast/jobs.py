"""Jobs: each function reads the landed tables under ``root`` and returns a DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters with sensible defaults, so a
scheduler can run it over a folder of landed tables. Cleaned seasons are kept in the
season store (see :mod:`seasoncast.sources.store`), so the forecasting jobs clean each
season once and read it back afterwards.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.functions.columns import epoch_nanos, name_parts, residual
from seasoncast.operators import aggregates, binning, clustering, ordering
from seasoncast.operators.cleaning import (
    learn_levels,
    onehot_columns,
    presence_flag,
    prune_sparse_nulls as prune_rows,
)
from seasoncast.operators.grids import BoostingGrid, ForestGrid, Grid, LassoGrid
from seasoncast.operators.joins import attach_names as attach_register_names
from seasoncast.operators.joins import crosswalk_ids as crosswalk
from seasoncast.operators.joins import resolve_names as resolve
from seasoncast.operators.linear import ALL_ROWS, holdout_errors, linear_stats, solve_fold_models
from seasoncast.operators.neural import NetCandidate, NetConfig, NetSpec, train_specs
from seasoncast.operators.ordering import rank_levels
from seasoncast.operators.scaling import Standardizer, min_max_scale as scale_min_max, pca
from seasoncast.operators.selection import (
    CVResult,
    LinearCandidate,
    BoostingCandidate,
    ForestCandidate,
    cross_validate_all,
    pick_best,
    selection_table,
)
from seasoncast.plans import profiles, recipes, training
from seasoncast.session import cut_lineage, store_root
from seasoncast.sources.landing import land
from seasoncast.sources.tables import day_window, read_table, scan_entity_events, scan_event_range, scan_qualified, season_window

log = logging.getLogger(__name__)

DEFAULT_SEASON = 2023
SEASONS = (2022, 2023, 2024)


# ---------------------------------------------------------------- cleaned season tables

def _recipe_job(name: str):
    def job(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
        return recipes.season_table(spark, root, name, season)
    job.__name__ = name
    job.__doc__ = f"One cleaned season of the {name.replace('_', ' ')} table."
    return job


conventional_batting = _recipe_job("conventional_batting")
conventional_pitching = _recipe_job("conventional_pitching")
pitch_events = _recipe_job("pitch_events")
exit_velocity = _recipe_job("exit_velocity")
active_spin_features = _recipe_job("active_spin_features")
catch_probability_features = _recipe_job("catch_probability_features")
outfield_jump_features = _recipe_job("outfield_jump_features")
catcher_framing_features = _recipe_job("catcher_framing_features")
sprint_speed_features = _recipe_job("sprint_speed_features")


def catcher_throwing_features(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Cleaned catcher throwing; rows whose stated years disagree with the season are reported."""
    mismatched = catcher_year_mismatches(spark, root, season).count()
    if mismatched:
        log.warning("catcher_throwing %s: %d rows state other years than the season", season, mismatched)
    return recipes.season_table(spark, root, "catcher_throwing_features", season)


def catcher_year_mismatches(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Catcher-throwing rows of a season whose start_year or end_year is another year."""
    raw = scan_qualified(read_table(spark, root, "catcher_throwing"), season)
    return raw.where((F.col("start_year") != F.lit(season)) | (F.col("end_year") != F.lit(season))).select(
        "player_id", "player_name", "start_year", "end_year", F.lit(season).alias("season"))


def materialize_seasons(spark: SparkSession, root: str, seasons=SEASONS, threads: int = 8) -> DataFrame:
    """Build the stored cleaned seasons that are missing; report rows stored and whether built.

    Recipes and seasons are independent, so missing ones are built as concurrent Spark jobs
    from a small driver thread pool.
    """
    from concurrent.futures import ThreadPoolExecutor

    listed = [(name, int(season)) for name in recipes.STORED_RECIPES for season in seasons]
    # Event-table recipes read by far the most rows; start them first so they do not trail.
    work = sorted(listed, key=lambda item: recipes.RECIPES[item[0]].window_column is None)

    def build(item):
        name, season = item
        table, built = recipes.season_table_built(spark, root, name, season)
        return name, season, table.count(), built

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        built = {(r[0], r[1]): r for r in pool.map(build, work)}
    rows = [built[item] for item in listed]
    return spark.createDataFrame(rows, "recipe string, season int, rows long, built boolean")


# ---------------------------------------------------------------- profiles and matrices

def pitcher_profile(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return profiles.pitcher_profile(spark, root, season)


def batter_profile(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return profiles.batter_profile(spark, root, season)


def fielding_profile(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    return profiles.fielding_profile(spark, root, season)


def conventional_matrix(spark: SparkSession, root: str, season: int = DEFAULT_SEASON,
                        audit: bool = True) -> DataFrame:
    """Batting and pitching of a season joined and keyed by tracking id; missing counts are logged."""
    out = profiles.conventional_matrix(spark, root, season)
    if audit:
        out = cut_lineage(out)
        _log_missing("conventional_matrix", out)
    return out


def tracking_matrix(spark: SparkSession, root: str, season: int = DEFAULT_SEASON, audit: bool = True) -> DataFrame:
    out = profiles.tracking_matrix(spark, root, season)
    if audit:
        # One row per player: store it once so the audit and the caller do not both
        # recompute the season's pitch roll-ups.
        out = cut_lineage(out)
        _log_missing("tracking_matrix", out)
    return out


def _log_missing(name: str, df: DataFrame) -> None:
    found = aggregates.null_audit(df).collect()
    if found:
        log.warning("%s has missing values: %s", name, {r["column"]: r["missing"] for r in found})


def next_season_sets(spark: SparkSession, root: str, feature_set: str = "both") -> DataFrame:
    """Training (2022 -> 2023) and test (2023 -> 2024) rows; shapes are checked and missing
    counts logged."""
    sets = training.stored_sets(spark, root, feature_set)
    bad = training.check_shapes(sets).where(~F.col("ok")).collect()
    if bad:
        log.warning("next_season_sets shape check failed: %s", [r.asDict() for r in bad])
    _log_missing("next_season_sets", sets)
    return sets


def check_shapes(spark: SparkSession, root: str, feature_set: str = "both") -> DataFrame:
    return training.check_shapes(training.stored_sets(spark, root, feature_set))


def align_keys(spark: SparkSession, root: str, feature_season: int = 2022, label_season: int = 2023) -> DataFrame:
    """Rows per shared player id in a season's features and the next season's labels."""
    from seasoncast.operators.joins import align_keys as align
    left = profiles.conventional_matrix(spark, root, feature_season)
    right = profiles.conventional_matrix(spark, root, label_season)
    a, b = align(left, right, ["player_id"])
    count = lambda df, side: df.groupBy("player_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "player_id", F.lit(side).alias("side"), "rows")
    return count(a, "features").unionByName(count(b, "labels"))


# ---------------------------------------------------------------- scans and scalar functions

def pitches_in_window(spark: SparkSession, root: str, start: str = "2023-04-01", end: str = "2023-09-30") -> DataFrame:
    return scan_event_range(read_table(spark, root, "pitches"), start, end)


def entity_events(spark: SparkSession, root: str, role: str = "pitcher", entity: int | None = None,
                  start: str = "2023-04-01", end: str = "2023-09-30") -> DataFrame:
    """One pitcher's or batter's pitches in a date range; by default the busiest pitcher."""
    window = pitches_in_window(spark, root, start, end)
    if role not in ("pitcher", "batter"):
        raise ValueError("role must be pitcher or batter")
    if entity is None:
        top = (window.groupBy(role).agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col(role)).limit(1).collect())
        if not top:
            return window.limit(0)
        entity = int(top[0][role])
    return scan_entity_events(read_table(spark, root, "pitches"), role, entity, start, end)


def qualified_leaderboard(spark: SparkSession, root: str, season: int = DEFAULT_SEASON,
                          minimums=(("pa", 1),)) -> DataFrame:
    return scan_qualified(read_table(spark, root, "batting_season"), season, minimums)


def slice_rows(spark: SparkSession, root: str, slices=((0, 5), (115, 1)), season: int = 2024) -> DataFrame:
    """A season's active players at given places of the register's order, from 0."""
    players = active_players(spark, root, season)
    found = ordering.slice_rows(players, ["reg_order", "key_person"], slices)
    return found.select("position", *players.columns)


def active_players(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Register persons whose first-to-last playing span contains ``season``."""
    reg = read_table(spark, root, "player_register")
    return reg.where((F.col("mlb_played_first") <= F.lit(season)) & (F.col("mlb_played_last") >= F.lit(season)))


def split_name(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "active_spin").select(F.col(recipes.NAME_COLUMN).alias("name")).distinct()
    last, first = name_parts(F.col("name"))
    return names.select("name", last.alias("last"), first.alias("first"))


def epoch_nanos_of_dates(spark: SparkSession, root: str) -> DataFrame:
    pitches = read_table(spark, root, "pitches")
    dates = pitches.select("game_date").distinct()
    return dates.select("game_date", epoch_nanos("game_date", pitches.schema["game_date"].dataType).alias("nanos"))


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    pitches = read_table(spark, root, "pitches")
    return pitches.select("game_pk", "at_bat_number", "pitch_number",
                          *[presence_flag(c, pitches.schema[c].dataType) for c in ("on_1b", "on_2b", "on_3b")])


def one_hot_levels(spark: SparkSession, root: str, column: str = "pitch_type",
                   season: int = DEFAULT_SEASON) -> DataFrame:
    """Indicator columns for every level of ``column`` seen in a season's window (missing is
    its own level), keyed by the pitch's natural key."""
    start, end = season_window(season)
    rows = scan_event_range(read_table(spark, root, "pitches"), start, end)
    levels = learn_levels(rows, [column], {})[column]
    names = [f"{column}_{'None' if v is None else v}".replace(" ", "_") for v in levels]
    if len({n.lower() for n in names}) != len(names):
        raise ValueError(f"indicator names of {column!r} clash: {names}")
    return rows.select("game_pk", "at_bat_number", "pitch_number", *onehot_columns(column, levels))


def ordinal_codes(spark: SparkSession, root: str, column: str = "teamIDBR") -> DataFrame:
    """Each team row with the 0-based rank of ``column`` among its sorted distinct values."""
    teams = read_table(spark, root, "team_codes")
    return rank_levels(teams, column, "code").select("teamID", "yearID", "code")


def prune_sparse_nulls(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    return prune_rows(read_table(spark, root, "pitching_season"), threshold)


def crosswalk_ids(spark: SparkSession, root: str) -> DataFrame:
    ids = read_table(spark, root, "batting_season").select("idfg").distinct()
    return crosswalk(ids, read_table(spark, root, "player_register"), "key_fangraphs", "key_mlbam", "idfg")


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "active_spin").select(F.col(recipes.NAME_COLUMN).alias("name")).distinct()
    out = resolve(names, read_table(spark, root, "player_register"), "name")
    return out.select("name", F.col("_last").alias("name_last"), F.col("_first_name").alias("name_first"),
                      "player_id")


def attach_names(spark: SparkSession, root: str) -> DataFrame:
    ids = read_table(spark, root, "pitches").select(F.col("pitcher").alias("player_id")).distinct()
    return attach_register_names(ids, read_table(spark, root, "player_register"))


# ---------------------------------------------------------------- table-wide aggregates

def rollup_events(spark: SparkSession, root: str, seasons=SEASONS) -> DataFrame:
    """Per season and pitcher over the regular-season windows: listed code counts and release
    means over present values."""
    pitches = read_table(spark, root, "pitches")
    date_type = pitches.schema["game_date"].dataType
    cond = None
    for s in seasons:
        start, end = season_window(s)
        term = day_window("game_date", start, end, date_type)
        cond = term if cond is None else cond | term
    rows = pitches.where(cond).withColumn("season", F.year("game_date").cast("int"))
    rolled = aggregates.rollup_codes(rows, ["season", "pitcher"], recipes.ROLLUP_CODES, recipes.RELEASE_MEASURES)
    return rolled.select("season", "pitcher", *profiles.PROFILE_COLUMNS)


def sum_by_key(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.sum_by_key(read_table(spark, root, "batting_season"), "idfg", skip=("season",))


def null_audit(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return aggregates.null_audit(read_table(spark, root, "pitches"), strict)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.distinct_values(read_table(spark, root, "team_codes"))


def extents(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.extents(read_table(spark, root, "pitches"))


def histogram_2d(spark: SparkSession, root: str, speed_edges=tuple(range(40, 121, 20)),
                 angle_edges=tuple(range(-90, 91, 30))) -> DataFrame:
    pitches = read_table(spark, root, "pitches")
    return binning.histogram_2d(pitches, "launch_speed", "launch_angle", speed_edges, angle_edges,
                                "speed_bin", "angle_bin")


def head_per_group(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    pitches = read_table(spark, root, "pitches")
    return ordering.head_per_group(pitches, ["game_pk"], ["at_bat_number", "pitch_number", "loaded_at"], n)


def land_pitches(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Land all raw deliveries into the season-partitioned pitch table (latest load wins)."""
    target = table_dir or f"{store_root(spark, root)}/landed_pitches"
    return land(spark, read_table(spark, root, "pitches"), target)


def union_schedules(spark: SparkSession, root: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """League schedule stacked from per-team schedules derived from the pitch log."""
    from seasoncast.plans.schedules import league_schedule
    return league_schedule(read_table(spark, root, "pitches"), season)


# ---------------------------------------------------------------- forecasting

class ForecastData:
    """Train and test rows of a feature set (read from the season store), with contiguous
    folds on the training rows computed on first use."""

    def __init__(self, spark: SparkSession, root: str, feature_set: str = "both", folds: int = 5):
        sets = training.stored_sets(spark, root, feature_set)
        train = sets.where(F.col("split") == "train").drop("split")
        self.set_rows(train, training.feature_columns(sets), folds)
        self.test = sets.where(F.col("split") == "test").drop("split")

    def set_rows(self, train: DataFrame, features: list[str], folds: int, order: tuple[str, ...] = ("player_id", "label")) -> None:
        self.train, self.features, self.folds, self.order = train, features, folds, order
        self._train_folds = None

    @classmethod
    def of(cls, train: DataFrame, features: list[str], folds: int = 5, order: tuple[str, ...] = ("player_id", "label")) -> ForecastData:
        """Training rows given as a table, without test rows."""
        data = cls.__new__(cls)
        data.set_rows(train, features, folds, order)
        return data

    @property
    def train_folds(self) -> DataFrame:
        if self._train_folds is None:
            self._train_folds = cut_lineage(ordering.assign_folds(self.train, list(self.order), self.folds))
        return self._train_folds


def default_candidates() -> list:
    """Mean baseline, lasso, network, random forest and gradient boosting, in that order."""
    return [LinearCandidate("mean_baseline", "mean"),
            LinearCandidate("lasso", "lasso", 0.1),
            NetCandidate("network", NetConfig(kind="mlp", hidden=(100,), rate=0.001, batch=7, epochs=120)),
            ForestCandidate("random_forest"),
            BoostingCandidate("gradient_boosting")]


def _score(data: ForecastData, predictor) -> DataFrame:
    scored = predictor.predict(data.test)
    return scored.select("player_id", F.col("label").cast("double").alias("label"),
                         F.col("prediction").cast("double").alias("prediction"))


def _baseline_scored(data: ForecastData) -> DataFrame:
    model = LinearCandidate("mean_baseline", "mean").fit(data.train, data.features, "label")
    return _score(data, model).withColumn("error", residual())


def mean_baseline_forecast(spark: SparkSession, root: str, feature_set: str = "both") -> DataFrame:
    return _baseline_scored(ForecastData(spark, root, feature_set))


def residual_report(spark: SparkSession, root: str, feature_set: str = "both",
                    scored: DataFrame | None = None) -> DataFrame:
    """Actual and forecast WAR, signed error and register names, sorted by error."""
    if scored is None:
        scored = _baseline_scored(ForecastData(spark, root, feature_set))
    named = attach_register_names(scored, read_table(spark, root, "player_register"))
    return (named.select("player_id", F.col("label").alias("war"), F.col("prediction").alias("war_p"),
                         F.col("error"), "player_first", "player_last")
            .orderBy(F.col("error").asc(), F.col("player_id").asc()))


def extreme_errors(spark: SparkSession, root: str, feature_set: str = "both", k: int = 5) -> DataFrame:
    scored = _baseline_scored(ForecastData(spark, root, feature_set))
    out = ordering.extremes(scored, "error", "player_id", k)
    return out.select("side", "player_id", "label", "prediction", "error")


def forecast_mse(spark: SparkSession, root: str, feature_set: str = "both") -> DataFrame:
    return aggregates.mse(_baseline_scored(ForecastData(spark, root, feature_set)))


def sort_results(spark: SparkSession, root: str, by: str = "error") -> DataFrame:
    report = residual_report(spark, root)
    order = ["error", "player_id"] if by == "error" else ["player_id", "error"]
    return ordering.rank_rows(report, order).select(F.col("rank").cast("long").alias("rank"), "player_id", "error")


def error_histogram(spark: SparkSession, root: str, bins: int = 100) -> DataFrame:
    scored = _baseline_scored(ForecastData(spark, root))
    return binning.histogram(scored, "error", bins)


def label_histograms_by_split(spark: SparkSession, root: str, bins: int = 75) -> DataFrame:
    sets = training.stored_sets(spark, root, "both")
    out = binning.histogram(sets, "label", bins, series="split")
    return out.withColumnRenamed("series", "split")


def hexbin_density(spark: SparkSession, root: str, gridsize: int = 40) -> DataFrame:
    """Density of forecast error against actual WAR (training-mean forecast) on hexagonal cells."""
    scored = _baseline_scored(ForecastData(spark, root))
    cells = binning.hexbin(scored, "label", "error", gridsize)
    return cells.select(F.col("x_center").alias("war"), F.col("y_center").alias("error"), "count")


def min_max_scale(spark: SparkSession, root: str, low: float = 0.0, high: float = 1.0) -> DataFrame:
    train = training.stored_sets(spark, root, "both").where(F.col("split") == "train")
    return scale_min_max(train, omit=("player_id", "label", "split"), low=low, high=high)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    sets = training.stored_sets(spark, root, "both")
    scaler = Standardizer(training.feature_columns(sets)).fit(sets.where(F.col("split") == "train"))
    return scaler.transform(sets)


def assign_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    train = training.stored_sets(spark, root, "both").where(F.col("split") == "train")
    out = ordering.assign_folds(train, ["player_id", "label"], k)
    return out.select("player_id", F.col("position").cast("long").alias("position"), "fold")


def _select(data: ForecastData, candidates=None) -> tuple[list[CVResult], int | None]:
    """Cross-validate every candidate; the winner is refitted on all training rows, unless that was done beside its folds."""
    chosen = candidates or default_candidates()
    results = cross_validate_all(chosen, data.train_folds, data.features, "label", "fold", data.folds, refit=False)
    best = pick_best(results)
    if best is not None and results[best].model is None:
        results[best].model = chosen[best].fit(data.train, data.features, "label")
    return results, best


def select_candidate(data: ForecastData, candidates=None) -> CVResult:
    """The candidate with the lowest cross-validated error, fitted on all training rows."""
    results, best = _select(data, candidates)
    if best is None:
        raise RuntimeError("no candidate could be fitted")
    return results[best]


def select_model(spark: SparkSession, root: str, feature_set: str = "both", folds: int = 5) -> DataFrame:
    """Cross-validated score of each candidate; the lowest wins (earliest on a tie) and is refitted."""
    data = ForecastData(spark, root, feature_set, folds)
    results, _ = _select(data)
    return selection_table(spark, results)


def evaluate_next_season(spark: SparkSession, root: str, feature_set: str = "both", folds: int = 5) -> DataFrame:
    """Select on 2022->2023, forecast 2023->2024; test MSE and extreme errors are logged."""
    data = ForecastData(spark, root, feature_set, folds)
    chosen = select_candidate(data)
    scored = cut_lineage(_score(data, chosen.model).withColumn("error", residual()))
    mse_row = aggregates.mse(scored).first()
    log.info("evaluate_next_season: %s chosen, test mse %s over %s rows",
             chosen.candidate, mse_row["mse"], mse_row["rows"])
    report = residual_report(spark, root, scored=scored)
    for kind, order in (("over", F.col("error").asc()), ("under", F.col("error").desc())):
        for row in report.orderBy(order, "player_id").limit(5).collect():
            log.info("most %s-forecast: %s", kind, row.asDict())
    return report.select("player_id", F.col("war").alias("label"), F.col("war_p").alias("prediction"),
                         "error", "player_first", "player_last")


def _forecast_with(spark, root, feature_set, candidate) -> DataFrame:
    data = ForecastData(spark, root, feature_set)
    return _score(data, candidate.fit(data.train, data.features, "label"))


def lasso_forecast(spark: SparkSession, root: str, feature_set: str = "both", alpha: float = 0.1) -> DataFrame:
    return _forecast_with(spark, root, feature_set, LinearCandidate("lasso", "lasso", alpha))


def random_forest_forecast(spark: SparkSession, root: str, feature_set: str = "both") -> DataFrame:
    return _forecast_with(spark, root, feature_set, ForestCandidate("random_forest"))


def gradient_boosting_forecast(spark: SparkSession, root: str, feature_set: str = "both") -> DataFrame:
    return _forecast_with(spark, root, feature_set, BoostingCandidate("gradient_boosting"))


RIDGE_ALPHAS = (1e-4, 1e-3, 1e-2, 1e-1)


def ridge_forecast(spark: SparkSession, root: str, feature_set: str = "both", alphas=RIDGE_ALPHAS,
                   folds: int = 5) -> DataFrame:
    """Ridge over a penalty grid; the best five-fold penalty is refitted and forecasts."""
    data = ForecastData(spark, root, feature_set, folds)
    holdouts = list(range(folds))
    stats, shift = linear_stats(data.train_folds, data.features, "label", "fold")
    best, best_score, best_model = None, None, None
    for alpha in alphas:
        models = solve_fold_models(stats, shift, data.features, "ridge", alpha, holdouts)
        errors = holdout_errors(stats, shift, models, holdouts)
        score = sum(errors.values()) / len(errors) if errors else None
        if score is not None and (best_score is None or score < best_score):
            best, best_score, best_model = alpha, score, models.get(ALL_ROWS)
    log.info("ridge_forecast: alpha %s chosen with cv mse %s", best, best_score)
    if best_model is None:
        raise RuntimeError("ridge could not be fitted")
    return _score(data, best_model)


def kernel_svr_forecast(spark: SparkSession, root: str, feature_set: str = "both", cs=(0.3, 0.4, 0.5),
                        folds: int = 5) -> DataFrame:
    """Radial-kernel SVR (random Fourier features) on standardised inputs; C by five-fold MSE."""
    data = ForecastData(spark, root, feature_set, folds)
    holds = [ALL_ROWS, *range(folds)]
    configs = [NetConfig(kind="svr", c=c, rate=0.01, batch=8, epochs=150, features=400) for c in cs]
    specs = [NetSpec(i * len(holds) + j, h, cfg) for i, cfg in enumerate(configs) for j, h in enumerate(holds)]
    predictors, errors = train_specs(data.train_folds, data.features, "label", "fold", specs)
    scores = []
    for i in range(len(configs)):
        fold_mse = [errors[s.key][1] for s in specs[i * len(holds) + 1:(i + 1) * len(holds)] if s.key in errors]
        scores.append(sum(fold_mse) / len(fold_mse) if fold_mse else math.inf)
    best = min(range(len(configs)), key=lambda i: (scores[i], i))
    log.info("kernel_svr_forecast: C %s chosen with cv mse %s", cs[best], scores[best])
    return _score(data, predictors[best * len(holds)])


def mlp_forecast(spark: SparkSession, root: str, feature_set: str = "both", hidden=(100,), epochs: int = 120,
                 rate: float = 0.001, batch: int = 7) -> DataFrame:
    """Network forecast of the test season plus the training loss of every epoch."""
    data = ForecastData(spark, root, feature_set)
    cfg = NetConfig(kind="mlp", hidden=tuple(hidden), rate=rate, batch=batch, epochs=epochs)
    predictors, _ = train_specs(data.train, data.features, "label", None, [NetSpec(0, ALL_ROWS, cfg)])
    model = predictors[0]
    tests = _score(data, model).select(F.lit("test").alias("kind"), "player_id", "label", "prediction",
                                       F.lit(None).cast("int").alias("epoch"), F.lit(None).cast("double").alias("loss"))
    # One row per epoch: bounded by the epoch count.
    epochs_df = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(model.losses)], "epoch int, loss double")
    epoch_rows = epochs_df.select(F.lit("epoch").alias("kind"), F.lit(None).cast("long").alias("player_id"),
                                  F.lit(None).cast("double").alias("label"), F.lit(None).cast("double").alias("prediction"),
                                  "epoch", "loss")
    return tests.unionByName(epoch_rows)


NETWORK_GRID = {"rate": (0.01, 0.001), "batch": (5, 7), "hidden1": (80, 100), "hidden2": (0, 10, 20)}


def _network_grid(data: ForecastData, epochs: int = 200):
    combos = [(r, b, h1, h2) for r in NETWORK_GRID["rate"] for b in NETWORK_GRID["batch"]
              for h1 in NETWORK_GRID["hidden1"] for h2 in NETWORK_GRID["hidden2"]]
    holds = [ALL_ROWS, *range(data.folds)]
    specs = []
    for i, (r, b, h1, h2) in enumerate(combos):
        cfg = NetConfig(kind="mlp", hidden=(h1,) if h2 == 0 else (h1, h2), rate=r, batch=b, epochs=epochs)
        specs += [NetSpec(i * len(holds) + j, h, cfg) for j, h in enumerate(holds)]
    # A fit fails on its own when its error is not finite; errors of Spark itself end the search.
    predictors, errors = train_specs(data.train_folds, data.features, "label", "fold", specs)
    rows = []
    for i, (r, b, h1, h2) in enumerate(combos):
        fold_keys = [i * len(holds) + j for j in range(1, len(holds))]
        fold_mse = [errors[k][1] for k in fold_keys if k in errors]
        cv = sum(fold_mse) / len(fold_mse) if fold_mse else None
        failed = cv is None or not math.isfinite(cv)
        refit = errors.get(i * len(holds))
        rows.append({"rate": float(r), "batch": int(b), "hidden1": int(h1), "hidden2": int(h2),
                     "cv_mse": None if failed else float(cv), "failed": failed,
                     "train_mse": None if refit is None or not math.isfinite(refit[1]) else refit[1],
                     "model": predictors.get(i * len(holds))})
    ok = [i for i, row in enumerate(rows) if not row["failed"]]
    best = min(ok, key=lambda i: (rows[i]["cv_mse"], i)) if ok else None
    for i, row in enumerate(rows):
        row["best"] = i == best
    return rows, best


def search_network_grid(spark: SparkSession, root: str, feature_set: str = "both", folds: int = 5,
                        epochs: int = 200) -> DataFrame:
    """24-point grid over rate, batch and layer widths scored by contiguous-fold MSE; the
    best combination's refit on all training rows is trained in the same pass."""
    rows, _ = _network_grid(ForecastData(spark, root, feature_set, folds), epochs)
    return spark.createDataFrame(
        [(r["rate"], r["batch"], r["hidden1"], r["hidden2"], r["cv_mse"], r["failed"], r["best"]) for r in rows],
        "rate double, batch int, hidden1 int, hidden2 int, cv_mse double, failed boolean, best boolean")


def search_model_grids(spark: SparkSession, root: str, feature_set: str = "both", folds: int = 5, grids: list[Grid] | None = None) -> DataFrame:
    """Every combination of the grids of lasso, random forest and gradient boosting with its cross-validated
    error. The best of each family is fitted on all training rows and its training error logged. Further
    families can be given as :class:`Grid`; their parameters share the columns named here."""
    data = ForecastData(spark, root, feature_set, folds)
    rows = []
    for grid in grids or [LassoGrid(), ForestGrid(), BoostingGrid()]:
        points = grid.search(data.train_folds, data.features, "label", "fold", folds)
        best, model = grid.refit_best(points, data.train, data.features, "label")
        if model is not None:
            fitted = aggregates.mse(model.predict(data.train)).first()["mse"]
            log.info("search_model_grids: %s best at %s, cv mse %s, training mse %s", grid.name, best.params, best.cv_mse, fitted)
        rows += [(grid.name, *(p.params.get(c) for c in ("alpha", "max_depth", "min_leaf", "trees", "rate")), p.cv_mse, p.cv_mse is None, p is best) for p in points]
    return spark.createDataFrame(rows, "model string, alpha double, max_depth int, min_leaf int, trees int, rate double, cv_mse double, failed boolean, best boolean")


def screen_experiments(spark: SparkSession, root: str, feature_set: str = "both", threshold: float = 0.3,
                       folds: int = 3, epochs: int = 200) -> DataFrame:
    """Keep searches whose refitted model's training error is strictly below ``threshold``."""
    rows, best = _network_grid(ForecastData(spark, root, feature_set, folds), epochs)
    out = []
    if best is not None:
        train_mse = rows[best]["train_mse"]
        out.append(("search_network_grid", train_mse, rows[best]["cv_mse"],
                    train_mse is not None and train_mse < threshold))
    else:
        out.append(("search_network_grid", None, None, False))
    log.info("screen_experiments: %d of %d searches passed", sum(1 for r in out if r[3]), len(out))
    return spark.createDataFrame(out, "experiment string, train_mse double, cv_mse double, passed boolean")


def compare_feature_sets(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Selection and next-season evaluation repeated for conventional, tracking and both.

    The three run side by side: most of their Spark jobs are too small to fill a cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    # The set that holds both sources comes first: it builds the matrices that the others read.
    sets = {name: ForecastData(spark, root, name, folds) for name in reversed(training.FEATURE_SETS)}

    def compared(feature_set: str) -> tuple:
        data = sets[feature_set]
        results, best = _select(data)
        train_rows, test_rows = data.train.count(), data.test.count()
        if best is None:
            return feature_set, train_rows, test_rows, None, None, None
        test_mse = aggregates.mse(_score(data, results[best].model)).first()["mse"]
        return feature_set, train_rows, test_rows, results[best].candidate, results[best].score, test_mse

    with ThreadPoolExecutor(max_workers=len(training.FEATURE_SETS)) as pool:
        out = list(pool.map(compared, training.FEATURE_SETS))
    return spark.createDataFrame(out, "feature_set string, train_rows long, test_rows long, candidate string, "
                                      "cv_score double, test_mse double")


# ---------------------------------------------------------------- exploration

def pca_components(spark: SparkSession, root: str, season: int = DEFAULT_SEASON, components: int = 2) -> DataFrame:
    prof = profiles.batter_profile(spark, root, season)
    cols = [c for c in prof.columns if c not in ("player_id", "season")]
    return pca(prof, "player_id", cols, components)


def kmeans_clusters(spark: SparkSession, root: str, season: int = DEFAULT_SEASON, k: int = 3) -> DataFrame:
    prof = profiles.batter_profile(spark, root, season)
    cols = [c for c in prof.columns if c not in ("player_id", "season")]
    labels, _ = clustering.kmeans(prof, "player_id", cols, k, seed=0)
    return labels


def dbscan_clusters(spark: SparkSession, root: str, season: int = DEFAULT_SEASON, eps: float = 0.5,
                    min_samples: int = 10) -> DataFrame:
    prof = profiles.pitcher_profile(spark, root, season)
    return clustering.dbscan(prof, "player_id", list(recipes.RELEASE_MEASURES), eps, min_samples)
