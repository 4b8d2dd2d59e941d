"""Hand-worked cases for the operators whose semantics are easiest to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasoncast.functions.columns import epoch_nanos, name_parts
from seasoncast.operators import aggregates, binning, clustering, ordering
from seasoncast.operators.cleaning import Canonicalizer, CleanSpec, learn_levels, onehot_columns, ordinal_column
from seasoncast.operators.cleaning import missing_patterns, plan_pruning, prune_sparse_nulls
from seasoncast.operators.joins import crosswalk_ids, join_chain
from seasoncast.operators.linear import fit_linear_folds, holdout_errors, lasso_descent, linear_stats, solve_fold_models
from seasoncast.operators.scaling import Standardizer, min_max_scale
from seasoncast.operators.selection import LinearCandidate, cross_validate


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_pruning_boundary(spark):
    one = spark.createDataFrame([(i, None if i == 0 else 1.0) for i in range(100)], "k int, v double")
    two = spark.createDataFrame([(i, None if i < 2 else 1.0) for i in range(100)], "k int, v double")
    assert prune_sparse_nulls(one).count() == 99
    assert prune_sparse_nulls(two).count() == 100


def test_pruning_depends_on_column_order(spark):
    df = spark.createDataFrame([(i, None if i == 0 else 1.0, None if i < 2 else 1.0) for i in range(100)],
                               "k int, a double, b double")
    assert prune_sparse_nulls(df.select("k", "a", "b")).count() == 98
    assert prune_sparse_nulls(df.select("k", "b", "a")).count() == 99


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(i, float("nan") if i == 3 else 1.0) for i in range(100)], "k int, v double")
    assert prune_sparse_nulls(df).where("k = 3").count() == 0


def test_presence_flags_count_zero_as_present(spark):
    df = spark.createDataFrame([(7.0,), (0.0,), (None,), (float("nan"),)], "v double")
    model = Canonicalizer(CleanSpec(flags=("v",), threshold=0.0)).fit(df)
    assert [r["v"] for r in model.transform(df).collect()] == [1, 1, 0, 0]


def test_a_column_with_too_many_levels_is_an_error(spark):
    df = spark.range(1_000_000).select(F.col("id").cast("string").alias("many"), F.lit("one").alias("few"))
    with pytest.raises(ValueError, match="'many' has 1000000 levels"):
        learn_levels(df, ["few", "many"], {})
    assert learn_levels(df, ["many", "few"], {"many": F.col("many") == "7"}) == {"many": ["7"], "few": ["one"]}


def test_one_hot_levels_sorted_with_missing_last(spark):
    df = spark.createDataFrame([("b c",), ("a",), (None,)], "k string")
    model = Canonicalizer(CleanSpec(onehot=("k",), threshold=0.0)).fit(df)
    out = model.transform(df)
    assert out.columns == ["k_a", "k_b_c", "k_None"]
    assert all(sum(r) == 1.0 for r in out.collect())


def test_one_hot_clash_is_an_error(spark):
    df = spark.createDataFrame([("x y",), ("x_y",)], "k string")
    with pytest.raises(ValueError):
        Canonicalizer(CleanSpec(onehot=("k",), threshold=0.0)).fit(df)


def test_ordinal_codes(spark):
    df = spark.createDataFrame([("z",), ("a",), ("z",), ("m",), (None,)], "k string")
    levels = learn_levels(df, ["k"], {})["k"]
    assert [r[0] for r in df.select(ordinal_column("k", levels)).collect()] == [2, 0, 2, 1, None]


def test_cleaner_types_and_fill(spark):
    df = spark.createDataFrame([(1, 2, 1.5, "x"), (2, None, None, "y")] * 10, "id long, n long, f double, s string")
    out = Canonicalizer(CleanSpec(keys=("id",), threshold=0.0)).fit(df).transform(df)
    assert dict(out.dtypes) == {"id": "bigint", "n": "int", "f": "float"}
    assert out.where("id = 2").first()["n"] == 0


def test_cleaner_overflow_raises(spark):
    df = spark.createDataFrame([(1 << 40,)], "n long")
    with pytest.raises(Exception):
        Canonicalizer(CleanSpec(threshold=0.0)).fit(df).transform(df).collect()


def test_name_parts(spark):
    df = spark.createDataFrame([(" Doe , Sam, Jr.",), ("Doe",)], "name string")
    last, first = name_parts(F.col("name"))
    assert _rows(df.select(last.alias("l"), first.alias("f")), "l", "f") == [("Doe", "Sam"), ("Doe", None)]


def test_epoch_nanos(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "t timestamp_ntz")
    assert df.select(epoch_nanos("t", T.TimestampNTZType())).first()[0] == 1704067200000000000


def test_crosswalk_first_match_wins(spark):
    register = spark.createDataFrame([(1, 5, 90), (2, 5, 10)], "reg_order long, src long, dst long")
    ids = spark.createDataFrame([(5,), (6,)], "id long")
    out = crosswalk_ids(ids, register, "src", "dst", "id")
    assert sorted(_rows(out, "id", "player_id"), key=lambda r: r[0]) == [(5, 90), (6, None)]


def test_full_join_chain_suffixes_clashes(spark):
    a = spark.createDataFrame([(1, 1.0)], "player_id long, x double")
    b = spark.createDataFrame([(2, 2.0)], "player_id long, x double")
    out = join_chain([a, b], ["player_id"], "full", "_drop")
    assert sorted(out.columns) == ["player_id", "x", "x_drop"] and out.count() == 2


def test_sum_by_key_all_missing_is_zero(spark):
    df = spark.createDataFrame([(1, None), (1, float("nan")), (2, 1.0), (2, float("nan")), (2, 2.0)], "k long, v double")
    assert sorted(_rows(aggregates.sum_by_key(df, "k"), "k", "v")) == [(1, 0.0), (2, 3.0)]


def test_null_audit_strict(spark):
    df = spark.createDataFrame([(1, None)], "a long, b double")
    assert _rows(aggregates.null_audit(df), "column", "missing") == [("b", 1)]
    with pytest.raises(ValueError):
        aggregates.null_audit(df, strict=True)


def test_histogram_last_bin_closed_and_empty_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    out = binning.histogram(df, "v", 2).orderBy("bin")
    assert [r["count"] for r in out.collect()] == [2, 3]
    wide = binning.histogram(df, "v", 10).orderBy("bin").collect()
    assert len(wide) == 10 and sum(r["count"] for r in wide) == 5


def test_histogram_constant_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = binning.histogram(df, "v", 2).orderBy("bin").collect()
    assert rows[0]["lo"] == 2.5 and rows[-1]["hi"] == 3.5 and sum(r["count"] for r in rows) == 2


def test_histogram_2d_rejects_bad_edges(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    with pytest.raises(ValueError):
        binning.histogram_2d(df, "x", "y", [0, 2, 1], [0, 1])


@pytest.mark.parametrize("partitions", [1, 3])
def test_contiguous_folds(spark, partitions):
    df = spark.range(11).repartition(partitions).withColumnRenamed("id", "k")
    out = ordering.assign_folds(df, ["k"], 3).orderBy("k").collect()
    assert [r["position"] for r in out] == list(range(11))
    sizes = [sum(1 for r in out if r["fold"] == f) for f in range(3)]
    assert sizes == [4, 4, 3]
    assert [r["fold"] for r in out] == sorted(r["fold"] for r in out)


def test_min_max_scale(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    out = min_max_scale(df).collect()
    assert [r["a"] for r in out] == [0.0, 0.5, 1.0] and [r["b"] for r in out] == [0.0, 0.0, 0.0]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "a double")
    out = [r["a"] for r in Standardizer(["a"]).fit(df).transform(df).collect()]
    assert np.allclose(out, [-1.224745, 0.0, 1.224745], atol=1e-6)


def test_dbscan_hand_case(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 1, 2, 10, 11, 12, 50])], "id long, x double")
    out = dict(_rows(clustering.dbscan(df, "id", ["x"], eps=1.0, min_samples=3), "id", "db_label"))
    assert [out[i] for i in range(7)] == [0, 0, 0, 1, 1, 1, -1]


def test_dbscan_long_chain_is_one_cluster(spark):
    # Keys run against the chain's direction, so the smallest key must travel the whole chain.
    df = spark.createDataFrame([(60 - i, float(i)) for i in range(60)] + [(100, 500.0)], "id long, x double")
    out = dict(_rows(clustering.dbscan(df, "id", ["x"], eps=1.0, min_samples=2), "id", "db_label"))
    assert all(out[60 - i] == 0 for i in range(60))
    assert out[100] == -1


@pytest.mark.parametrize("dims", [1, 2, 3])
def test_dbscan_against_brute_force(spark, dims):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(0, 0.3, (60, dims)), rng.normal(3, 0.3, (60, dims)), rng.uniform(-2, 5, (25, dims)),
                     # Two dense heaps just within reach of each other, and one just beyond.
                     np.full((9, dims), 8.0), np.full((9, dims), 8.0) + np.eye(1, dims)[0] * 0.499, np.full((9, dims), 8.0) - np.eye(1, dims)[0] * 0.501])
    names = ["a", "b", "c"][:dims]
    df = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(pts)], ["id", *names])
    got = dict(_rows(clustering.dbscan(df, "id", names, eps=0.5, min_samples=5), "id", "db_label"))
    near = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)) <= 0.5
    core = near.sum(1) >= 5
    root = np.where(core, np.arange(len(pts)), len(pts))
    for _ in pts:
        root = np.where(core, np.where(near & core, root, len(pts)).min(1), root)
    numbers = {r: i for i, r in enumerate(sorted({int(r) for r in root[core]}))}
    for i in range(len(pts)):
        if core[i]:
            assert got[i] == numbers[root[i]]
        else:
            assert got[i] in ({numbers[root[j]] for j in np.flatnonzero(near[i] & core)} or {-1})


def test_dbscan_with_thousands_of_rows_in_a_cell(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") < 5000, F.rand(1) * 0.1).otherwise(F.lit(10) + F.col("id")).alias("x"), F.lit(0.0).alias("y"))
    found = clustering.dbscan(rows, "id", ["x", "y"], eps=0.5, min_samples=10)
    assert sorted((r.db_label, r["count"]) for r in found.groupBy("db_label").count().collect()) == [(-1, 1000), (0, 5000)]


def test_mean_baseline_fold_scores(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 6)], "k long, label double")
    folded = ordering.assign_folds(df, ["k"], 2)
    res = cross_validate(LinearCandidate("mean", "mean"), folded, [], "label", "fold", 2)
    assert math.isclose(res.fold_mse[0], 6.916667, rel_tol=1e-6)
    assert math.isclose(res.fold_mse[1], 6.5, rel_tol=1e-6)
    assert math.isclose(res.score, 6.708333, rel_tol=1e-6)


def _planted(spark, n=60, d=4, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d)) * np.array([1.0, 10.0, 0.1, 3.0])
    y = 2.0 + x @ np.array([0.5, -0.05, 3.0, 0.0]) + rng.normal(scale=0.3, size=n)
    rows = [(i, i % 5, float(y[i]), *map(float, x[i])) for i in range(n)]
    cols = [f"f{j}" for j in range(d)]
    df = spark.createDataFrame(rows, ["k", "fold", "label", *cols])
    return df, x, y, cols


def test_ridge_matches_closed_form(spark):
    df, x, y, cols = _planted(spark)
    model = fit_linear_folds(df, cols, "label", "ridge", 0.5)[-1]
    xc, yc = x - x.mean(0), y - y.mean()
    coef = np.linalg.solve(xc.T @ xc + 0.5 * np.eye(4), xc.T @ yc)
    assert np.allclose(model.coef, coef, rtol=1e-8)


def test_lasso_matches_proximal_gradient(spark):
    rng = np.random.default_rng(1)
    n, d = 30, 60
    x = rng.normal(size=(n, d)) * rng.uniform(0.05, 50, size=d)
    x[:, 7] = x[:, 6]
    y = x[:, :3] @ np.array([0.2, -0.01, 0.5]) + rng.normal(size=n)
    xc, yc = x - x.mean(0), y - y.mean()
    cxx, cxy = xc.T @ xc, xc.T @ yc
    w = lasso_descent(cxx, cxy, n, 0.1)
    lip = np.linalg.eigvalsh(cxx / n).max()
    v = z = np.zeros(d)
    t = 1.0
    for _ in range(100_000):
        g = z - (-(cxy - cxx @ z) / n) / lip
        nv = np.sign(g) * np.maximum(np.abs(g) - 0.1 / lip, 0)
        nt = (1 + math.sqrt(1 + 4 * t * t)) / 2
        z, v, t = nv + (t - 1) / nt * (nv - v), nv, nt
    assert np.allclose(xc @ w, xc @ v, rtol=1e-3, atol=1e-6)


def test_holdout_errors_match_direct_scoring(spark):
    df, x, y, cols = _planted(spark)
    stats, shift = linear_stats(df, cols, "label", "fold")
    models = solve_fold_models(stats, shift, cols, "ridge", 1.0, list(range(5)))
    errors = holdout_errors(stats, shift, models, list(range(5)))
    folds = np.arange(len(y)) % 5
    for f in range(5):
        m = models[f]
        pred = m.intercept + x[folds == f] @ m.coef
        assert math.isclose(errors[f], float(np.mean((y[folds == f] - pred) ** 2)), rel_tol=1e-7)


def test_kmeans_numbers_groups_by_smallest_key(spark):
    df = spark.createDataFrame([(10, 0.0), (11, 0.1), (1, 5.0), (2, 5.1), (20, 9.0), (3, 9.1)], "id long, x double")
    labels = dict(_rows(clustering.kmeans(df, "id", ["x"], k=3)[0], "id", "km_label"))
    assert labels[1] == labels[2] == 0 and labels[3] == labels[20] == 1 and labels[10] == labels[11] == 2


def test_kmeans_is_as_tight_as_the_best_of_many_starts(spark):
    rng = np.random.default_rng(3)
    # Uneven groups, in which single runs often end in a poor partition.
    points = np.concatenate([rng.normal(c, s, (n, 2)) for c, s, n in (((0, 0), 1, 150), ((9, 0), 0.5, 6), ((9, 4), 0.5, 6), ((30, 2), 3, 40))])

    def cost(centres):
        return ((points[:, None] - centres) ** 2).sum(2).min(1).sum()

    best = np.inf
    for _ in range(200):
        centres = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(30):
            nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(4)])
        best = min(best, cost(centres))
    rows = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "id long, x double, y double")
    labels, centres = clustering.kmeans(rows, "id", ["x", "y"], k=4)
    assert cost(np.array(centres)) <= 1.05 * best
    assert [r.km_label for r in labels.orderBy("id").collect()] == ((points[:, None] - np.array(centres)) ** 2).sum(2).argmin(1).tolist()


def test_late_rows_of_a_group_are_left_out_before_ranking(spark):
    rows = spark.createDataFrame([(g, None if i < 2 else i // 2, i) for g in (1, None) for i in range(100)], "g long, a int, b int")
    assert ordering._leading_rows(rows, ["g"], "a", 5).count() == 12
    heads = ordering.head_per_group(rows, ["g"], ["a", "b"], 5).collect()
    assert sorted((r.g or 0, r.rank, r.b) for r in heads) == [(g, i + 1, i) for g in (0, 1) for i in range(5)]


def test_missing_patterns_give_the_same_pruning_as_counts_by_column(spark):
    columns = [f"c{i}" for i in range(19)]
    rows = spark.createDataFrame([tuple(None if n % (i + 7) == 0 else n for i in range(19)) for n in range(1, 101)], ", ".join(f"{c} int" for c in columns))
    found = missing_patterns(rows, [F.col(c).isNull() for c in columns], 100)
    assert [sum(n for bits, n in found if bits >> i & 1) for i in range(19)] == [100 // (i + 7) for i in range(19)]
    assert plan_pruning(rows, columns, 0.07) == plan_pruning(rows, columns, 0.07, pattern_cap=1)
