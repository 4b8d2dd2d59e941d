"""Clustering of feature rows: k-means (Spark ML) and density-based clustering (DBSCAN).

DBSCAN (Ester et al., 1996) runs on a grid whose cells are so small that all rows of a cell
are within ``eps`` of each other. A cell with ``min_samples`` rows is *dense*: all of them are
core rows of one cluster, whatever their number, and no pair of them is looked at. Only rows of
other cells, which are few in each, are compared with the rows around them. The cells that hold
core rows are the vertices of a graph; two are joined if a core row of one is within ``eps`` of
one of the other. For two dense cells this is settled by bounds on ever smaller parts of them.
A border row joins the lowest-numbered adjacent cluster, every other row is noise (-1).
Clusters are numbered 0, 1, ... in order of their smallest core key.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of
from seasoncast.operators.ordering import number_rows
from seasoncast.session import cut_lineage


def kmeans(df: DataFrame, key: str, features: Sequence[str], k: int = 3, seed: int = 0,
           label: str = "km_label", max_iter: int = 100, starts: int = 8) -> tuple[DataFrame, list[list[float]]]:
    """Assign each row to one of ``k`` centres (unscaled features); groups are numbered by
    their smallest key. Of ``starts`` runs from different centres the tightest counts. Returns
    (key, label) rows and the centres in that numbering."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    data = cut_lineage(assembler.transform(df.select(col_of(key), *[col_of(c).cast("double").alias(c) for c in features]))
                       .select(key, "_features"))
    fit = lambda start: KMeans(k=k, seed=seed + start, maxIter=max_iter, tol=1e-9, featuresCol="_features", predictionCol="_cluster").fit(data)
    with ThreadPoolExecutor(max_workers=4) as pool:
        model = min(pool.map(fit, range(starts)), key=lambda m: m.summary.trainingCost)
    assigned = model.transform(data).select(col_of(key), "_cluster")
    # One row per cluster (k of them): number clusters by their smallest key.
    firsts = sorted((r["first"], r["_cluster"]) for r in
                    assigned.groupBy("_cluster").agg(F.min(col_of(key)).alias("first")).collect())
    renumber = {cluster: i for i, (_, cluster) in enumerate(firsts)}
    mapping = F.create_map(*[x for c, i in renumber.items() for x in (F.lit(c), F.lit(i))])
    centres = model.clusterCenters()
    ordered = [centres[c].tolist() for _, c in firsts]
    return assigned.select(col_of(key), mapping[F.col("_cluster")].cast("int").alias(label)), ordered


def _square_gap(a: Column, b: Column, dims: int) -> Column:
    return sum(((a[i] - b[i]) ** 2 for i in range(dims)), F.lit(0.0))


def _neighbour_cells(cells: DataFrame, dims: int) -> DataFrame:
    """Pairs (_cell, _near) of cells with rows that can be within eps of each other; a cell is near itself."""
    reach = int(1 + math.sqrt(dims) * (1 + 1e-6))
    offsets = [o for o in itertools.product(range(-reach, reach + 1), repeat=dims) if sum(max(0, abs(x) - 1) ** 2 for x in o) <= dims * (1 + 1e-6)]
    shift = F.explode(F.array(*(F.array(*(F.col("_cell")[i] + F.lit(x) for i, x in enumerate(o))) for o in offsets)))
    return cells.select("_cell", shift.alias("_near")).join(cells.select(F.col("_cell").alias("_near")), "_near")


def _dense_links(points: DataFrame, pairs: DataFrame, dims: int, eps: float, side: float) -> DataFrame:
    """Those ``pairs`` (_a, _b) of dense cells in which two rows are within eps.

    Each cell is divided into parts, halved every round. A pair is linked once the first rows of
    two parts are near enough; parts whose bounds are too far apart are left out. Single rows are
    their own bounds, so every pair is settled in the end, most of them in the first round.
    """
    linked, open_, step = [], pairs.select("_a", "_b", F.col("_a").alias("_part_a"), F.col("_b").alias("_part_b")), side
    while True:
        bounds = [f(F.col("_x")[i]) for f in (F.min, F.max) for i in range(dims)]
        parts = points.groupBy("_cell", F.transform("_x", lambda x: F.floor(x / F.lit(step))).alias("_part")).agg(
            F.min_by("_x", "_k").alias("_first"), F.array(*bounds[:dims]).alias("_low"), F.array(*bounds[dims:]).alias("_high"))
        sides = [parts.select(*(F.col(c).alias(f"{c}_{s}") for c in ("_first", "_low", "_high")), F.col("_cell").alias(f"_{s}"), F.col("_part").alias(f"_part_{s}")) for s in "ab"]
        met = open_.join(sides[0], ["_a", "_part_a"]).join(sides[1], ["_b", "_part_b"])
        apart = sum((F.greatest(F.lit(0.0), F.col("_low_a")[i] - F.col("_high_b")[i], F.col("_low_b")[i] - F.col("_high_a")[i]) ** 2 for i in range(dims)), F.lit(0.0))
        met = cut_lineage(met.select("_a", "_b", "_part_a", "_part_b", apart.alias("_apart"), _square_gap(F.col("_first_a"), F.col("_first_b"), dims).alias("_gap")))
        linked.append(met.where(F.col("_gap") <= eps * eps).select("_a", "_b").distinct())
        rest = cut_lineage(met.where(F.col("_apart") <= eps * eps).join(linked[-1], ["_a", "_b"], "left_anti").select("_a", "_b", "_part_a", "_part_b"))
        if rest.isEmpty():
            return functools.reduce(DataFrame.union, linked)
        step /= 2
        for s in "ab":
            halves = F.explode(F.array(*(F.array(*(2 * F.col(f"_part_{s}")[i] + F.lit(x) for i, x in enumerate(o))) for o in itertools.product((0, 1), repeat=dims))))
            rest = rest.withColumn(f"_part_{s}", halves)
        open_ = rest


def dbscan(df: DataFrame, key: str, features: Sequence[str], eps: float = 0.5, min_samples: int = 10,
           label: str = "db_label") -> DataFrame:
    """Density-based clusters of unscaled rows; see the module docstring. Keys must be unique."""
    dims = len(features)
    # A little less than eps for the cell's diagonal, so that rounding can't part its rows.
    side = eps / math.sqrt(dims) * (1 - 1e-9)
    points = df.select(col_of(key).alias("_k"), F.array(*[col_of(c).cast("double") for c in features]).alias("_x"))
    points = cut_lineage(points.withColumn("_cell", F.transform("_x", lambda x: F.floor(x / F.lit(side)))))
    cells = cut_lineage(points.groupBy("_cell").agg((F.count("*") >= min_samples).alias("_dense")))
    near = cut_lineage(_neighbour_cells(cells.select("_cell"), dims))
    placed = points.join(cells, "_cell")
    sparse = placed.where(~F.col("_dense")).select(F.col("_k").alias("_a"), F.col("_x").alias("_xa"), F.col("_cell"))
    others = placed.select(F.col("_k").alias("_b"), F.col("_x").alias("_xb"), F.col("_cell").alias("_near"), F.col("_dense"))
    pairs = cut_lineage(sparse.join(near, "_cell").join(others, "_near").where(_square_gap(F.col("_xa"), F.col("_xb"), dims) <= eps * eps)
                        .select("_a", "_b", "_cell", "_near", "_dense"))
    core = pairs.groupBy("_a", "_cell").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_samples).select(F.col("_a").alias("_k"), "_cell")
    core = cut_lineage(core.union(placed.where("_dense").select("_k", "_cell")))
    # A cell with core rows is known by the smallest of their keys.
    names = cut_lineage(core.groupBy("_cell").agg(F.min("_k").alias("_name")))
    dense = cells.where("_dense").select("_cell")
    dense_pairs = near.join(dense, "_cell").join(dense.select(F.col("_cell").alias("_near")), "_near").where(F.col("_cell") < F.col("_near"))
    links = _dense_links(placed.where("_dense"), dense_pairs.select(F.col("_cell").alias("_a"), F.col("_near").alias("_b")), dims, eps, side)
    mixed = (pairs.join(core.select(F.col("_k").alias("_a")), "_a").join(core.select(F.col("_k").alias("_b")), "_b")
             .where(F.col("_cell") != F.col("_near")).select(F.col("_cell").alias("_a"), F.col("_near").alias("_b")).distinct())
    named = (links.union(mixed).join(names.select(F.col("_cell").alias("_a"), F.col("_name").alias("_na")), "_a")
             .join(names.select(F.col("_cell").alias("_b"), F.col("_name").alias("_nb")), "_b"))
    edges = cut_lineage(named.select(F.col("_na").alias("_a"), F.col("_nb").alias("_b")).union(named.select("_nb", "_na")).distinct())
    labels = names.select(F.col("_name").alias("_k"), F.col("_name").alias("_root"))
    while True:
        offered = (edges.join(labels.withColumnRenamed("_k", "_b"), "_b")
                   .groupBy("_a").agg(F.min("_root").alias("_offer")))
        updated = (labels.join(offered, F.col("_k") == F.col("_a"), "left")
                   .select("_k", F.least(F.col("_root"), F.coalesce(F.col("_offer"), F.col("_root"))).alias("_new"),
                           "_root"))
        # Pointer jumping: also take the label currently held by the row the new label names,
        # so labels cross long chains in logarithmically many rounds.
        held = labels.select(F.col("_k").alias("_via"), F.col("_root").alias("_via_root"))
        updated = (updated.join(held, F.col("_new") == F.col("_via"), "left")
                   .select("_k", F.least(F.col("_new"), F.coalesce(F.col("_via_root"), F.col("_new"))).alias("_new"),
                           "_root"))
        updated = cut_lineage(updated)
        changed = updated.where(F.col("_new") != F.col("_root")).limit(1).count()
        labels = updated.select("_k", F.col("_new").alias("_root"))
        if changed == 0:
            break
    # Number clusters 0, 1, ... by their smallest core key (the root is that key).
    roots = labels.select("_root").distinct()
    numbered, _ = number_rows(roots, ["_root"], "_cluster")
    cell_labels = labels.join(numbered, "_root").select(F.col("_k").alias("_name"), F.col("_cluster").cast("int").alias("_cluster"))
    core_labels = cut_lineage(core.join(names, "_cell").join(cell_labels, "_name").select("_k", "_cluster"))
    border = (pairs.join(core_labels.withColumnRenamed("_k", "_b"), "_b")
              .groupBy("_a").agg(F.min("_cluster").alias("_border")))
    out = (points.select("_k")
           .join(core_labels, "_k", "left")
           .join(border, F.col("_k") == F.col("_a"), "left")
           .select(F.col("_k").alias(key),
                   F.coalesce(F.col("_cluster"), F.col("_border"), F.lit(-1)).cast("int").alias(label)))
    return out
