"""Binning for distributions: equal-width histograms, per-series histograms, 2-D grids, hexagonal cells.

Each returns bin counts as a DataFrame (rendering is left to the caller). Ranges come
from one aggregate; counting is one ``groupBy`` with map-side combining; empty bins are
added from a generated bin table, whose size depends on the bin count, not the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of


# Up to this many series, their ranges are broadcast; beyond it they are joined by a shuffle.
MAX_BROADCAST_SERIES = 100_000


def _edge(lo: Column, hi: Column, n: int, i: Column) -> Column:
    """Edge ``i`` of ``n`` equal-width bins over [lo, hi]; the last edge is exactly ``hi``."""
    step = (hi - lo) / F.lit(float(n))
    return F.when(i >= F.lit(n), hi).otherwise(lo + i.cast("double") * step)


def equal_width_bin(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """0-based bin of ``x``: bin i holds [edge_i, edge_i+1), the last bin also its right edge.

    The first guess from arithmetic is corrected against the edges themselves, so values
    on an edge land where the edge comparison says, whatever the rounding.
    """
    guess = F.floor((x - lo) * F.lit(float(n)) / (hi - lo)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(n - 1))
    down = F.when(x < _edge(lo, hi, n, guess), guess - 1).otherwise(guess)
    up = F.when((x >= _edge(lo, hi, n, down + 1)) & (down != F.lit(n - 1)), down + 1).otherwise(down)
    return F.least(F.greatest(up, F.lit(0)), F.lit(n - 1))


def histogram(df: DataFrame, value: str, bins: int, series: str | None = None) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from its minimum to its maximum.

    With ``series``, each series gets its own range. A constant series is widened by 0.5
    each way. Missing values are not counted. Output: [series,] bin, lo, hi, count, with
    empty bins present.
    """
    v = col_of(value).cast("double")
    tag = col_of(series) if series else F.lit("")
    values = df.select(tag.alias("series"), v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    ranges = values.groupBy("series").agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    same = F.col("_min") == F.col("_max")
    ranges = ranges.select(
        "series",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    # One row per series; a hot series then needs no shuffle of its values.
    few = not series or ranges.limit(MAX_BROADCAST_SERIES + 1).count() <= MAX_BROADCAST_SERIES
    attach = F.broadcast(ranges) if few else ranges
    counts = (values.join(attach, "series", "inner")
              .select("series", equal_width_bin(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
              .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count")))
    frame = (ranges.select("series", "_lo", "_hi",
                           F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
             .select("series", "bin",
                     _edge(F.col("_lo"), F.col("_hi"), bins, F.col("bin")).alias("lo"),
                     _edge(F.col("_lo"), F.col("_hi"), bins, F.col("bin") + 1).alias("hi")))
    out = frame.join(counts, ["series", "bin"], "left").select(
        "series", "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"))
    return out if series else out.drop("series")


def check_edges(edges: Sequence[float], name: str) -> list[float]:
    values = [float(e) for e in edges]
    if len(values) < 2 or any(b <= a for a, b in zip(values, values[1:])):
        raise ValueError(f"{name} edges must be at least two strictly increasing values: {edges}")
    return values


def edge_bin(x: Column, edges: list[float]) -> Column:
    """Bin of ``x`` for increasing ``edges``, last bin closed; NULL outside the edges."""
    inside = (x >= F.lit(edges[0])) & (x <= F.lit(edges[-1]))
    idx = F.lit(0)
    for e in edges[1:-1]:
        idx = idx + (x >= F.lit(e)).cast("int")
    return F.when(inside, idx)


def histogram_2d(df: DataFrame, x: str, y: str, x_edges: Sequence[float], y_edges: Sequence[float],
                 x_name: str = "x_bin", y_name: str = "y_bin") -> DataFrame:
    """Counts on a rectangular grid with the given edges; rows with a missing or outside
    value are not counted; every cell is output, empty ones with 0."""
    xe, ye = check_edges(x_edges, x), check_edges(y_edges, y)
    xv, yv = col_of(x).cast("double"), col_of(y).cast("double")
    cells = (df.select(edge_bin(xv, xe).alias(x_name), edge_bin(yv, ye).alias(y_name))
             .where(F.col(x_name).isNotNull() & F.col(y_name).isNotNull())
             .groupBy(x_name, y_name).agg(F.count(F.lit(1)).alias("count")))
    spark: SparkSession = df.sparkSession
    grid = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(0), F.lit(len(xe) - 2))).alias(x_name))
            .select(x_name, F.explode(F.sequence(F.lit(0), F.lit(len(ye) - 2))).alias(y_name)))
    return grid.join(cells, [x_name, y_name], "left").select(
        x_name, y_name, F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"))


def hexbin(df: DataFrame, x: str, y: str, gridsize: int = 40) -> DataFrame:
    """Counts on a hexagonal grid ``gridsize`` cells wide over the data's extent.

    x is scaled to u in [0, nx] and y to v in [0, ny] with ny = floor(nx / sqrt 3). The
    nearer of the two lattice candidates (rint(u), rint(v)) and (floor(u) + 0.5,
    floor(v) + 0.5) under du^2 + 3 dv^2 is the cell, the second on a tie. Output: cell
    centre in data coordinates (x_center, y_center) and count, non-empty cells only.
    """
    nx = float(gridsize)
    ny = float(math.floor(gridsize / math.sqrt(3)))
    xv, yv = col_of(x).cast("double"), col_of(y).cast("double")
    pts = df.select(xv.alias("_x"), yv.alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull() & ~F.isnan("_x") & ~F.isnan("_y"))
    ext = pts.agg(F.min("_x").alias("x0"), F.max("_x").alias("x1"),
                  F.min("_y").alias("y0"), F.max("_y").alias("y1")).first()
    if ext["x0"] is None:
        return pts.select(F.col("_x").alias("x_center"), F.col("_y").alias("y_center"),
                          F.lit(0).cast("long").alias("count")).limit(0)
    x0, x1, y0, y1 = (float(ext[k]) for k in ("x0", "x1", "y0", "y1"))
    if x0 == x1:
        x0, x1 = x0 - 0.5, x1 + 0.5
    if y0 == y1:
        y0, y1 = y0 - 0.5, y1 + 0.5
    u = (F.col("_x") - F.lit(x0)) / F.lit(x1 - x0) * F.lit(nx)
    v = (F.col("_y") - F.lit(y0)) / F.lit(y1 - y0) * F.lit(ny)
    scaled = pts.select(u.alias("u"), v.alias("v"))
    c1u, c1v = F.rint("u"), F.rint("v")
    c2u, c2v = F.floor("u") + 0.5, F.floor("v") + 0.5
    d1 = (F.col("u") - c1u) ** 2 + 3 * (F.col("v") - c1v) ** 2
    d2 = (F.col("u") - c2u) ** 2 + 3 * (F.col("v") - c2v) ** 2
    first = d1 < d2
    cells = scaled.select(F.when(first, c1u).otherwise(c2u).alias("cu"),
                          F.when(first, c1v).otherwise(c2v).alias("cv"))
    counted = cells.groupBy("cu", "cv").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        (F.lit(x0) + F.col("cu") / F.lit(nx) * F.lit(x1 - x0)).alias("x_center"),
        (F.lit(y0) + F.col("cv") / F.lit(ny) * F.lit(y1 - y0)).alias("y_center"),
        "count")
