"""Row-position operators: first rows per group, exact global positions, contiguous folds, top-k.

Global positions never pass every row through one task: rows are range-partitioned
on the order, each range is counted, and a row's position is its range's offset plus
its rank inside the range. The ranges come from sampled boundaries, so they only need
to be roughly balanced for the positions to be exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of
from seasoncast.session import cut_lineage

# Rows per range partition when numbering rows globally.
ROWS_PER_RANGE = 2_000_000
# Up to this many groups, one narrow row for each is broadcast.
MAX_BROADCAST_GROUPS = 2_000_000


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [col_of(o) if isinstance(o, str) else o for o in order]


def head_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], n: int = 5,
                   rank_column: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Ranking sorts whole rows, so rows that come too late in the group by the first order column
    alone are left out before.
    """
    if order and isinstance(order[0], str):
        df = _leading_rows(df, group, order[0], n)
    w = Window.partitionBy(*[col_of(g) for g in group]).orderBy(*_order_cols(order))
    return (df.withColumn(rank_column, F.row_number().over(w))
            .where(F.col(rank_column) <= F.lit(n)))


def _leading_rows(df: DataFrame, group: Sequence[str], first: str, n: int) -> DataFrame:
    """The rows with fewer than ``n`` rows of their group before them by column ``first``; ties all stay.

    Counts per value of ``first`` give each group's last value needed. With more than
    MAX_BROADCAST_GROUPS groups all rows are returned.
    """
    keys = [f"_group_{i}" for i in range(len(group))]
    counts = df.groupBy(*[col_of(g).alias(k) for g, k in zip(group, keys)], col_of(first).alias("_first")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_first")) - F.col("_n")
    last = cut_lineage(counts.withColumn("_before", before).where(F.col("_before") < n).groupBy(*keys).agg(F.max("_first").alias("_last")))
    if last.count() > MAX_BROADCAST_GROUPS:
        return df
    same_group = [col_of(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    # Nulls come first in the order.
    return df.join(F.broadcast(last), [*same_group, col_of(first).isNull() | (col_of(first) <= F.col("_last"))], "left_semi")


def _ranged(df: DataFrame, order: Sequence[str | Column], rows_per_range: int) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Rows dealt into ranges of the order (column ``_range``), and (range, rows before it, its rows) for each."""
    ranges = max(1, -(-df.count() // rows_per_range))
    bucketed = cut_lineage(df.repartitionByRange(ranges, *_order_cols(order)).withColumn("_range", F.spark_partition_id()))
    offsets, running = [], 0
    for rng, count in sorted((r["_range"], r["count"]) for r in bucketed.groupBy("_range").count().collect()):
        offsets.append((rng, running, count))
        running += count
    return bucketed, offsets


def _positions(bucketed: DataFrame, offsets: list[tuple[int, int, int]], order: Sequence[str | Column], position: str) -> DataFrame:
    offset_table = bucketed.sparkSession.createDataFrame([o[:2] for o in offsets], "_range int, _offset long")
    w = Window.partitionBy("_range").orderBy(*_order_cols(order))
    return (bucketed.join(F.broadcast(offset_table), "_range")  # one row per range: bounded
            .withColumn(position, F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_range", "_offset"))


def number_rows(df: DataFrame, order: Sequence[str | Column], position: str = "position",
                rows_per_range: int = ROWS_PER_RANGE) -> tuple[DataFrame, int]:
    """Add the 0-based global position of each row in ``order``; also return the row count.

    Ties in ``order`` are numbered in an arbitrary but fixed way.
    """
    bucketed, offsets = _ranged(df, order, rows_per_range)
    return _positions(bucketed, offsets, order, position), sum(count for _, _, count in offsets)


def fold_of(position: Column, n: int, k: int) -> Column:
    """Fold of a 0-based position when ``n`` ordered rows are cut into ``k`` contiguous folds,
    the first ``n mod k`` folds one row larger."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return position.cast("int")
    return F.when(position < F.lit(big), F.floor(position / F.lit(q + 1))).otherwise(
        F.lit(r) + F.floor((position - F.lit(big)) / F.lit(q))).cast("int")


def assign_folds(df: DataFrame, order: Sequence[str | Column], k: int, fold: str = "fold",
                 position: str = "position") -> DataFrame:
    """Cut rows, in ``order``, into ``k`` contiguous folds: add ``position`` and ``fold``."""
    if k < 2:
        raise ValueError("at least two folds are needed")
    numbered, n = number_rows(df, order, position)
    return numbered.withColumn(fold, fold_of(F.col(position), n, k))


def rank_rows(df: DataFrame, order: Sequence[str | Column], rank: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (exact, distributed)."""
    numbered, _ = number_rows(df, order, "_pos")
    return numbered.withColumn(rank, F.col("_pos") + 1).drop("_pos")


def extremes(df: DataFrame, value: str, key: str, k: int = 5,
             low_tag: str = "over", high_tag: str = "under", side: str = "side") -> DataFrame:
    """The ``k`` rows with the lowest ``value`` tagged ``low_tag`` and the ``k`` with the highest
    tagged ``high_tag``; ties go to the smaller key. A row may appear in both groups."""
    low = df.orderBy(col_of(value).asc(), col_of(key).asc()).limit(k).withColumn(side, F.lit(low_tag))
    high = df.orderBy(col_of(value).desc(), col_of(key).asc()).limit(k).withColumn(side, F.lit(high_tag))
    return low.unionByName(high)


def slice_rows(df: DataFrame, order: Sequence[str | Column], slices: Sequence[tuple[int, int]] = ((0, 5),),
               position: str = "position", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Rows at the positions (from 0) that ``slices``, pairs of offset and length, cover in ``order``.

    Adds ``position``. A position that several slices cover gives one row, one past the end none.
    Only the ranges of the order that a slice touches are sorted.
    """
    if any(start < 0 or length < 0 for start, length in slices):
        raise ValueError("offsets and lengths must not be negative")
    bucketed, offsets = _ranged(df, order, rows_per_range)
    touched = [(rng, before, count) for rng, before, count in offsets
               if any(start < before + count and start + length > before for start, length in slices)]
    numbered = _positions(bucketed.where(F.col("_range").isin([rng for rng, _, _ in touched])), touched, order, position)
    covered = F.lit(False)
    for start, length in slices:
        covered = covered | ((F.col(position) >= start) & (F.col(position) < start + length))
    return numbered.where(covered)


def rank_levels(df: DataFrame, column: str, output: str) -> DataFrame:
    """``df`` with the 0-based rank of ``column`` among its sorted distinct values; missing stays
    missing. Any number of levels will do: they are ranked and joined as a table."""
    levels = df.select(col_of(column).alias("_level")).where(F.col("_level").isNotNull()).distinct()
    ranked, _ = number_rows(levels, ["_level"], output)
    out = df.drop(output).withColumn("_value", col_of(column)) if output != column else df.withColumnRenamed(column, "_value")
    return out.join(ranked, F.col("_value") == F.col("_level"), "left").withColumn(output, F.col(output).cast("int")).drop("_value", "_level")
