"""Exact nearest rows by Euclidean distance.

Both tables are cut into blocks, and every block of queries meets every block of rows in a task of
its own. A task returns at most ``k`` rows for each of its queries, so what is merged afterwards
grows with the number of blocks, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasoncast.functions.columns import col_of
from seasoncast.session import cut_lineage

ROWS_PER_BLOCK = 5_000


def nearest_rows(queries: DataFrame, rows: DataFrame, features: Sequence[str], key: str, payload: Sequence[str], k: int = 10,
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The ``k`` rows nearest to each query, all of them if there are fewer.

    ``queries`` and ``rows`` hold ``key`` and the numeric ``features``; rows with the query's own key are left
    out. Ties go to the smaller key, then to the smaller ``payload``. Repeated rows count separately on both
    sides. Returns ``key`` of the query, ``rank`` from 1, ``near_<key>``, ``payload`` and ``distance``.
    """
    near, point = f"near_{key}", F.array(*(col_of(c).cast("double") for c in features)).alias("_point")
    # Numbers given to rows must not change when a task is repeated.
    asked = cut_lineage(queries.select(key, point).withColumn("_query", F.monotonically_increasing_id()))
    known = cut_lineage(rows.select(col_of(key).alias(near), *payload, point).withColumn("_row", F.monotonically_increasing_id()))
    asked_blocks, known_blocks = (1 + df.count() // rows_per_block for df in (asked, known))
    block = lambda number, blocks: F.pmod(F.xxhash64(number), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = asked.withColumn("_a", block("_query", asked_blocks)).withColumn("_b", every(known_blocks))
    known = known.withColumn("_b", block("_row", known_blocks)).withColumn("_a", every(asked_blocks))
    order = [near, *payload]
    schema = T.StructType([asked.schema["_query"], asked.schema[key], *(known.schema[c] for c in order), T.StructField("distance", T.DoubleType())])
    found = asked.groupBy("_a", "_b").cogroup(known.groupBy("_a", "_b")).applyInArrow(lambda a, b: _nearest(a, b, key, order, k), schema)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("_query").orderBy("distance", *(F.asc_nulls_last(c) for c in order))))
    return ranked.where(F.col("rank") <= k).select(key, "rank", *order, "distance")


def _points(table: pa.Table) -> np.ndarray:
    return table["_point"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _nearest(queries: pa.Table, rows: pa.Table, key: str, order: list[str], k: int) -> pa.Table:
    picked_query, picked_row, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    if queries.num_rows and rows.num_rows:
        points = _points(rows)
        ties = [rows[c].to_numpy() for c in reversed(order)]
        owners = rows[order[0]].to_numpy()
        for i, (own, point) in enumerate(zip(queries[key].to_pylist(), _points(queries))):
            gaps = np.sqrt(((points - point) ** 2).sum(axis=1))
            others = np.flatnonzero(owners != own)
            if len(others) > k:
                others = others[gaps[others] <= np.partition(gaps[others], k - 1)[k - 1]]
            best = others[np.lexsort([*(t[others] for t in ties), gaps[others]])[:k]]
            picked_query.append(np.full(len(best), i))
            picked_row.append(best)
            distances.append(gaps[best])
    asked, found = queries.select(["_query", key]).take(np.concatenate(picked_query)), rows.select(order).take(np.concatenate(picked_row))
    return pa.table([*asked.columns, *found.columns, pa.array(np.concatenate(distances))], names=[*asked.column_names, *order, "distance"])
