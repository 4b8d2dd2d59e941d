"""Equi-joins: register lookups (first match wins), suffixed join chains, key alignment.

Register lookups reduce the register to one row per lookup key with ``min_by`` over
the register order before joining, so a lookup never multiplies rows. No side is
hinted for broadcast: the register grows with the data, and adaptive execution
broadcasts it only when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.functions.columns import col_of, name_parts


def first_match(register: DataFrame, keys: Sequence[str], values: Sequence[str],
                order: str = "reg_order") -> DataFrame:
    """One row per distinct non-null lookup key: the values of the earliest register row."""
    cond = None
    for k in keys:
        term = col_of(k).isNotNull()
        cond = term if cond is None else cond & term
    picked = F.min_by(F.struct(*[col_of(v) for v in values]), col_of(order)).alias("_first")
    return (register.where(cond).groupBy(*[col_of(k) for k in keys]).agg(picked)
            .select(*[col_of(k) for k in keys], *[F.col("_first")[v].alias(v) for v in values]))


def crosswalk_ids(ids: DataFrame, register: DataFrame, source: str, target: str,
                  id_column: str, out_column: str = "player_id", order: str = "reg_order") -> DataFrame:
    """Map ``ids[id_column]`` from one id system to another; no match, or a NULL target, gives NULL."""
    lookup = first_match(register, [source], [target], order).select(
        col_of(source).alias("_src"), col_of(target).cast("long").alias(out_column))
    return (ids.join(lookup, col_of(id_column) == F.col("_src"), "left").drop("_src"))


def resolve_names(names: DataFrame, register: DataFrame, name_column: str,
                  target: str = "key_mlbam", out_column: str = "player_id",
                  order: str = "reg_order") -> DataFrame:
    """Map ``"Last, First"`` names to ids by exact register match on (name_last, name_first).

    Case, accents and inner spaces count; a name without a comma has no first name and
    matches nothing.
    """
    last, first = name_parts(col_of(name_column))
    split = names.withColumn("_last", last).withColumn("_first_name", first)
    lookup = first_match(register, ["name_last", "name_first"], [target], order).select(
        F.col("name_last").alias("_rl"), F.col("name_first").alias("_rf"),
        col_of(target).cast("long").alias(out_column))
    joined = split.join(lookup, (F.col("_last") == F.col("_rl")) & (F.col("_first_name") == F.col("_rf")), "left")
    return joined.drop("_rl", "_rf")


def attach_names(ids: DataFrame, register: DataFrame, id_column: str = "player_id",
                 key: str = "key_mlbam", order: str = "reg_order") -> DataFrame:
    """Add ``player_first`` and ``player_last`` from the earliest register row of each id."""
    lookup = first_match(register, [key], ["name_first", "name_last"], order).select(
        col_of(key).alias("_key"), F.col("name_first").alias("player_first"),
        F.col("name_last").alias("player_last"))
    return ids.join(lookup, col_of(id_column) == F.col("_key"), "left").drop("_key")


def suffix_clashes(left_columns: Sequence[str], right: DataFrame, keys: Sequence[str],
                   suffix: str) -> DataFrame:
    """Rename right-hand columns whose names the left side already has; a clash that
    remains after suffixing is an error."""
    taken = {c.lower() for c in left_columns}
    renames = {}
    for c in right.columns:
        if c in keys:
            continue
        if c.lower() in taken:
            new = c + suffix
            if new.lower() in taken or new in right.columns:
                raise ValueError(f"column {c!r} clashes even after adding suffix {suffix!r}")
            renames[c] = new
    return right.withColumnsRenamed(renames) if renames else right


def join_chain(tables: Sequence[DataFrame], keys: Sequence[str], how: str,
               suffix: str = "_drop") -> DataFrame:
    """Join tables left to right on ``keys``; later clashing names get ``suffix``.

    With ``how="full"`` the key columns are merged, so an entity in any table appears.
    """
    out = tables[0]
    for nxt in tables[1:]:
        out = out.join(suffix_clashes(out.columns, nxt, keys, suffix), list(keys), how)
    return out


def join_two_sided(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   left_suffix: str, right_suffix: str, how: str = "full") -> DataFrame:
    """Join where every clashing non-key name is suffixed on both sides."""
    clash = [c for c in left.columns if c in right.columns and c not in keys]
    lren = left.withColumnsRenamed({c: c + left_suffix for c in clash})
    rren = right.withColumnsRenamed({c: c + right_suffix for c in clash})
    return lren.join(rren, list(keys), how)


def align_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Cut both tables down to the keys they share (semi-joins in both directions)."""
    lkeys = left.select(*keys).distinct()
    rkeys = right.select(*keys).distinct()
    return left.join(rkeys, list(keys), "left_semi"), right.join(lkeys, list(keys), "left_semi")
