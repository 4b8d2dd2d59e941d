"""Turning a raw table into a fully numeric one.

The cleaner works column by column in table order. Excluded columns go first; every
other column then takes part in *sparse-null pruning*: when the values still missing
in a column, among the rows kept so far, number at most ``threshold`` of the original
row count, those rows are dropped. The column is then converted by the first rule
that applies: presence flag, key, epoch nanoseconds, float, int, one-hot indicators,
ordinal code, or (for other strings) dropped.

Fitting learns which columns prune rows and the vocabulary of every encoded column,
with two passes whatever the width of the table: counts per *pattern of missing columns*
(replayed on the driver in column order), and the vocabularies, each computed over the
rows kept up to its own column. Applying the fitted model is one ``where`` and one ``select``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasoncast.functions.columns import (
    FLOAT_TYPES,
    INTEGRAL_TYPES,
    TIME_TYPES,
    col_of,
    epoch_nanos,
    is_missing,
)
from seasoncast.session import cut_lineage

# Above this many distinct missing-value patterns the pruning plan is found with one
# aggregate per candidate column instead of replaying pattern counts on the driver.
PATTERN_CAP = 1 << 16
# Columns whose missing flags share one number in a pattern; longer expressions are too large for the JVM to compile.
FLAGS = 8
# Metadata of a column of level codes: the places of its levels by indicator name.
INDICATORS = "indicators"


@dataclass(frozen=True)
class CleanSpec:
    """What to do with each column of a raw table.

    ``exclude`` names columns to leave out (names that match nothing are reported on the
    fitted model); ``exclude_suffixes`` leaves out every column ending in one of them.
    ``keys`` are kept as ``long`` and never filled; ``flags`` become 0/1 presence flags;
    ``onehot`` and ``ordinal`` strings are encoded, other strings dropped.
    ``drop_levels`` removes indicator columns of listed levels after encoding.
    ``layout`` orders the output: each entry is an action (``key``, ``flag``, ``nanos``,
    ``float``, ``int``, ``onehot``, ``ordinal``) or a column name, and output columns go
    group by group, in table order within a group; columns of no group follow last.
    Empty keeps table order, indicators standing where their column stood.
    """

    exclude: tuple[str, ...] = ()
    exclude_suffixes: tuple[str, ...] = ("_deprecated",)
    onehot: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    drop_levels: dict[str, tuple[str, ...]] = field(default_factory=dict)
    threshold: float = 0.01
    max_levels: int = 10_000
    layout: tuple[str, ...] = ()

    def excludes(self, name: str) -> bool:
        return name in self.exclude or any(name.endswith(s) for s in self.exclude_suffixes)


def _action(spec: CleanSpec, f: T.StructField) -> str:
    name, dt = f.name, f.dataType
    if name in spec.flags:
        return "flag"
    if name in spec.keys:
        if not isinstance(dt, INTEGRAL_TYPES):
            raise TypeError(f"key column {name!r} must be integral, found {dt.simpleString()}")
        return "key"
    if isinstance(dt, TIME_TYPES):
        return "nanos"
    if isinstance(dt, FLOAT_TYPES + (T.DecimalType,)):
        return "float"
    if isinstance(dt, INTEGRAL_TYPES + (T.BooleanType,)):
        return "int"
    if isinstance(dt, T.StringType):
        if name in spec.onehot:
            return "onehot"
        if name in spec.ordinal:
            return "ordinal"
        return "drop"
    raise TypeError(f"column {name!r} has unsupported type {dt.simpleString()}")


def indicator_name(column: str, level: str | None) -> str:
    """Output name of the indicator for ``level``; spaces become underscores."""
    return f"{column}_{'None' if level is None else level}".replace(" ", "_")


def missing_patterns(df: DataFrame, miss: list[Column], cap: int) -> list[tuple[int, int]] | None:
    """Each combination of missing columns (bit i for the i-th) with its number of rows, or None if there are more than ``cap``."""
    flags = [F.when(m, F.lit(1 << i % FLAGS)).otherwise(F.lit(0)).cast("long") for i, m in enumerate(miss)]
    words = [reduce(Column.bitwiseOR, flags[i:i + FLAGS]).alias(f"w{i // FLAGS}") for i in range(0, len(flags), FLAGS)]
    found = df.groupBy(*words).count().limit(cap + 1).collect()
    if len(found) > cap:
        return None
    return [(sum(word << i * FLAGS for i, word in enumerate(words)), int(n)) for *words, n in found]


def plan_pruning(df: DataFrame, columns: list[str], threshold: float,
                 pattern_cap: int = PATTERN_CAP) -> tuple[int, list[str], dict[str, int]]:
    """Find, in column order, the columns whose missing rows are dropped.

    Returns the row count, the pruning columns in order, and each column's total
    missing count. Exactly replays the sequential rule, with a bounded number of jobs.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    miss = {c: is_missing(c, types[c]) for c in columns}
    found = missing_patterns(df, list(miss.values()), pattern_cap)
    if found is not None:
        n = sum(rows for _, rows in found)
        totals = {c: sum(rows for bits, rows in found if bits >> i & 1) for i, c in enumerate(columns)}
        prune = []
        for i, c in enumerate(columns):
            m = sum(rows for bits, rows in found if bits >> i & 1)
            if m > 0 and m / n <= threshold:
                prune.append(c)
                found = [(bits, rows) for bits, rows in found if not bits >> i & 1]
        return n, prune, totals
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   *[F.count_if(miss[c]).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    n = int(stats["n"])
    totals = {c: int(stats[f"m{i}"]) for i, c in enumerate(columns)}
    if n == 0:
        return 0, [], totals
    limit = threshold * n
    candidates: list[str] = []
    for c in columns:
        # A column can prune only if earlier candidates removed enough of its missing rows.
        if totals[c] > 0 and totals[c] - len(candidates) * limit <= limit:
            candidates.append(c)
    if not candidates:
        return n, [], totals
    patterns = (df.groupBy(*[miss[c].alias(f"p{i}") for i, c in enumerate(candidates)])
                .count().limit(pattern_cap + 1).collect())
    prune = []
    if len(patterns) <= pattern_cap:
        kept = [(tuple(bool(r[f"p{i}"]) for i in range(len(candidates))), int(r["count"])) for r in patterns]
        for i, c in enumerate(candidates):
            m = sum(cnt for bits, cnt in kept if bits[i])
            if m > 0 and m / n <= threshold:
                prune.append(c)
                kept = [(bits, cnt) for bits, cnt in kept if not bits[i]]
        return n, prune, totals
    current = df
    for c in candidates:
        m = current.where(miss[c]).count()
        if m > 0 and m / n <= threshold:
            prune.append(c)
            current = current.where(~miss[c])
    return n, prune, totals


def kept_condition(df: DataFrame, prune: list[str]) -> Column | None:
    """Row filter that drops rows missing a value in any pruning column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for c in prune:
        term = ~is_missing(c, types[c])
        cond = term if cond is None else cond & term
    return cond


def prune_sparse_nulls(df: DataFrame, threshold: float = 0.01,
                       columns: list[str] | None = None) -> DataFrame:
    """Drop rows missing a value in columns where missing values are rare, in column order."""
    cols = columns if columns is not None else df.columns
    _, prune, _ = plan_pruning(df, cols, threshold)
    cond = kept_condition(df, prune)
    return df if cond is None else df.where(cond)


def learn_levels(df: DataFrame, columns: list[str], conditions: dict[str, Column | None],
                 max_levels: int = 10_000) -> dict[str, list[str | None]]:
    """Sorted distinct values of each string column (code-point order), ``None`` last if any
    value is missing, each over the rows where its own condition holds. The values are gathered as
    a table and counted first, so a column with more than ``max_levels`` is an error that collects nothing."""
    if not columns:
        return {}
    entries = []
    for i, c in enumerate(columns):
        cond = conditions.get(c)
        entry = F.struct(F.lit(i).alias("place"), col_of(c).alias("value"))
        entries.append(entry if cond is None else F.when(cond, entry))
    found = cut_lineage(df.select(F.explode(F.array(*entries)).alias("entry")).where(F.col("entry").isNotNull()).select("entry.*").distinct())
    for row in found.where(F.col("value").isNotNull()).groupBy("place").count().orderBy("place").collect():
        if row["count"] > max_levels:
            raise ValueError(f"column {columns[row['place']]!r} has {row['count']} levels, more than {max_levels}")
    levels: dict[str, list[str | None]] = {c: [] for c in columns}
    for place, value in found.collect():
        levels[columns[place]].append(value)
    return {c: sorted(v for v in values if v is not None) + [None] * (None in values) for c, values in levels.items()}


def onehot_columns(column: str, levels: list[str | None], drop: tuple[str, ...] = ()) -> list[Column]:
    """0.0/1.0 indicator per level; ``None`` matches missing values, unseen values give all zeros."""
    c = col_of(column)
    out = []
    for level in levels:
        if level is not None and level in drop:
            continue
        hit = c.isNull() if level is None else F.coalesce(c == F.lit(level), F.lit(False))
        out.append(hit.cast("double").alias(indicator_name(column, level)))
    return out


def level_codes(column: str, levels: list[str | None], drop: tuple[str, ...] = ()) -> Column:
    """The place of each value among ``levels``, -1 if unseen: all indicators of a column in one.

    The column's metadata names the indicators, from which :func:`with_indicators` makes them.
    """
    values = [v for v in levels if v is not None]
    place = F.coalesce(F.array_position(F.array(*map(F.lit, values)), col_of(column)).cast("int") - 1, F.lit(-1)) if values else F.lit(-1)
    code = F.when(col_of(column).isNull(), F.lit(len(values) if None in levels else -1)).otherwise(place)
    named = {indicator_name(column, v): i for i, v in enumerate(levels) if v is None or v not in drop}
    return code.alias(column, metadata={INDICATORS: json.dumps(named)})


def with_indicators(df: DataFrame) -> DataFrame:
    """Replace every column of :func:`level_codes` by its 0.0/1.0 indicators."""
    out = []
    for f in df.schema.fields:
        named = json.loads(f.metadata[INDICATORS]) if INDICATORS in f.metadata else None
        out += [col_of(f.name)] if named is None else [(col_of(f.name) == F.lit(i)).cast("double").alias(name) for name, i in named.items()]
    return df.select(*out)


def ordinal_column(column: str, levels: list[str | None]) -> Column:
    """0-based rank of the value among the sorted levels; missing or unseen values give NULL."""
    ranked = [v for v in levels if v is not None]
    if not ranked:
        return F.lit(None).cast("int").alias(column)
    lookup = F.create_map(*[x for i, v in enumerate(ranked) for x in (F.lit(v), F.lit(i))])
    return lookup[col_of(column)].cast("int").alias(column)


def presence_flag(column: str, data_type: T.DataType) -> Column:
    """1 where a value is present (a stored zero counts as present), else 0."""
    return (~is_missing(column, data_type)).cast("int").alias(column)


def laid_out(order: list[str], actions: dict[str, str], layout: tuple[str, ...]) -> list[str]:
    """Columns in output order: by the first layout group naming the column or its action."""
    if not layout:
        return list(order)

    def group(c: str) -> int:
        if c in layout:
            return layout.index(c)
        return layout.index(actions[c]) if actions[c] in layout else len(layout)

    return sorted(order, key=lambda c: (group(c), order.index(c)))


class Canonicalizer(Estimator):
    """Learns how to make a raw table numeric; see the module docstring for the rules."""

    def __init__(self, spec: CleanSpec):
        super().__init__()
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> "CanonicalModel":
        spec = self.spec
        fields = dataset.schema.fields
        names = [f.name for f in fields]
        unmatched = [e for e in spec.exclude if e not in names]
        considered = [f for f in fields if not spec.excludes(f.name)]
        actions = {f.name: _action(spec, f) for f in considered}
        order = [f.name for f in considered]
        n, prune, totals = plan_pruning(dataset, order, spec.threshold)
        layout = laid_out(order, actions, spec.layout)
        position = {c: i for i, c in enumerate(order)}
        types = {f.name: f.dataType for f in fields}
        encoded = [c for c in order if actions[c] in ("onehot", "ordinal")]
        conditions: dict[str, Column | None] = {}
        for c in encoded:
            cond = None
            for q in prune:
                if position[q] <= position[c]:
                    term = ~is_missing(q, types[q])
                    cond = term if cond is None else cond & term
            conditions[c] = cond
        levels = learn_levels(dataset, encoded, conditions, spec.max_levels)
        model = CanonicalModel(spec, layout, actions, prune, levels, n, totals, unmatched)
        model.output_names()  # raises on clashing output names
        return model


class CanonicalModel(Model):
    """A fitted cleaner: one row filter and one projection."""

    def __init__(self, spec: CleanSpec, order: list[str], actions: dict[str, str], prune: list[str],
                 levels: dict[str, list[str | None]], rows: int, missing: dict[str, int],
                 unmatched: list[str]):
        super().__init__()
        self.spec = spec
        self.order = order
        self.actions = actions
        self.prune = prune
        self.levels = levels
        self.rows = rows
        self.missing = missing
        self.unmatched_exclusions = unmatched

    def _columns(self, types: dict[str, T.DataType], coded: bool = False) -> list[Column]:
        out: list[Column] = []
        for c in self.order:
            action = self.actions[c]
            dt = types[c]
            cc = col_of(c)
            if action == "flag":
                out.append(presence_flag(c, dt))
            elif action == "key":
                out.append(cc.cast("long").alias(c))
            elif action == "nanos":
                out.append(F.coalesce(epoch_nanos(cc, dt), F.lit(0).cast("long")).alias(c))
            elif action == "float":
                out.append(F.when(is_missing(c, dt), F.lit(0.0)).otherwise(cc).cast("float").alias(c))
            elif action == "int":
                out.append(F.coalesce(cc.cast("long"), F.lit(0).cast("long")).cast("int").alias(c))
            elif action == "onehot" and coded:
                out.append(level_codes(c, self.levels[c], self.spec.drop_levels.get(c, ())))
            elif action == "onehot":
                out.extend(onehot_columns(c, self.levels[c], self.spec.drop_levels.get(c, ())))
            elif action == "ordinal":
                out.append(ordinal_column(c, self.levels[c]))
        return out

    def output_names(self) -> list[str]:
        names: list[str] = []
        for c in self.order:
            action = self.actions[c]
            if action == "onehot":
                drop = self.spec.drop_levels.get(c, ())
                names += [indicator_name(c, v) for v in self.levels[c] if v is None or v not in drop]
            elif action != "drop":
                names.append(c)
        seen: dict[str, str] = {}
        for name in names:
            folded = name.lower()
            if folded in seen:
                raise ValueError(f"output columns {seen[folded]!r} and {name!r} clash")
            seen[folded] = name
        return names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._cleaned(dataset, coded=False)

    def transform_coded(self, dataset: DataFrame) -> DataFrame:
        """The same rows with one column of level codes for all indicators of a column, which takes a
        fraction of the time and room to store; :func:`with_indicators` gives the result of ``transform``."""
        return self._cleaned(dataset, coded=True)

    def _cleaned(self, dataset: DataFrame, coded: bool) -> DataFrame:
        types = {f.name: f.dataType for f in dataset.schema.fields}
        cond = kept_condition(dataset, self.prune)
        rows = dataset if cond is None else dataset.where(cond)
        return rows.select(*self._columns(types, coded))

    def decisions(self) -> list[Row]:
        """Per considered column: action taken, missing count, whether it pruned rows, levels."""
        return [Row(column=c, action=self.actions[c], missing=self.missing.get(c, 0),
                    pruned=c in self.prune,
                    levels=None if c not in self.levels else [str(v) for v in self.levels[c]])
                for c in self.order]
