"""Aggregations: event roll-ups, per-key sums, missing-value audits, distinct values, extents, MSE.

All of them are single ``agg``/``groupBy`` plans, so Spark combines partial results
map-side before any shuffle; a hot key (one pitcher throwing a tenth of all pitches)
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasoncast.functions.columns import FLOAT_TYPES, INTEGRAL_TYPES, NUMERIC_TYPES, col_of, is_missing


def present_value(name: str, data_type: T.DataType) -> Column:
    """The value, with NaN turned into NULL so that aggregates skip it."""
    c = col_of(name)
    if isinstance(data_type, FLOAT_TYPES):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def rollup_codes(events: DataFrame, by: Sequence[str], codes: Mapping[str, Sequence[str]],
                 means: Sequence[str]) -> DataFrame:
    """Per group: the number of rows with each listed code (exact match; other codes are
    ignored and an absent code counts 0), and means of ``means`` over present values.

    Output columns follow the mapping order: ``<column>_<code>`` counts as double, then the
    means, placed after the first code column family, as ``by`` + counts + means + rest.
    """
    types = {f.name: f.dataType for f in events.schema.fields}
    aggs: list[Column] = []
    for column, levels in codes.items():
        for level in levels:
            aggs.append(F.count_if(col_of(column) == F.lit(level)).cast("double").alias(f"{column}_{level}"))
    mean_aggs = [F.avg(present_value(m, types[m])).cast("double").alias(m) for m in means]
    return events.groupBy(*[col_of(b) for b in by]).agg(*aggs, *mean_aggs)


def rollup_indicators(events: DataFrame, by: str, indicators: Sequence[str],
                      means: Sequence[str]) -> DataFrame:
    """Per group: sums of 0/1 indicator columns (an indicator the table lacks sums to 0) and
    means of already-filled measures."""
    have = set(events.columns)
    sums = [(F.sum(col_of(c)) if c in have else F.lit(0)).cast("double").alias(c) for c in indicators]
    avgs = [F.avg(col_of(m)).cast("double").alias(m) for m in means]
    return events.groupBy(col_of(by)).agg(*sums, *avgs)


def sum_by_key(df: DataFrame, key: str, skip: Sequence[str] = ()) -> DataFrame:
    """Sum every numeric column per key over present values; an all-missing group gives 0.

    Rows with a NULL key are left out; string and other non-numeric columns are left out.
    """
    out = []
    for f in df.schema.fields:
        if f.name == key or f.name in skip or not isinstance(f.dataType, NUMERIC_TYPES):
            continue
        zero = F.lit(0.0) if isinstance(f.dataType, FLOAT_TYPES) else F.lit(0)
        total = F.sum(present_value(f.name, f.dataType))
        out.append(F.coalesce(total, zero.cast(total_type(f.dataType))).alias(f.name))
    return df.where(col_of(key).isNotNull()).groupBy(col_of(key)).agg(*out)


def total_type(data_type: T.DataType) -> str:
    if isinstance(data_type, FLOAT_TYPES):
        return "double"
    if isinstance(data_type, INTEGRAL_TYPES):
        return "long"
    return data_type.simpleString()


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _unpivot_one_row(row_df: DataFrame, columns: Sequence[str], value_name: str) -> DataFrame:
    """Turn a one-row frame of per-column results into (column, value) rows."""
    if not columns:
        schema = T.StructType([T.StructField("column", T.StringType()), T.StructField(value_name, T.LongType())])
        return row_df.sparkSession.createDataFrame([], schema)
    pairs = ", ".join(f"'{_sql_text(c)}', `_{i}`" for i, c in enumerate(columns))
    return row_df.selectExpr(f"stack({len(columns)}, {pairs}) as (column, {value_name})")


def null_audit(df: DataFrame, strict: bool = False) -> DataFrame:
    """Columns with missing values (NULL, or NaN in floating columns) and their counts.

    Columns without missing values are absent. ``strict`` raises when the report is not
    empty (this runs the aggregate immediately).
    """
    types = [(f.name, f.dataType) for f in df.schema.fields]
    counts = df.agg(*[F.count_if(is_missing(n, t)).alias(f"_{i}") for i, (n, t) in enumerate(types)])
    report = _unpivot_one_row(counts, [n for n, _ in types], "missing").where(F.col("missing") > 0)
    if strict:
        found = report.collect()
        if found:
            raise ValueError("missing values: " + ", ".join(f"{r['column']}={r['missing']}" for r in found))
    return report


def distinct_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column and distinct value, values written as text (NULL is its own value)."""
    cols = list(columns) if columns is not None else df.columns
    as_text = df.select(*[col_of(c).cast("string").alias(f"_{i}") for i, c in enumerate(cols)])
    return _unpivot_one_row(as_text, cols, "value").distinct()


def extents(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Minimum and maximum, as double, of each numeric column over present values."""
    fields = [f for f in df.schema.fields
              if isinstance(f.dataType, NUMERIC_TYPES) and (columns is None or f.name in columns)]
    aggs = []
    for i, f in enumerate(fields):
        v = present_value(f.name, f.dataType).cast("double")
        aggs.append(F.struct(F.min(v).alias("min"), F.max(v).alias("max")).alias(f"_{i}"))
    one = df.agg(*aggs)
    stacked = _unpivot_one_row(one, [f.name for f in fields], "mm")
    return stacked.select("column", F.col("mm.min").alias("min"), F.col("mm.max").alias("max"))


def mse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: number of rows and mean squared error."""
    diff = col_of(label).cast("double") - col_of(prediction).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(diff * diff).alias("mse"))
