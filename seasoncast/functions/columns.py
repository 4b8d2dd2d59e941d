"""Scalar column expressions. All of them stay inside Spark's generated code (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC_TYPES = FLOAT_TYPES + INTEGRAL_TYPES + (T.DecimalType,)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# Leading or trailing white space in the Unicode sense, as Python's str.strip removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(name: str) -> Column:
    """Column by exact name; names may hold dots, spaces, commas or other punctuation."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(column: Column | str, data_type: T.DataType) -> Column:
    """True where a value is missing: NULL, or NaN in a floating column."""
    c = col_of(column) if isinstance(column, str) else column
    if isinstance(data_type, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def strip_spaces(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def name_parts(name: Column) -> tuple[Column, Column]:
    """Split ``"Last, First"`` at commas into trimmed (last, first); later parts are ignored.

    A name without a comma has a NULL first part.
    """
    parts = F.split(name, ",")
    return strip_spaces(F.get(parts, 0)), strip_spaces(F.get(parts, 1))


def epoch_nanos(column: Column | str, data_type: T.DataType) -> Column:
    """Integer nanoseconds since 1970-01-01 00:00:00 UTC; a missing value stays NULL.

    Zone-free timestamps are read as UTC wall time, so the result never depends on the
    session time zone.
    """
    c = col_of(column) if isinstance(column, str) else column
    if isinstance(data_type, T.TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    elif isinstance(data_type, T.TimestampType):
        micros = F.unix_micros(c)
    elif isinstance(data_type, T.DateType):
        micros = F.unix_date(c).cast("long") * F.lit(86_400_000_000)
    else:
        raise TypeError(f"not a date or time type: {data_type}")
    return micros.cast("long") * F.lit(1000)


def residual(label: str = "label", prediction: str = "prediction") -> Column:
    """Signed error: actual minus predicted (negative when the forecast is too high)."""
    return col_of(label).cast("double") - col_of(prediction).cast("double")
