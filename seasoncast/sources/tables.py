"""Scans of landed tables: whole tables, one season, date windows, one entity, qualified leaderboards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasoncast.functions.columns import col_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               required: Iterable[str] = ()) -> DataFrame:
    """Read landed table ``name`` under ``root``; fail early if a required column is absent."""
    df = spark.read.parquet(table_path(root, name))
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"table {name!r} lacks required columns {absent}")
    return df


def scan_season(df: DataFrame, season: int, period: str = "season") -> DataFrame:
    """Rows of one season; on a season-partitioned table the filter prunes partitions."""
    return df.where(col_of(period) == F.lit(season))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_window(column: str, start: str | dt.date, end: str | dt.date,
               data_type: T.DataType | None = None) -> "F.Column":
    """``start <= column < end + 1 day``: every instant on the days from start to end inclusive.

    Written as a range on the raw column, not on a derived date, so Parquet min/max
    statistics can skip row groups.
    """
    lo, hi = _as_date(start), _as_date(end) + dt.timedelta(days=1)
    kind = "timestamp_ntz" if isinstance(data_type, T.TimestampNTZType) else "timestamp"
    if isinstance(data_type, T.DateType):
        return (col_of(column) >= F.lit(lo)) & (col_of(column) < F.lit(hi))
    return ((col_of(column) >= F.lit(lo.isoformat()).cast(kind))
            & (col_of(column) < F.lit(hi.isoformat()).cast(kind)))


def scan_event_range(events: DataFrame, start: str | dt.date, end: str | dt.date,
                     date_column: str = "game_date") -> DataFrame:
    """Events whose date falls on a day from ``start`` through ``end`` inclusive."""
    return events.where(day_window(date_column, start, end, events.schema[date_column].dataType))


def season_window(season: int) -> tuple[dt.date, dt.date]:
    """A regular season runs from 1 April through 30 September."""
    return dt.date(season, 4, 1), dt.date(season, 9, 30)


def scan_entity_events(events: DataFrame, role: str, entity: int, start: str | dt.date,
                       end: str | dt.date, date_column: str = "game_date") -> DataFrame:
    """One entity's events in a date range, where ``role`` names the entity column."""
    if role not in events.columns:
        raise ValueError(f"unknown role column {role!r}")
    return scan_event_range(events, start, end, date_column).where(col_of(role) == F.lit(entity))


def scan_qualified(df: DataFrame, season: int | None = None,
                   minimums: Sequence[tuple[str, float]] = (), period: str = "season") -> DataFrame:
    """Leaderboard rows of a season meeting every ``column >= minimum``; a NULL volume fails."""
    out = df if season is None else scan_season(df, season, period)
    for column, minimum in minimums:
        out = out.where(F.coalesce(col_of(column) >= F.lit(minimum), F.lit(False)))
    return out


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV files with quoted fields, which may hold commas, doubled quotes and line breaks.

    A byte-order mark is skipped. Types are inferred only when no schema is given; with one, a
    file whose header names other columns is an error. A file with quoted line breaks can't be
    divided, so each file is read by one task.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8")
    reader = reader.schema(schema).option("enforceSchema", False) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df
