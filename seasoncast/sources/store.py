"""The cleaned season store: one Parquet table per recipe, partitioned by season.

A season is built once: building writes only that season's partition (dynamic
partition overwrite, committed atomically by the job), and later reads find it and
skip the build. Seasons are cleaned separately, so their indicator columns may differ;
each season is read back with its own schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.session import wide_plans


def season_path(table_dir: str, season: int) -> str:
    return f"{table_dir.rstrip('/')}/season={int(season)}"


def read_stored_season(spark: SparkSession, table_dir: str, season: int) -> DataFrame | None:
    """The stored partition of ``season``, with its ``season`` column, or None if not stored."""
    try:
        df = (spark.read.option("basePath", table_dir.rstrip("/"))
              .parquet(season_path(table_dir, season)))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return df.withColumn("season", F.col("season").cast("int"))


def write_season(df: DataFrame, table_dir: str) -> None:
    """Write rows partitioned by ``season``, replacing only the seasons present in ``df``."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("season")
     .parquet(table_dir))


def materialize(spark: SparkSession, table_dir: str, season: int,
                build: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """Return the stored season, building and storing it first if absent.

    ``build`` returns the season's rows with a ``season`` column. The second result is
    True when this call built the season.
    """
    stored = read_stored_season(spark, table_dir, season)
    if stored is not None:
        return stored, False
    with wide_plans(spark):
        rows = build()
        if "season" not in rows.columns:
            rows = rows.withColumn("season", F.lit(int(season)))
        write_season(rows.withColumn("season", F.col("season").cast("int")), table_dir)
    stored = read_stored_season(spark, table_dir, season)
    if stored is None:
        # A season with no rows leaves no partition; an empty frame of the same shape stands in.
        return rows.limit(0), True
    return stored, True
