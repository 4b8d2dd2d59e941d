"""Landing of published leaderboards: one CSV file per season becomes one season-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasoncast.functions.columns import col_of
from seasoncast.sources.store import write_season
from seasoncast.sources.tables import scan_csv

#: The year that ends a file's name, or the name of a folder of part files.
SEASON_IN_PATH = r"([0-9]{4})\.csv(?:/[^/]*)?$"


def land_csv_seasons(spark: SparkSession, paths: list[str], schema: T.StructType, table_dir: str) -> DataFrame:
    """Land CSV files named ``..._<season>.csv`` and return the landed seasons, with ``season`` last.

    ``schema`` gives the files' columns; text keeps its white space, quotes and line breaks. Empty
    text and NaN are missing values. Landing a season again replaces it; other seasons stay. A path
    without a season is an error.
    """
    season = F.regexp_extract(F.col("_metadata.file_path"), SEASON_IN_PATH, 1)
    named = F.when(season != "", season.cast("int")).otherwise(F.raise_error(F.concat(F.lit("no season in the name of "), F.col("_metadata.file_path"))).cast("int"))
    rows = scan_csv(spark, paths, schema).select("*", named.alias("season"))
    write_season(rows.select(*[_present(f).alias(f.name) for f in schema], "season"), table_dir)
    landed = spark.read.schema(T.StructType([*schema, T.StructField("season", T.IntegerType())])).parquet(table_dir)
    return landed


def _present(field: T.StructField) -> F.Column:
    value = col_of(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.when(value != "", value)
    return F.when(~F.isnan(value), value) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value
