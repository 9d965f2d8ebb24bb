"""Readers for the raw inputs, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas


def table_path(source_dir: str, name: str) -> str:
    """Path of a raw table stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema and return exactly its columns."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip file rows as received, one row per data row, with ``file_month``."""
    return read_parquet(spark, table_path(source_dir, "trip_records"), schemas.TRIP_RECORDS)


def read_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text lines of the members of the monthly zip archives."""
    return read_parquet(spark, table_path(source_dir, "trip_csv_lines"), schemas.CSV_LINES)


def read_refresh_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of requests to (re)land and rebuild a month."""
    return read_parquet(
        spark, table_path(source_dir, "refresh_requests"), schemas.REFRESH_REQUESTS
    )


def read_dock_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published records of every dock: name and position from a time on."""
    return read_parquet(spark, table_path(source_dir, "dock_feed"), schemas.DOCK_FEED)


def read_weather_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily readings of the weather stations in the area."""
    return read_parquet(spark, table_path(source_dir, "weather_observations"), schemas.WEATHER_OBSERVATIONS)
