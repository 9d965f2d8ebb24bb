"""Per-row cleaning, flags and keys. None of these shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import arith, text

STATION_TEXT_COLUMNS = (
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
)

# Landed column -> staging column; everything else keeps its name.
STAGING_NAMES = {"rideable_type": "bike_type", "member_casual": "rider_type"}
STAGING_ORDER = (
    "ride_id",
    "rideable_type",
    "member_casual",
    "partition_month",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
)


def rename_columns(
    df: DataFrame,
    mapping: dict[str, str] = STAGING_NAMES,
    order: Sequence[str] = STAGING_ORDER,
) -> DataFrame:
    """Select columns by name, renaming those in ``mapping``."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in order])


def blank_to_null(df: DataFrame, cols: Sequence[str] = STATION_TEXT_COLUMNS) -> DataFrame:
    """Strip surrounding Unicode spaces; empty results become null."""
    return df.withColumns({c: text.clean_text(c) for c in cols})


def flag_missing(df: DataFrame) -> DataFrame:
    """Flags for a missing start or end station (cleaned IDs) and end position."""
    return df.withColumns(
        {
            "is_missing_start_station": F.col("start_station_id").isNull(),
            "is_missing_end_station": F.col("end_station_id").isNull(),
            "is_missing_end_coords": F.col("end_lat").isNull() | F.col("end_lng").isNull(),
        }
    )


def flag_duration(
    df: DataFrame,
    max_seconds: int = arith.MAX_PLAUSIBLE_SECONDS,
    seconds: str = "duration_seconds",
) -> DataFrame:
    """Implausibly long (> max) and non-positive (<= 0); null for null seconds."""
    return df.withColumns(
        {
            "is_implausible_duration": arith.is_implausible(seconds, max_seconds),
            "is_nonpositive_duration": arith.is_nonpositive(seconds),
        }
    )


def valid_duration(df: DataFrame) -> DataFrame:
    """Neither flag set; null when the duration is null."""
    return df.withColumn(
        "is_valid_duration",
        ~F.col("is_implausible_duration") & ~F.col("is_nonpositive_duration"),
    )


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("lat", "lng")) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-null (NaN is kept)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def sentinel_keys(
    df: DataFrame,
    cols: dict[str, str] | None = None,
    value: str = text.SENTINEL_KEY,
) -> DataFrame:
    """Add key columns equal to the source column or the sentinel when null."""
    cols = cols or {
        "start_station_key": "start_station_id",
        "end_station_key": "end_station_id",
    }
    return df.withColumns({k: text.with_sentinel(src, value) for k, src in cols.items()})


def flag_round_trip(df: DataFrame) -> DataFrame:
    """Both cleaned IDs known and equal; never null."""
    a, b = F.col("start_station_id"), F.col("end_station_id")
    return df.withColumn("is_round_trip", a.isNotNull() & b.isNotNull() & (a == b))


def classify_prefix(df: DataFrame, col: str = "station_id", out: str = "station_group") -> DataFrame:
    return df.withColumn(out, text.classify_prefix(col))


COUNT_COLUMNS = ("trips_started", "trips_ended", "member_trips", "casual_trips", "electric_trips")


def net_flow(df: DataFrame) -> DataFrame:
    """Zero-fill the daily counts and derive arrivals minus departures."""
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in COUNT_COLUMNS})
    return filled.withColumn("net_flow", F.col("trips_ended") - F.col("trips_started"))
