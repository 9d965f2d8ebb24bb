"""The star schema: staging, station observations, dimensions, fact, daily flows.

Each model is a function from DataFrames to a DataFrame. Staging and the
fact are shuffle-free projections; the station dimension and the daily
table are the only aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import arith, text, timefns
from tripmart.operators import aggregates, cleaning, joins, sets, windows


def stg_trips(landed: DataFrame) -> DataFrame:
    """Renamed, cleaned and flagged trips; no row is dropped.

    Station names and IDs lose surrounding Unicode spaces (empty becomes
    null); ``duration_seconds`` counts second boundaries crossed; five flags
    mark missing stations, missing end position and implausible durations.
    """
    df = cleaning.rename_columns(landed)
    df = cleaning.blank_to_null(df)
    df = df.withColumn("duration_seconds", timefns.duration_seconds("started_at", "ended_at"))
    df = cleaning.flag_missing(df)
    df = cleaning.flag_duration(df)
    return df.select(*schemas.STG_TRIPS.fieldNames())


def int_station_observations(stg: DataFrame) -> DataFrame:
    """One (station_id, station_name, lat, lng) row per endpoint with an ID."""
    return sets.stack_endpoints(stg).where(F.col("station_id").isNotNull())


def station_aggregates(obs: DataFrame, keys: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """Modal name, exact median position, count and group per key.

    Only observations with both coordinates count, for the name as well as
    for the position.
    """
    keys = list(keys)
    complete = cleaning.drop_incomplete(obs)
    position = aggregates.median_position(complete, keys)
    names = aggregates.modal_name(complete, keys)
    out = position.join(names, keys, "left")
    return cleaning.classify_prefix(out, "station_id").select(
        *keys,
        "station_name",
        "latitude",
        "longitude",
        "observation_count",
        "station_group",
    )


def dim_station(obs: DataFrame) -> DataFrame:
    """Station dimension plus the always-present UNKNOWN member."""
    return sets.add_sentinel_member(station_aggregates(obs))


def station_labels(obs: DataFrame) -> DataFrame:
    """Name and group of every member of the station dimension, without positions, which take much longer to find."""
    names = cleaning.classify_prefix(aggregates.modal_name(cleaning.drop_incomplete(obs)), "station_id")
    return sets.add_sentinel_member(names.select("station_id", "station_name", "station_group"))


def fct_trips(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged trip with keys, minutes, calendar and flags.

    ``keep`` names extra staging columns to carry at the end of each row.
    """
    start = F.col("started_at")
    a, b = F.col("start_station_id"), F.col("end_station_id")
    return stg.select(
        "ride_id",
        text.with_sentinel(a).alias("start_station_key"),
        text.with_sentinel(b).alias("end_station_key"),
        F.to_date(start).alias("trip_date"),
        "started_at",
        "ended_at",
        "duration_seconds",
        arith.round2(arith.minutes("duration_seconds")).alias("duration_minutes"),
        "bike_type",
        "rider_type",
        F.hour(start).cast("bigint").alias("start_hour"),
        timefns.day_name(start).alias("day_name"),
        (timefns.iso_day_of_week(start) >= 6).alias("is_weekend"),
        (a.isNotNull() & b.isNotNull() & (a == b)).alias("is_round_trip"),
        (~F.col("is_implausible_duration") & ~F.col("is_nonpositive_duration")).alias(
            "is_valid_duration"
        ),
        "is_missing_start_station",
        "is_missing_end_station",
        "is_implausible_duration",
        *keep,
    )


def dim_date(fct: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last trip date."""
    return windows.calendar_attributes(windows.date_spine(fct, "trip_date"))


def agg_daily_station(
    fct: DataFrame, stations: DataFrame, dim_rows: int | None = None
) -> DataFrame:
    """Departures, arrivals, net flow, mean valid minutes and mix per station-day.

    ``stations`` is the station dimension, or its labels alone (:func:`station_labels`).

    Arrivals count on the trip's start date, so net flow sums to zero per day.
    """
    flows = aggregates.daily_station_flows(fct)
    return joins.enrich_station(flows, stations, dim_rows)


def build_models(landed: DataFrame) -> dict[str, DataFrame]:
    """All six models over landed rows, lazily (nothing is written)."""
    stg = stg_trips(landed)
    obs = int_station_observations(stg)
    fct = fct_trips(stg)
    dim_s = dim_station(obs)
    return {
        "stg_trips": stg,
        "int_station_observations": obs,
        "fct_trips": fct,
        "dim_station": dim_s,
        "dim_date": dim_date(fct),
        "agg_daily_station": agg_daily_station(fct, station_labels(obs)),
    }
