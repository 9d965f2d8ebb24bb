"""Declared schemas of every relation the library reads or writes.

Nothing is inferred: station IDs look numeric (``4512.10``) but are text, and
trip times are wall-clock timestamps without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, F64, I64, B = (
    T.StringType(),
    T.TimestampNTZType(),
    T.DateType(),
    T.DoubleType(),
    T.LongType(),
    T.BooleanType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 13 columns of a monthly trip file, in the published header order.
TRIP_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("ride_id", S),
    ("rideable_type", S),
    ("started_at", TS),
    ("ended_at", TS),
    ("start_station_name", S),
    ("start_station_id", S),
    ("end_station_name", S),
    ("end_station_id", S),
    ("start_lat", F64),
    ("start_lng", F64),
    ("end_lat", F64),
    ("end_lng", F64),
    ("member_casual", S),
)
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]
TRIP = struct(*TRIP_FIELDS)

# Trip file rows as received, tagged with the month of the file they came in.
TRIP_RECORDS = struct(*TRIP_FIELDS, ("file_month", S))

# Landed rows: the trip columns plus the text month tag written at landing.
LANDED = struct(*TRIP_FIELDS, ("partition_month", S))
LANDED_COLUMNS = [f.name for f in LANDED.fields]

# Raw text lines of the members of monthly zip archives.
CSV_LINES = struct(("archive", S), ("member", S), ("line_no", I64), ("line", S))

REFRESH_REQUESTS = struct(
    ("request_id", I64), ("requested_at", TS), ("partition_key", S), ("trigger", S)
)

DOCK_FEED = struct(("station_id", S), ("name", S), ("lat", F64), ("lng", F64), ("valid_from", TS))

WEATHER_OBSERVATIONS = struct(
    ("weather_station", S), ("observed_on", D), ("element", S), ("value", I64), ("quality_flag", S)
)

STG_TRIPS = struct(
    ("ride_id", S),
    ("bike_type", S),
    ("rider_type", S),
    ("partition_month", S),
    ("started_at", TS),
    ("ended_at", TS),
    ("duration_seconds", I64),
    ("start_station_name", S),
    ("start_station_id", S),
    ("end_station_name", S),
    ("end_station_id", S),
    ("start_lat", F64),
    ("start_lng", F64),
    ("end_lat", F64),
    ("end_lng", F64),
    ("is_missing_start_station", B),
    ("is_missing_end_station", B),
    ("is_missing_end_coords", B),
    ("is_implausible_duration", B),
    ("is_nonpositive_duration", B),
)

STATION_OBSERVATIONS = struct(("station_id", S), ("station_name", S), ("lat", F64), ("lng", F64))

DIM_STATION = struct(
    ("station_id", S),
    ("station_name", S),
    ("latitude", F64),
    ("longitude", F64),
    ("observation_count", I64),
    ("station_group", S),
)

FCT_TRIPS = struct(
    ("ride_id", S),
    ("start_station_key", S),
    ("end_station_key", S),
    ("trip_date", D),
    ("started_at", TS),
    ("ended_at", TS),
    ("duration_seconds", I64),
    ("duration_minutes", F64),
    ("bike_type", S),
    ("rider_type", S),
    ("start_hour", I64),
    ("day_name", S),
    ("is_weekend", B),
    ("is_round_trip", B),
    ("is_valid_duration", B),
    ("is_missing_start_station", B),
    ("is_missing_end_station", B),
    ("is_implausible_duration", B),
)

DIM_DATE = struct(
    ("date_day", D),
    ("year", I64),
    ("month", I64),
    ("day_of_month", I64),
    ("iso_day_of_week", I64),
    ("day_name", S),
    ("month_name", S),
    ("iso_week", I64),
    ("is_weekend", B),
    ("year_month", S),
)

AGG_DAILY_STATION = struct(
    ("station_key", S),
    ("trip_date", D),
    ("station_name", S),
    ("station_group", S),
    ("trips_started", I64),
    ("trips_ended", I64),
    ("net_flow", I64),
    ("avg_duration_minutes", F64),
    ("member_trips", I64),
    ("casual_trips", I64),
    ("electric_trips", I64),
)

CHECK_RESULTS = struct(("test_name", S), ("failures", I64), ("passed", B))
