"""Reports built on the models: defect rates, source profiles, monthly flows,
station snapshots and history, hourly demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import text, timefns
from tripmart.operators import sets
from tripmart.plans import models


def defect_rate_by_month(stg: DataFrame) -> DataFrame:
    """Per landed month: trips and the number of rows carrying each defect.

    ``repeated_ride_ids`` counts rows whose ride ID occurs more than once
    among all staged rows, in any month. Rows are first counted per
    (ride, month), so a ride repeated a million times is one row there; the
    ride's total over months is then a window over at most one row per month.
    """
    per_ride = stg.groupBy("ride_id", "partition_month").agg(F.count(F.lit(1)).alias("_c"))
    per_ride = per_ride.withColumn("_total", F.sum("_c").over(Window.partitionBy("ride_id")))
    repeated = (
        per_ride.where(F.col("_total") > 1)
        .groupBy("partition_month")
        .agg(F.sum("_c").alias("repeated_ride_ids"))
    )
    counts = stg.groupBy("partition_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("is_missing_start_station")).alias("missing_start_station"),
        F.count_if(F.col("is_missing_end_station")).alias("missing_end_station"),
        F.count_if(F.col("is_missing_end_coords")).alias("missing_end_coords"),
        F.count_if(F.col("is_implausible_duration")).alias("implausible_duration"),
        F.count_if(F.col("is_nonpositive_duration")).alias("nonpositive_duration"),
        F.count_if(F.col("duration_seconds").isNull()).alias("null_duration"),
    )
    return counts.join(repeated, "partition_month", "left").select(
        "partition_month",
        "trips",
        "missing_start_station",
        "missing_end_station",
        "missing_end_coords",
        "implausible_duration",
        "nonpositive_duration",
        "null_duration",
        F.coalesce("repeated_ride_ids", F.lit(0)).cast("bigint").alias("repeated_ride_ids"),
    )


# Characters allowed in a purely numeric station ID.
_NON_NUMERIC_ID = r"[^0-9.]"


def source_quality_profile(records: DataFrame) -> DataFrame:
    """Known defects of each raw monthly file, counted before landing."""
    sid = text.clean_text("start_station_id")
    eid = text.clean_text("end_station_id")
    secs = timefns.duration_seconds("started_at", "ended_at")
    return records.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~timefns.in_own_month("started_at", "file_month")).alias("rows_outside_month"),
        F.count_if(sid.isNull()).alias("null_start_station"),
        F.count_if(eid.isNull()).alias("null_end_station"),
        F.count_if(secs > 86400).alias("over_24h"),
        F.count_if(secs <= 0).alias("nonpositive"),
        F.count_distinct(F.when(sid.rlike(_NON_NUMERIC_ID), sid)).alias("non_numeric_start_ids"),
    )


def station_month_flow(agg: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly per-station departures, arrivals, net flow and weekend share.

    The calendar has one row per day, so it is small next to the daily table.
    """
    cal = dim_date.select("date_day", "year_month", "is_weekend")
    joined = agg.join(cal, agg["trip_date"] == cal["date_day"])
    return joined.groupBy("station_key", "year_month").agg(
        F.sum("trips_started").cast("bigint").alias("trips_started"),
        F.sum("trips_ended").cast("bigint").alias("trips_ended"),
        F.sum("net_flow").cast("bigint").alias("net_flow"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.sum(F.when(F.col("is_weekend"), F.col("trips_started"))), F.lit(0))
        .cast("bigint")
        .alias("weekend_trips_started"),
    )


def monthly_observations(stg: DataFrame) -> DataFrame:
    """Station observations tagged with the landed month of their trip."""
    obs = sets.stack_endpoints(stg, keep=("partition_month",))
    return obs.where(F.col("station_id").isNotNull())


def station_monthly_snapshot(stg: DataFrame) -> DataFrame:
    """Per station and landed month: modal name, median position, count, group."""
    snap = models.station_aggregates(
        monthly_observations(stg), keys=("station_id", "partition_month")
    )
    return snap.select(
        "station_id",
        "partition_month",
        "station_name",
        "latitude",
        "longitude",
        "observation_count",
        "station_group",
    )


# A dock counts as moved when its monthly median moves further than this.
DOCK_MOVE_METERS = 100.0
_EARTH_RADIUS_M = 6371008.8


def distance_m(lat1, lng1, lat2, lng2, radius_m: float = _EARTH_RADIUS_M):
    """Haversine distance in metres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(a))


def station_history(snapshots: DataFrame, move_meters: float = DOCK_MOVE_METERS) -> DataFrame:
    """Slowly changing station history built from monthly snapshots.

    A new version of a station starts in the first month, and whenever its
    modal name changes or its median position moves more than
    ``move_meters`` from where the version began, be it in small steps. Each version carries the name
    and position of its first month, its validity as [valid_from,
    valid_to) in ``YYYYMM`` months (valid_to is null for the current
    version), the months and observations it covers, and a current flag.
    What is gathered per station is one small row per month.
    """
    month = F.struct(
        "partition_month", "station_name", "latitude", "longitude", "observation_count", "station_group"
    )
    s = snapshots.groupBy("station_id").agg(F.sort_array(F.collect_list(month)).alias("_months"))

    def add_start(starts: Column, now: Column) -> Column:
        began = F.element_at(starts, -1)
        away = distance_m(began["latitude"], began["longitude"], now["latitude"], now["longitude"])
        changed = ~now["station_name"].eqNullSafe(began["station_name"]) | F.coalesce(away > move_meters, F.lit(False))
        return F.when(changed, F.concat(starts, F.array(now))).otherwise(starts)

    later = F.slice("_months", F.lit(2), F.size("_months"))
    s = s.withColumn("_starts", F.aggregate(later, F.slice("_months", 1, 1), add_start))
    s = s.select("station_id", "_starts.partition_month", F.inline("_months")).toDF(
        "station_id", "_starts", *snapshots.select(month.alias("m")).select("m.*").columns
    )
    s = s.withColumn("version", F.size(F.filter("_starts", lambda m: m <= F.col("partition_month"))))
    versions = s.groupBy("station_id", "version").agg(
        F.min("partition_month").alias("valid_from"),
        F.min_by("station_name", "partition_month").alias("station_name"),
        F.min_by("latitude", "partition_month").alias("latitude"),
        F.min_by("longitude", "partition_month").alias("longitude"),
        F.count(F.lit(1)).alias("months_observed"),
        F.sum("observation_count").cast("bigint").alias("observation_count"),
        F.min("station_group").alias("station_group"),
    )
    nxt = Window.partitionBy("station_id").orderBy("version")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(nxt))
    return versions.select(
        "station_id",
        F.col("version").cast("bigint").alias("version"),
        "station_name",
        "latitude",
        "longitude",
        "station_group",
        "valid_from",
        "valid_to",
        "months_observed",
        "observation_count",
        F.col("valid_to").isNull().alias("is_current"),
    )


def hourly_demand(fct: DataFrame) -> DataFrame:
    """Trips by weekday, start hour and rider type, with valid and round trips."""
    return (
        fct.where(F.col("started_at").isNotNull())
        .groupBy("day_name", "start_hour", "rider_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("is_valid_duration")).alias("valid_trips"),
            F.count_if(F.col("is_round_trip")).alias("round_trips"),
        )
    )


def station_rebalancing_need(agg: DataFrame) -> DataFrame:
    """Per station and active day, the running net flow since the first day.

    A station whose running net flow keeps rising collects bikes; one that
    keeps falling runs dry. The window is per station over its active days,
    which the calendar bounds. ``peak_surplus`` and ``peak_deficit`` are the
    running extremes so far.
    """
    w = Window.partitionBy("station_key").orderBy("trip_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = F.sum("net_flow").over(w)
    out = agg.select("station_key", "trip_date", "net_flow", running.cast("bigint").alias("running_net_flow"))
    return out.withColumns(
        {
            "peak_surplus": F.max("running_net_flow").over(w),
            "peak_deficit": F.min("running_net_flow").over(w),
        }
    )


# Upper bounds of the duration bands, in minutes; the last band is open.
DURATION_BANDS_MINUTES = (5, 10, 20, 30, 45, 60, 120)


def trip_duration_profile(fct: DataFrame, bands=DURATION_BANDS_MINUTES) -> DataFrame:
    """Valid trips per bike type, rider type and duration band.

    ``band`` is the upper bound in minutes of the band a trip falls in
    (a trip of exactly 10 minutes is in band 10), null for the open last band.
    """
    minutes = F.col("duration_minutes")
    band = None
    for b in bands:
        band = F.when(minutes <= b, b) if band is None else band.when(minutes <= b, b)
    valid = fct.where(F.col("is_valid_duration"))
    return valid.groupBy("bike_type", "rider_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("duration_seconds").cast("bigint").alias("total_seconds"),
    )


def resent_rides_by_month(records: DataFrame) -> DataFrame:
    """Per monthly file: rides it carries that other files carry too.

    ``rides`` counts distinct ride IDs in the file; ``resent_later`` those
    that appear again in a later file, ``seen_before`` those that appeared in
    an earlier one, and ``corrected_later`` those whose latest end time in a
    later file differs from this file's. Rows are first reduced to one per
    (ride, file), so the window per ride sees at most one row per month.
    """
    per_file = records.where(F.col("ride_id").isNotNull()).groupBy("ride_id", "file_month").agg(
        F.max("ended_at").alias("_end")
    )
    by_ride = Window.partitionBy("ride_id").orderBy("file_month")
    later = by_ride.rowsBetween(1, Window.unboundedFollowing)
    tagged = per_file.withColumns(
        {
            "_before": F.count(F.lit(1)).over(by_ride.rowsBetween(Window.unboundedPreceding, -1)) > 0,
            "_later": F.count(F.lit(1)).over(later) > 0,
            "_last_end": F.last("_end").over(later),
        }
    )
    return tagged.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("_later")).alias("resent_later"),
        F.count_if(F.col("_before")).alias("seen_before"),
        F.count_if(F.col("_later") & ~F.col("_last_end").eqNullSafe(F.col("_end"))).alias("corrected_later"),
    )
