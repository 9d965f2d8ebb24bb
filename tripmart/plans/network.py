"""Reports on how the network is used: routes, bikes out at once, weather, and docks over time."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import timefns
from tripmart.operators import aggregates
from tripmart.plans import models
from tripmart.plans.analytics import distance_m
from tripmart.session import checkpoint_root

log = logging.getLogger(__name__)

_HOUR = 3_600_000_000  # microseconds


def route_summary(fct: DataFrame) -> DataFrame:
    """Trips, return trips, member trips and exact median minutes per pair of stations.

    Trips are counted per pair first. Each pair then adds its count to the
    opposite direction, so no trip meets another. ``return_trips`` is 0 when
    nobody rides back, and equals ``trips`` for a round trip.
    """
    pair = ["start_station_key", "end_station_key"]
    start, end, zero = F.col(pair[0]), F.col(pair[1]), F.lit(0).cast("bigint")
    counts = fct.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("rider_type") == "member").alias("member_trips")
    )

    def row(a: Column, b: Column, trips: Column, back: Column, members: Column) -> Column:
        return F.struct(
            a.alias(pair[0]), b.alias(pair[1]), trips.alias("trips"), back.alias("return_trips"), members.alias("member_trips")
        )

    trips = F.col("trips")
    both = counts.select(F.inline(F.array(row(start, end, trips, zero, F.col("member_trips")), row(end, start, zero, trips, zero))))
    routes = both.groupBy(*pair).agg(*[F.sum(c).alias(c) for c in ("trips", "return_trips", "member_trips")])
    medians = aggregates.exact_median(fct.where("is_valid_duration"), pair, "duration_minutes", "median_minutes").drop("n")
    return routes.where("trips > 0").join(medians, pair, "left")


def _micros(ts: str) -> Column:
    """Microseconds since 1970 of a wall-clock time, whatever the session zone."""
    return timefns.whole_seconds(ts) * 1_000_000 + (F.date_part(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("bigint") % 1_000_000


def bikes_in_use(fct: DataFrame) -> DataFrame:
    """Peak and mean number of rides under way in each clock hour.

    The valid rows of a ride are merged where they overlap, so a repeated or
    corrected ride counts once. Starts and ends are netted per instant before
    the running sum, which bounds an hour's rows by its instants and not by
    its rides; a ride that ends as another starts does not overlap it.
    """
    rows = fct.where("is_valid_duration").select("ride_id", _micros("started_at").alias("a"), _micros("ended_at").alias("b"))
    earlier = Window.partitionBy("ride_id").orderBy("a", "b")
    before = F.max("b").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.distinct().withColumn("gap", F.coalesce(F.col("a") > before, F.lit(False)).cast("int"))
    rides = rows.withColumn("part", F.sum("gap").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    rides = rides.groupBy("ride_id", "part").agg(F.min("a").alias("a"), F.max("b").alias("b"))

    hours = F.sequence(F.floor(F.col("a") / _HOUR), F.floor((F.col("b") - 1) / _HOUR))
    spans = rides.select("a", "b", F.explode(hours).alias("hour"))
    spans = spans.select(
        "hour",
        F.greatest("a", F.col("hour") * _HOUR).alias("a"),
        F.least("b", (F.col("hour") + 1) * _HOUR).alias("b"),
    )
    one = F.lit(1)
    moments = spans.select(
        "hour",
        F.inline(
            F.array(
                F.struct(F.col("a").alias("at"), one.alias("change"), (F.col("b") - F.col("a")).alias("time")),
                F.struct(F.col("b").alias("at"), (-one).alias("change"), F.lit(0).cast("bigint").alias("time")),
            )
        ),
    )
    net = moments.groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("time").alias("time"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    by_hour = net.withColumn("out", running).groupBy("hour").agg(F.max("out").alias("peak"), F.sum("time").alias("time"))
    return by_hour.select(
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"),
        F.col("peak").alias("peak_bikes"),
        (F.col("time") / _HOUR).alias("mean_bikes"),
    )


#: Daily readings a fit uses: column, element, recorded units per unit reported.
WEATHER = (("max_temp_c", "TMAX", 10), ("precipitation_mm", "PRCP", 10), ("snowfall_mm", "SNOW", 1))
MISSING_READING = -9999


@dataclass(frozen=True)
class WeatherFit:
    """Least-squares fit of daily trips; ``explained`` is the share of their variance it explains."""

    intercept: float
    slopes: tuple[float, ...]
    explained: float | None


def daily_weather(observations: DataFrame) -> DataFrame:
    """Mean over weather stations of each day's good readings, in degrees and millimetres."""
    good = observations.where(F.col("quality_flag").isNull() & (F.col("value") != MISSING_READING))
    good = good.select("weather_station", "observed_on", "element", "value").distinct()
    means = [(F.avg(F.when(F.col("element") == e, F.col("value"))) / unit).alias(c) for c, e, unit in WEATHER]
    return good.groupBy(F.col("observed_on").alias("trip_date")).agg(*means)


def fit_weather(days: DataFrame) -> WeatherFit | None:
    """Fit ``trips`` of the days that have every reading; None if there are none.

    Spark gathers the covariances; what is solved here has one row per reading.
    """
    names = [c for c, _, _ in WEATHER]
    every = [*names, "trips"]
    pairs = [F.covar_pop(a, b) for a in every for b in every]
    got = days.dropna(subset=names).agg(F.count(F.lit(1)), *[F.avg(c) for c in every], *pairs).first()
    if not got[0]:
        return None
    k = len(every)
    means, cov = np.array(got[1 : k + 1], float), np.array(got[k + 1 :], float).reshape(k, k)
    slopes = np.linalg.pinv(cov[:-1, :-1], rcond=1e-10, hermitian=True) @ cov[:-1, -1]
    explained = float(slopes @ cov[:-1, -1] / cov[-1, -1]) if cov[-1, -1] > 0 else None
    return WeatherFit(float(means[-1] - slopes @ means[:-1]), tuple(map(float, slopes)), explained)


def weather_demand(fct: DataFrame, observations: DataFrame) -> tuple[DataFrame, WeatherFit | None]:
    """Every calendar day's trips beside its weather and the trips a linear fit expects.

    Days without trips count 0. Days without a full set of readings stay, with
    a null expectation. Also returns the fit, which tells how much of the
    variance the weather explains.
    """
    names = [c for c, _, _ in WEATHER]
    checkpoint_root(fct.sparkSession)
    counts = fct.where("trip_date is not null").groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips")).checkpoint()
    calendar = models.dim_date(counts).select(F.col("date_day").alias("trip_date"))
    days = calendar.join(counts, "trip_date", "left").join(daily_weather(observations), "trip_date", "left")
    days = days.select("trip_date", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"), *names)
    fit = fit_weather(days)
    if fit is None:
        return days.withColumn("expected_trips", F.lit(None).cast("double")), None
    log.info("weather explains %s of the variance of daily trips", fit.explained)
    expected = F.lit(fit.intercept)
    for name, slope in zip(names, fit.slopes):
        expected = expected + F.col(name) * slope
    return days.withColumn("expected_trips", expected), fit


def dock_versions(feed: DataFrame) -> DataFrame:
    """Each dock's published versions; records that repeat the one before start none."""
    by_dock = Window.partitionBy("station_id").orderBy("valid_from")
    facts = F.struct("name", "lat", "lng")
    marked = feed.distinct().withColumns({"_n": F.row_number().over(by_dock), "_before": F.lag(facts).over(by_dock)})
    starts = marked.where((F.col("_n") == 1) | ~facts.eqNullSafe(F.col("_before")))
    return starts.select(
        "station_id",
        "valid_from",
        F.lead("valid_from").over(by_dock).alias("valid_to"),
        "name",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
    )


def dock_history_audit(stg: DataFrame, feed: DataFrame) -> DataFrame:
    """Each dock version with the names and positions that trips of its time report.

    ``offset_m`` is how far the published position lies from the median of
    the trips' positions. A version no trip used keeps its row.
    """
    ends = [
        F.struct(
            F.col(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_station_name").alias("seen_name"),
            F.col(f"{side}_lat").alias("lat"),
            F.col(f"{side}_lng").alias("lng"),
            F.col(at).alias("at"),
        )
        for side, at in (("start", "started_at"), ("end", "ended_at"))
    ]
    versions = dock_versions(feed)
    key = ["station_id", "valid_from"]
    in_time = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    seen = stg.select(F.inline(F.array(*ends))).join(versions, "station_id").where(in_time)
    counts = seen.groupBy(*key).agg(
        F.count(F.lit(1)).alias("observation_count"), F.count_if(F.col("seen_name") == F.col("name")).alias("same_name_count")
    )
    medians = aggregates.median_position(seen.where("lat is not null and lng is not null").select(*key, "lat", "lng"), key)
    medians = medians.select(*key, F.col("latitude").alias("median_latitude"), F.col("longitude").alias("median_longitude"))
    away = distance_m(F.col("median_latitude"), F.col("median_longitude"), F.col("latitude"), F.col("longitude"), 6_371_000.0)
    zero = F.lit(0).cast("bigint")
    return versions.join(counts, key, "left").join(medians, key, "left").select(
        *versions.columns,
        F.coalesce("observation_count", zero).alias("observation_count"),
        F.coalesce("same_name_count", zero).alias("same_name_count"),
        "median_latitude",
        "median_longitude",
        F.round(away).cast("bigint").alias("offset_m"),
    )
