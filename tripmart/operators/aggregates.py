"""Grouped aggregates of observations and trips.

Every aggregate here is decomposable (Spark combines it map-side before the
shuffle). The exact median ranks only the values near the middle, which a merged
histogram finds, so that no unbounded group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import arith


def _same_keys(keys: Sequence[str], left: str = "_l", right: str = "_r"):
    """Null-safe equality of two aliased sides on every key, so null is a key too."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


#: Histogram bins for each factor of e between values, fine enough to part positions a few centimetres from each other.
_BINS = 1 << 26


def _bin(value: str):
    """A whole number that never falls as ``value`` rises; NaN counts as the largest value."""
    v = F.col(value).cast("double")
    return F.when(F.isnan(v), F.lit((1 << 63) - 1)).otherwise(F.floor(F.signum(v) * F.log1p(F.abs(v)) * _BINS))


def _middle(counts: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """Of ``counts`` (with ``_c`` rows each, ``_before`` rows below its group and ``_n`` in all), those that hold a middle row.

    ``_first`` and ``_second`` tell which of the two middle rows, which are one and the same for an odd number.
    """
    upto = F.sum("_c").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("_upto", F.col("_before") + upto).withColumn("_before", F.col("_upto") - F.col("_c"))
    holds = lambda rank: (F.col("_before") <= rank) & (rank < F.col("_upto"))
    first, second = holds(F.floor((F.col("_n") - 1) / 2)), holds(F.floor(F.col("_n") / 2))
    return placed.withColumns({"_first": first, "_second": second}).where("_first or _second")


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, out: str | None = None, count_out: str = "n"
) -> DataFrame:
    """Exact interpolated median of ``value`` per key (nulls ignored).

    The middle value, or the mean of the two middle values for an even count.
    Also returns the number of non-null values as ``count_out``.

    A histogram per key, merged from those of all tasks, tells which bin or two hold the
    middle. Only the values of these bins are then ranked, each with its count. So neither a hub's
    rows nor its different values are ever sorted in one place, and nothing runs before the result is asked for.
    """
    out = out or value
    keys = list(keys)
    binned = df.where(F.col(value).isNotNull()).select(*keys, value, _bin(value).alias("_bin"))
    bins = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    bins = bins.withColumns({"_n": F.sum("_c").over(Window.partitionBy(*keys)), "_before": F.lit(0)})
    middle = _middle(bins, keys, "_bin").select(*keys, "_bin", "_before", "_n")
    counts = binned.groupBy(*keys, "_bin", value).agg(F.count(F.lit(1)).alias("_c"))
    held = counts.alias("_l").join(middle.hint("shuffle_hash").alias("_r"), _same_keys([*keys, "_bin"]))
    ranked = _middle(held.select("_l.*", "_r._before", "_r._n"), [*keys, "_bin"], value)
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_first"), F.col(value))).alias("_v1"),
        F.max(F.when(F.col("_second"), F.col(value))).alias("_v2"),
        F.max("_n").alias(count_out),
    )
    between = F.col("_v1") + (F.col("_v2") - F.col("_v1")) * F.lit(0.5)
    return picked.select(
        *keys,
        F.when(F.col("_v1") == F.col("_v2"), F.col("_v1")).otherwise(between).alias(out),
        F.col(count_out).cast("bigint"),
    )


def median_position(
    obs: DataFrame, keys: Sequence[str] = ("station_id",), lat: str = "lat", lng: str = "lng"
) -> DataFrame:
    """Exact median latitude and longitude, each taken separately, per key.

    The input is expected to hold complete observations;
    ``observation_count`` counts its rows per key.
    """
    keys = list(keys)
    stacked = obs.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("lat").alias("_axis"), F.col(lat).alias("_v")),
                F.struct(F.lit("lng").alias("_axis"), F.col(lng).alias("_v")),
            )
        ),
    )
    med = exact_median(stacked, [*keys, "_axis"], "_v", "_median", "_n")
    return med.groupBy(*keys).agg(
        F.max(F.when(F.col("_axis") == "lat", F.col("_median"))).alias("latitude"),
        F.max(F.when(F.col("_axis") == "lng", F.col("_median"))).alias("longitude"),
        F.max(F.when(F.col("_axis") == "lat", F.col("_n"))).cast("bigint").alias("observation_count"),
    )


def approx_median_position(
    obs: DataFrame,
    keys: Sequence[str] = ("station_id",),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate medians with a mergeable quantile sketch, exact counts.

    ``percentile_approx`` returns a value whose rank is within ``n/accuracy``
    of the middle; its sketch is merged map-side, so memory per key is bounded
    whatever the key's size.
    """
    return obs.groupBy(*keys).agg(
        F.percentile_approx("lat", 0.5, accuracy).alias("latitude"),
        F.percentile_approx("lng", 0.5, accuracy).alias("longitude"),
        F.count(F.lit(1)).alias("observation_count"),
    )


def name_counts(obs: DataFrame, keys: Sequence[str] = ("station_id",), name: str = "station_name") -> DataFrame:
    """Rows per (keys, name), nulls included; combined map-side."""
    return obs.groupBy(*keys, name).agg(F.count(F.lit(1)).alias("_c"))


def pick_modal_name(counted: DataFrame, keys: Sequence[str] = ("station_id",), name: str = "station_name") -> DataFrame:
    """From (keys, name, _c): the most frequent non-null name, ties to the lowest.

    A ``min`` over (is null, -count, name) is decomposable, so no key's names
    are gathered in one place. Null only if every name of the key is null.
    """
    best = counted.groupBy(*keys).agg(
        F.min(
            F.struct(
                F.col(name).isNull().alias("_null"), (-F.col("_c")).alias("_neg"), F.col(name).alias("_name")
            )
        ).alias("_best")
    )
    return best.select(*keys, F.col("_best._name").alias(name))


def modal_name(
    obs: DataFrame, keys: Sequence[str] = ("station_id",), name: str = "station_name"
) -> DataFrame:
    """Most frequent non-null name per key; ties go to the lowest name."""
    return pick_modal_name(name_counts(obs, keys, name), keys, name)


def daily_departures(fct: DataFrame) -> DataFrame:
    """Per start station and date: trips, valid-trip mean minutes and mix."""
    valid = F.col("is_valid_duration")
    return fct.groupBy(F.col("start_station_key").alias("station_key"), "trip_date").agg(
        F.count(F.lit(1)).alias("trips_started"),
        F.avg(F.when(valid, F.col("duration_minutes"))).alias("avg_duration_minutes"),
        F.count_if(F.col("rider_type") == "member").alias("member_trips"),
        F.count_if(F.col("rider_type") == "casual").alias("casual_trips"),
        F.count_if(F.col("bike_type") == "electric_bike").alias("electric_trips"),
    )


def avg_valid_duration(fct: DataFrame) -> DataFrame:
    """Mean of rounded valid-trip minutes per start station and date, to 2 dp.

    Summed as whole hundredths, so the result is an exact rounding.
    """
    valid = F.col("is_valid_duration")
    return (
        fct.groupBy(F.col("start_station_key").alias("station_key"), "trip_date")
        .agg(
            F.sum(F.when(valid, arith.hundredths("duration_minutes"))).alias("_s"),
            F.count_if(valid).alias("_k"),
        )
        .select("station_key", "trip_date", arith.rounded_mean("_s", "_k").alias("avg_duration_minutes"))
    )


def daily_arrivals(fct: DataFrame) -> DataFrame:
    """Trips per end station and trip **start** date."""
    return fct.groupBy(F.col("end_station_key").alias("station_key"), "trip_date").agg(
        F.count(F.lit(1)).alias("trips_ended")
    )


def station_day_events(fct: DataFrame) -> DataFrame:
    """Each trip as a departure row and an arrival row keyed by station-day.

    Arrivals carry the trip's start date. Departure rows carry the rider and
    bike mix and, for valid trips, the minutes in whole hundredths.
    """
    valid = F.coalesce(F.col("is_valid_duration"), F.lit(False))
    one, zero = F.lit(1), F.lit(0)
    dep = F.struct(
        F.col("start_station_key").alias("station_key"),
        F.col("trip_date").alias("trip_date"),
        one.alias("s"),
        zero.alias("e"),
        (F.col("rider_type") == "member").cast("int").alias("m"),
        (F.col("rider_type") == "casual").cast("int").alias("c"),
        (F.col("bike_type") == "electric_bike").cast("int").alias("el"),
        F.when(valid, arith.hundredths("duration_minutes")).alias("h"),
        valid.cast("int").alias("k"),
    )
    arr = F.struct(
        F.col("end_station_key").alias("station_key"),
        F.col("trip_date").alias("trip_date"),
        zero.alias("s"),
        one.alias("e"),
        zero.alias("m"),
        zero.alias("c"),
        zero.alias("el"),
        F.lit(None).cast("bigint").alias("h"),
        zero.alias("k"),
    )
    return fct.select(F.inline(F.array(dep, arr)))


def sum_station_day_events(events: DataFrame) -> DataFrame:
    """Running sums per station-day; decomposable, so combined map-side."""
    return events.groupBy("station_key", "trip_date").agg(
        F.sum("s").cast("bigint").alias("trips_started"),
        F.sum("e").cast("bigint").alias("trips_ended"),
        F.sum("h").cast("bigint").alias("valid_hundredths"),
        F.sum("k").cast("bigint").alias("valid_trips"),
        F.sum("m").cast("bigint").alias("member_trips"),
        F.sum("c").cast("bigint").alias("casual_trips"),
        F.sum("el").cast("bigint").alias("electric_trips"),
    )


def finish_station_days(sums: DataFrame) -> DataFrame:
    """Net flow and the exactly rounded mean of valid minutes from the sums."""
    return sums.select(
        "station_key",
        "trip_date",
        "trips_started",
        "trips_ended",
        (F.col("trips_ended") - F.col("trips_started")).alias("net_flow"),
        arith.rounded_mean("valid_hundredths", "valid_trips").alias("avg_duration_minutes"),
        "member_trips",
        "casual_trips",
        "electric_trips",
    )


def daily_station_flows(fct: DataFrame) -> DataFrame:
    """Departures, arrivals and the departure mix per station and date.

    Each trip is stacked into a departure row and an arrival row, and both
    are summed in a single aggregation: one shuffle instead of two
    aggregations and a full outer join. Counts are already zero-filled; the
    mean of valid minutes is rounded exactly and is null when no departure
    of the day is valid.
    """
    return finish_station_days(sum_station_day_events(station_day_events(fct)))


def date_bounds(df: DataFrame, col: str = "trip_date") -> DataFrame:
    """Smallest and largest non-null date; both null when there is none."""
    return df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def table_total(df: DataFrame, col: str | None = None, out: str = "total") -> DataFrame:
    """One row: the row count, or the sum of ``col`` (null for no rows)."""
    if col is None:
        return df.agg(F.count(F.lit(1)).alias(out))
    return df.agg(F.sum(col).cast("bigint").alias(out))


def distinct_dates(df: DataFrame, col: str = "trip_date") -> DataFrame:
    return df.select(col).distinct()
