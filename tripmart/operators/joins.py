"""Joins between daily flows, dimensions and checks.

Dimension joins are left to adaptive execution: it broadcasts the dimension
when its measured size is below ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise keeps a sort-merge join with skew splitting. Where the caller
knows the row count of a materialized dimension, ``join_dimension``
broadcasts explicitly below a row bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension of known size is broadcast explicitly.
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | Sequence[str],
    how: str = "left",
    dim_rows: int | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a dimension, broadcasting it only when its row count is known small."""
    if dim_rows is not None and dim_rows <= max_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


def merge_flows(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Full outer join of departures and arrivals on (station_key, trip_date).

    Keys are matched null-safely and coalesced, so no key appears twice.
    Both inputs are aggregated on the same keys, so the join reuses their
    partitioning.
    """
    d, a = departures.alias("d"), arrivals.alias("a")
    cond = F.col("d.station_key").eqNullSafe(F.col("a.station_key")) & F.col(
        "d.trip_date"
    ).eqNullSafe(F.col("a.trip_date"))
    return d.join(a, cond, "full").select(
        F.coalesce("d.station_key", "a.station_key").alias("station_key"),
        F.coalesce("d.trip_date", "a.trip_date").alias("trip_date"),
        "d.trips_started",
        "d.avg_duration_minutes",
        "d.member_trips",
        "d.casual_trips",
        "d.electric_trips",
        "a.trips_ended",
    )


def one_row_per_station(dim: DataFrame) -> DataFrame:
    """Name and group per station_id, one row each.

    The sentinel is appended even when a real station is called 'UNKNOWN';
    the sentinel's labels then win, so a join never multiplies rows.
    """
    return dim.groupBy("station_id").agg(
        F.min(
            F.struct(
                (F.col("station_group") != "unknown").alias("_real"),
                F.col("station_name").alias("station_name"),
                F.col("station_group").alias("station_group"),
            )
        ).alias("_s")
    ).select("station_id", "_s.station_name", "_s.station_group")


def enrich_station(flows: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Left join adding station_name and station_group; unmatched give nulls."""
    names = one_row_per_station(dim)
    joined = join_dimension(
        flows, names, flows["station_key"] == names["station_id"], "left", dim_rows
    )
    return joined.select(
        "station_key",
        "trip_date",
        "station_name",
        "station_group",
        "trips_started",
        "trips_ended",
        "net_flow",
        "avg_duration_minutes",
        "member_trips",
        "casual_trips",
        "electric_trips",
    )


def missing_keys(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str, out: str) -> DataFrame:
    """Distinct non-null child values with no equal parent value (anti-join).

    The child is reduced to distinct values first, so the join sees one row
    per value however skewed the child is.
    """
    values = child.where(F.col(child_col).isNotNull()).select(F.col(child_col).alias(out)).distinct()
    keys = parent.select(F.col(parent_col).alias("_k"))
    return values.join(keys, values[out] == keys["_k"], "left_anti")


def compare_totals(
    left: DataFrame,
    right: DataFrame,
    left_name: str = "left_total",
    right_name: str = "right_total",
    diff: str = "difference",
    null_as_zero: bool = False,
) -> DataFrame:
    """One row (left, right, right - left) when two one-row totals differ.

    The two totals are stacked and folded in one aggregate instead of a cross
    join. A null total compares as unknown and passes, unless
    ``null_as_zero`` is set.
    """
    l_col, r_col = left.columns[0], right.columns[0]
    stacked = left.select(F.col(l_col).cast("bigint").alias("_l"), F.lit(None).cast("bigint").alias("_r")).unionByName(
        right.select(F.lit(None).cast("bigint").alias("_l"), F.col(r_col).cast("bigint").alias("_r"))
    )
    totals = stacked.agg(F.max("_l").alias(left_name), F.max("_r").alias(right_name))
    if null_as_zero:
        totals = totals.select(
            F.coalesce(left_name, F.lit(0)).alias(left_name),
            F.coalesce(right_name, F.lit(0)).alias(right_name),
        )
    return totals.where(F.col(left_name) != F.col(right_name)).select(
        left_name, right_name, (F.col(right_name) - F.col(left_name)).alias(diff)
    )
