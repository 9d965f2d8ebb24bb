"""Quarantine of landed trips that the data tests would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import text
from tripmart.plans.quality import BIKE_TYPES, RIDER_TYPES
from tripmart.session import checkpoint_root


def _ids() -> list:
    return [text.clean_text(f"{side}_station_id") for side in ("start", "end")]


def unlocated_stations(landed: DataFrame) -> DataFrame:
    """Station IDs left without a position once the trips of such stations are gone.

    Taking a trip away can leave its other station without a position, so
    this goes on until nothing changes. It works on the distinct pairs of
    stations, not on trips.
    """
    checkpoint_root(landed.sparkSession)
    ids = _ids()
    located = [F.col(f"{s}_lat").isNotNull() & F.col(f"{s}_lng").isNotNull() for s in ("start", "end")]
    pairs = landed.select(ids[0].alias("a"), located[0].alias("a_ok"), ids[1].alias("b"), located[1].alias("b_ok")).distinct()
    pairs = pairs.checkpoint()
    ends = F.inline(F.array(*[F.struct(F.col(c).alias("id"), F.col(f"{c}_ok").alias("ok")) for c in "ab"]))
    gone = landed.sparkSession.createDataFrame([], "id string")
    while True:
        stations = pairs.select(ends).where("id is not null").groupBy("id").agg(F.max("ok").alias("ok"))
        lost = stations.where("not ok").select("id").checkpoint()
        if lost.isEmpty():
            return gone
        gone = gone.union(lost)
        for c in "ab":
            pairs = pairs.join(lost.withColumnRenamed("id", c), c, "left_anti")
        pairs = pairs.checkpoint()


def screen_trips(landed: DataFrame) -> DataFrame:
    """``landed`` with the first ``reason`` to quarantine each row, null for rows to keep.

    In this order: ``missing_end_time``; ``unexpected_type`` of bike or rider;
    ``reserved_station``, an ID that names the sentinel member; ``superseded``,
    every row of a ride but its latest; ``unlocated_station``, a station no
    kept trip gives a position. Exact repeats are counted before a ride's
    rows are compared, so a ride sent many times stays small.
    """
    checkpoint_root(landed.sparkSession)
    columns = schemas.LANDED_COLUMNS
    known = F.col("rideable_type").isin(*BIKE_TYPES) & F.col("member_casual").isin(*RIDER_TYPES)
    reserved = [F.coalesce(i == text.SENTINEL_KEY, F.lit(False)) for i in _ids()]
    reason = (
        F.when(F.col("ended_at").isNull(), "missing_end_time")
        .when(~F.coalesce(known, F.lit(False)), "unexpected_type")
        .when(reserved[0] | reserved[1], "reserved_station")
    )
    marked = landed.select(*columns, reason.alias("reason"))
    first = ["partition_month", "ended_at"]
    latest = [F.col(c).desc_nulls_last() for c in [*first, *[c for c in columns if c not in first]]]
    distinct = marked.where("reason is null").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = distinct.withColumn("_rank", F.row_number().over(Window.partitionBy("ride_id").orderBy(*latest))).checkpoint()
    current = ranked.where("_rank = 1").select(*columns)
    extra = F.col("_copies") - (F.col("_rank") == 1).cast("int")
    superseded = ranked.where(extra > 0).select(*columns, F.explode(F.array_repeat(F.lit("superseded"), extra.cast("int"))).alias("reason"))

    lost = unlocated_stations(current)
    ids = _ids()
    unplaced = current.select("*", ids[0].alias("_a"), ids[1].alias("_b"))
    for c in ("_a", "_b"):
        unplaced = unplaced.join(lost.select(F.col("id").alias(c), F.lit(True).alias(f"{c}_lost")), c, "left")
    unplaced = unplaced.select(*columns, F.when(F.col("_a_lost") | F.col("_b_lost"), "unlocated_station").alias("reason"))
    return marked.where("reason is not null").unionByName(superseded).unionByName(unplaced)
