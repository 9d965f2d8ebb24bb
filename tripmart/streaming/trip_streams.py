"""Structured Streaming versions of landing and of the daily flow table.

Trip file rows arrive as Parquet files in a folder. Both streams read them
with a declared schema and keep their progress in a checkpoint folder, so a
stopped query restarts where it left off:

* ``land_stream`` appends landed rows to month partitions through the file
  sink, whose commit log makes every source row land exactly once.
* ``daily_flow_stream`` keeps running per-station-day sums in the state
  store. No watermark is set, so a trip arriving late for an old date still
  updates that date; the state is one row per station-day, the size of the
  table it maintains. Each micro-batch writes its changed rows under its
  batch id, replacing that folder if the batch is replayed, and readers take
  the latest row per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import schemas
from tripmart.operators import aggregates, joins, landing_ops
from tripmart.plans import models

#: One table, or files numbered or dated behind a dash, dot or underscore; each may be a folder of part files.
SOURCE_PATTERN = "trip_records{,[-._][0-9]*}.parquet"

_LANDED_READ = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.LANDED.fields], ("month", schemas.S)
)
_FLOW_SUMS = (
    "trips_started",
    "trips_ended",
    "valid_hundredths",
    "valid_trips",
    "member_trips",
    "casual_trips",
    "electric_trips",
)


def read_trip_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = SOURCE_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip file rows as a stream of new Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(schemas.TRIP_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def _start(writer, available_now: bool, once: bool):
    if once:
        return writer.trigger(once=True).start()
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.start()


def land_stream(
    stream: DataFrame,
    landing_root: str,
    checkpoint: str,
    available_now: bool = True,
    once: bool = False,
) -> StreamingQuery:
    """Append landed rows of a trip stream to month partitions."""
    landed = landing_ops.land_all_rows(stream).withColumn("month", F.col("partition_month"))
    writer = (
        landed.writeStream.format("parquet")
        .option("path", landing_root)
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")
        .partitionBy("month")
        .outputMode("append")
    )
    return _start(writer, available_now, once)


def read_streamed_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed rows committed by ``land_stream`` (its commit log is honoured)."""
    return spark.read.schema(_LANDED_READ).parquet(landing_root).select(*schemas.LANDED_COLUMNS)


def daily_flow_stream(
    stream: DataFrame,
    changes_root: str,
    checkpoint: str,
    available_now: bool = True,
    once: bool = False,
) -> StreamingQuery:
    """Maintain per-station-day running sums of a trip stream."""
    fct = models.fct_trips(models.stg_trips(landing_ops.land_all_rows(stream)))
    sums = aggregates.sum_station_day_events(aggregates.station_day_events(fct))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        out = f"{changes_root.rstrip('/')}/batch_id={batch_id}"
        batch.write.mode("overwrite").option("compression", "zstd").parquet(out)

    writer = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
    )
    return _start(writer, available_now, once)


def _changes_schema() -> str:
    return (
        "station_key string, trip_date date, "
        + ", ".join(f"{c} bigint" for c in _FLOW_SUMS)
        + ", batch_id bigint"
    )


def _latest(rows: DataFrame) -> DataFrame:
    """The newest (highest batch id) sums per station-day, with that batch id."""
    return rows.groupBy("station_key", "trip_date").agg(
        F.max_by(F.struct(*_FLOW_SUMS, "batch_id"), "batch_id").alias("_s")
    ).select("station_key", "trip_date", "_s.*")


def _read_parts(spark: SparkSession, root: str, column: str) -> DataFrame | None:
    schema = _changes_schema().replace(", batch_id bigint", f", batch_id bigint, {column} bigint")
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(root)
    except AnalysisException:
        return None


def _state(spark: SparkSession, changes_root: str, snapshots_root: str | None) -> DataFrame:
    """Latest sums from the newest snapshot plus every micro-batch after it."""
    snaps = _read_parts(spark, snapshots_root, "upto") if snapshots_root else None
    upto = None
    if snaps is not None:
        row = snaps.agg(F.max("upto").alias("m")).collect()[0]
        upto = row["m"]
    schema = _changes_schema()
    changes = spark.read.schema(schema).option("basePath", changes_root).parquet(changes_root)
    if upto is None:
        return _latest(changes)
    newer = changes.where(F.col("batch_id") > upto)
    base = snaps.where(F.col("upto") == upto).drop("upto")
    return _latest(base.unionByName(newer))


def compact_flows(spark: SparkSession, changes_root: str, snapshots_root: str) -> int:
    """Write the current sums as a snapshot so later reads skip old batches.

    The snapshot goes to a new folder named after the highest batch id it
    covers; nothing already written is removed. Returns that batch id.
    """
    state = _state(spark, changes_root, snapshots_root)
    upto = state.agg(F.max("batch_id")).collect()[0][0]
    if upto is None:
        return -1
    snaps = _read_parts(spark, snapshots_root, "upto")
    if snaps is not None and snaps.where(F.col("upto") == upto).limit(1).count():
        return int(upto)
    state.write.mode("errorifexists").option("compression", "zstd").parquet(
        f"{snapshots_root.rstrip('/')}/upto={upto}"
    )
    return int(upto)


def current_flows(spark: SparkSession, changes_root: str, snapshots_root: str | None = None) -> DataFrame:
    """The latest sums per station-day, finished into daily flow rows."""
    latest = _state(spark, changes_root, snapshots_root).drop("batch_id")
    return aggregates.finish_station_days(latest)


def daily_station_table(flows: DataFrame, landed: DataFrame) -> DataFrame:
    """Daily flows labelled from a station dimension built over ``landed``."""
    dim = models.station_labels(models.int_station_observations(models.stg_trips(landed)))
    return joins.enrich_station(flows, dim)
