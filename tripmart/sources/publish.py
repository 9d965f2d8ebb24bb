"""Publishing models as views or tables, and atomic publication of marts.

A view is a temporary view; :func:`publish_view` renews it from the landed rows
on every read. A table is written as Parquet, fully replacing what was there.

Marts are published as a set. Each build writes its marts into a new run
folder; only when every test has passed is the run id appended to a small
publication log. Readers resolve the latest logged run, so they see either
the previous complete set or the new complete set, never a half-written one,
and a failed build leaves the previous marts readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = ("staging", "intermediate", "marts")
KINDS = ("view", "table")
MARTS = ("fct_trips", "dim_station", "dim_date", "agg_daily_station")

_LOG_SCHEMA = "run_id string, published_at timestamp_ntz"


def view_name(schema: str, name: str) -> str:
    return f"{schema}__{name}"


def materialize(
    df: DataFrame, name: str, kind: str, schema: str, warehouse: str | None = None
) -> DataFrame:
    """Publish ``df`` as ``schema.name`` and return the published relation.

    ``view``: a temporary view named ``<schema>__<name>``. ``table``: Parquet
    under ``<warehouse>/<schema>/<name>``, fully replaced on each publish.
    """
    if schema not in SCHEMAS:
        raise ValueError(f"unknown schema {schema!r}")
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(view_name(schema, name))
        return spark.table(view_name(schema, name))
    if kind == "table":
        if not warehouse:
            raise ValueError("a table needs a warehouse folder")
        path = f"{warehouse.rstrip('/')}/{schema}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    raise ValueError(f"unknown kind {kind!r}")


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def run_path(marts_root: str, run_id: str, name: str | None = None) -> str:
    base = f"{marts_root.rstrip('/')}/runs/run_id={run_id}"
    return base if name is None else f"{base}/{name}"


def write_mart(df: DataFrame, marts_root: str, run_id: str, name: str) -> DataFrame:
    """Write one mart of a run and return it read back from storage."""
    path = run_path(marts_root, run_id, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_run(spark: SparkSession, marts_root: str, run_id: str) -> None:
    """Make a run's marts the published set by appending it to the log."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = spark.createDataFrame([(run_id, now)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{marts_root.rstrip('/')}/published")


def published_run(spark: SparkSession, marts_root: str) -> str | None:
    """The run id of the currently published marts, or None."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{marts_root.rstrip('/')}/published")
    except AnalysisException:
        return None
    latest = log.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1).collect()
    return latest[0]["run_id"] if latest else None


def read_published(spark: SparkSession, marts_root: str, name: str) -> DataFrame | None:
    """A published mart, or None when nothing has been published yet."""
    run_id = published_run(spark, marts_root)
    if run_id is None:
        return None
    return spark.read.parquet(run_path(marts_root, run_id, name))


_MONTH_LOG = "partition_month string, run_id string, has_rows boolean, published_at timestamp_ntz"


def publish_months(spark: SparkSession, root: str, run_id: str, months: Iterable[str], present: set[str]) -> None:
    """Make a run's months the current ones, all at once; those not ``present`` become empty."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = [(m, run_id, m in present, now) for m in months]
    spark.createDataFrame(entries, _MONTH_LOG).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/months")


def month_runs(spark: SparkSession, root: str) -> dict[str, str | None]:
    """The run that holds each published month's current rows; None for a month without rows."""
    log = spark.read.schema(_MONTH_LOG).parquet(f"{root.rstrip('/')}/months")
    latest = log.groupBy("partition_month").agg(F.max(F.struct("published_at", "run_id", "has_rows")).alias("last")).collect()
    return {r["partition_month"]: r["last"]["run_id"] if r["last"]["has_rows"] else None for r in latest}


def published_months(spark: SparkSession, root: str) -> dict[str, str]:
    """The run that holds each month's current rows; months without rows are left out."""
    return {month: run_id for month, run_id in month_runs(spark, root).items() if run_id}


def publish_view(build: Callable[[], DataFrame], name: str, schema: str) -> Callable[[], DataFrame]:
    """Publish a model as a view that follows its inputs; returns its reader.

    A temporary view keeps the files and checkpoints its plan was made with.
    Each call of the reader therefore builds the model again, from the rows
    landed by then, and renews the temporary view ``<schema>__<name>``.
    """

    def read() -> DataFrame:
        return materialize(build(), name, "view", schema)

    read()
    return read
