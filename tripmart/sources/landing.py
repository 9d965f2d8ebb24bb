"""The landing zone: zstd Parquet by month, in versions.

Months are never overwritten. Each write goes to a new run folder,
``<root>/runs/run_id=<id>/month=YYYYMM/part-*.parquet``, and becomes current by one entry in the
log of the landing zone, for all its months at once. A write that stops before that entry
changes nothing, and a rerun starts a new folder. A version of the landing zone names the run of
each month. Whoever reads one keeps seeing it, whatever is landed in the meantime. Runs that no
version in use names can be removed at any time.

Data files keep the text column ``partition_month``; the directory value ``month`` is read back as
text through the declared schema, never inferred as an integer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.timefns import parse_month
from tripmart.sources import publish

_READ_SCHEMA = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.LANDED.fields], ("month", schemas.S)
)

#: The run that holds each landed month's rows; None for a month that was landed without rows.
Version = Mapping[str, "str | None"]


def write_months(df: DataFrame, root: str, empty_months: Iterable[str] = ()) -> None:
    """Land rows of many months in one job, replacing each month present.

    ``df`` holds landed rows (with ``partition_month``); only the months it
    holds are replaced, all of them at once. Months in ``empty_months`` are
    replaced too if ``df`` has no row of them, for files whose rows all fell outside their month.
    """
    spark = df.sparkSession
    run_id = publish.new_run_id()
    path = publish.run_path(root, run_id)
    out = df.select(*schemas.LANDED_COLUMNS, F.col("partition_month").alias("month"))
    out.write.option("compression", "zstd").partitionBy("month").parquet(path)
    present = {r["month"] for r in spark.read.schema(_READ_SCHEMA).parquet(path).select("month").distinct().collect()}
    months = sorted(present | {parse_month(m) for m in empty_months})
    if months:
        publish.publish_months(spark, root, run_id, months, present)


def write_month(df: DataFrame, root: str, month: str) -> None:
    """Replace the month's partition with ``df``'s landed rows, whatever their ``partition_month``.

    Other months are never touched; a rerun yields the same partition.
    """
    m = parse_month(month)
    run_id = publish.new_run_id()
    path = f"{publish.run_path(root, run_id)}/month={m}"
    df.select(*schemas.LANDED_COLUMNS).write.option("compression", "zstd").parquet(path)
    publish.publish_months(df.sparkSession, root, run_id, [m], {m})


def current_version(spark: SparkSession, root: str) -> Version:
    """The landing zone as it is now: no months before the first is landed. A missing root is an error."""
    try:
        return publish.month_runs(spark, root)
    except AnalysisException:
        # Without a log, this raises as well if there is no such folder.
        spark.read.format("binaryFile").load(root)
        return {}


def read_version(spark: SparkSession, root: str, version: Version, months: Iterable[str] | None = None) -> DataFrame:
    """Landed rows of a version, or of some of its months only."""
    wanted = version if months is None else {parse_month(m) for m in months} & version.keys()
    paths = [f"{publish.run_path(root, version[m])}/month={m}" for m in sorted(wanted) if version[m]]
    if not paths:
        return spark.createDataFrame([], schemas.LANDED)
    return spark.read.schema(schemas.LANDED).parquet(*paths)


def read_landing(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Every landed month, or only the folder of ``month``, as of now.

    A month that was never landed has no rows. A missing root is an error.
    """
    return read_version(spark, root, current_version(spark, root), None if month is None else [month])


def read_partition(spark: SparkSession, root: str, month: str) -> DataFrame | None:
    """The rows of one month's partition, or None when it does not exist."""
    try:
        version = current_version(spark, root)
    except AnalysisException:
        return None
    return read_version(spark, root, version, [month]) if parse_month(month) in version else None
