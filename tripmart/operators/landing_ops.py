"""Row filters and audits applied while landing monthly trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.timefns import in_month, in_own_month, parse_month


def trim_to_month(df: DataFrame, month: str, ts: str = "started_at") -> DataFrame:
    """Keep rows whose time lies in [month start, next month start).

    Null times are dropped; December rolls into January of the next year.
    The filter is a plain range on ``ts`` and reaches the Parquet scan.
    """
    return df.where(in_month(ts, month))


def tag_partition(df: DataFrame, month: str) -> DataFrame:
    """Append the text column ``partition_month`` = ``YYYYMM``."""
    return df.withColumn("partition_month", F.lit(parse_month(month)))


def month_file_rows(records: DataFrame, month: str) -> DataFrame:
    """The rows that arrived in the monthly file for ``month``."""
    return records.where(F.col("file_month") == parse_month(month))


def land_rows(records: DataFrame, month: str) -> DataFrame:
    """Landed rows of one monthly file: trimmed to its month and tagged."""
    rows = trim_to_month(month_file_rows(records, month), month)
    return tag_partition(rows, month).select(*schemas.LANDED_COLUMNS)


def land_all_rows(records: DataFrame) -> DataFrame:
    """Landed rows of every monthly file at once, without any I/O.

    Each row is kept when its start time lies in the month of its own file,
    which is what landing every month one by one would keep.
    """
    kept = records.where(in_own_month("started_at", "file_month"))
    return kept.withColumn("partition_month", F.col("file_month")).select(
        *schemas.LANDED_COLUMNS
    )


def ingest_audit(records: DataFrame, month: str) -> DataFrame:
    """Rows read, landed and dropped as off-month for one monthly file.

    One aggregate over a column-pruned scan; a month without rows gives zeros.
    """
    m = parse_month(month)
    rows = month_file_rows(records, m)
    return rows.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(in_month("started_at", m)).alias("rows_landed"),
    ).select(
        F.lit(m).alias("month"),
        "rows_read",
        "rows_landed",
        (F.col("rows_read") - F.col("rows_landed")).alias("rows_outside_month"),
    )


def landing_audit(records: DataFrame) -> DataFrame:
    """``ingest_audit`` for every monthly file present, in one aggregation."""
    return (
        records.groupBy(F.col("file_month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(in_own_month("started_at", "file_month")).alias("rows_landed"),
        )
        .withColumn("rows_outside_month", F.col("rows_read") - F.col("rows_landed"))
    )
