"""Calendar generators and gap detection.

Both work on distinct dates, whose number is bounded by the calendar span
of the data, never on the fact itself, and neither needs an ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import timefns
from tripmart.operators.aggregates import date_bounds


def date_spine(df: DataFrame, col: str = "trip_date", out: str = "date_day") -> DataFrame:
    """One row per day from the smallest to the largest non-null date.

    The bounds come from one global aggregate; no rows when there is no date.
    """
    bounds = date_bounds(df, col)
    return bounds.where(F.col("min_date").isNotNull()).select(
        F.explode(F.sequence("min_date", "max_date", F.expr("INTERVAL 1 DAY"))).alias(out)
    )


def calendar_attributes(spine: DataFrame, col: str = "date_day") -> DataFrame:
    """Calendar year, month, day, ISO weekday and week, names and 'YYYY-MM'."""
    d = F.col(col)
    dow = timefns.iso_day_of_week(d)
    return spine.select(
        d.alias("date_day"),
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        dow.alias("iso_day_of_week"),
        timefns.day_name(d).alias("day_name"),
        timefns.month_name(d).alias("month_name"),
        timefns.iso_week(d).alias("iso_week"),
        (dow >= 6).alias("is_weekend"),
        timefns.year_month(d).alias("year_month"),
    )


def find_date_gaps(
    df: DataFrame, col: str = "date_day", reason: str = "gap in spine"
) -> DataFrame:
    """Days whose next row, in ascending order, is not exactly one day later.

    Equivalent to comparing each row with ``lead(col)``: every copy of a
    repeated day but the last is followed by the same day, and the last copy
    is followed by the next distinct day, which is one day later exactly
    when that day is present. So a distinct day is before a gap when the
    following day is absent and it is not the last day. Both tests are
    equi-joins of the distinct days (with a copy shifted by one day, and
    with their maximum), so no window gathers the calendar in one task.
    The last day never appears.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    has_next = counts.select(F.date_sub(F.col(col), 1).alias("_k"), F.lit(True).alias("_has_next"))
    last = counts.agg(F.max(col).alias("_last")).select("_last", F.lit(True).alias("_is_last"))
    flagged = counts.join(has_next, counts[col] == has_next["_k"], "left")
    flagged = flagged.join(last, flagged[col] == last["_last"], "left")
    gap = (~F.coalesce("_has_next", F.lit(False)) & ~F.coalesce("_is_last", F.lit(False))).cast("bigint")
    copies = (F.col("_c") - 1) + gap
    return flagged.where(copies > 0).select(
        F.col(col).alias("offending_date"),
        F.lit(reason).alias("reason"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("_i"),
    ).drop("_i")
