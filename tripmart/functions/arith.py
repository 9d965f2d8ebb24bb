"""Arithmetic on trip durations.

Minutes are doubles (a decimal literal would make Spark compute a decimal).
Means of rounded minutes are taken on whole hundredths so that the second
rounding is exact and does not depend on floating-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PLAUSIBLE_SECONDS = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes(seconds: str | Column) -> Column:
    """Seconds as minutes, a double."""
    return _col(seconds).cast("double") / F.lit(60.0)


def round2(x: str | Column) -> Column:
    """Round to two decimals, halves away from zero."""
    return F.round(_col(x), 2)


def hundredths(x: str | Column) -> Column:
    """A two-decimal value as a whole number of hundredths."""
    return F.round(_col(x) * 100).cast("bigint")


def rounded_mean(total_hundredths: str | Column, n: str | Column) -> Column:
    """Mean of values given as a sum of hundredths, rounded to two decimals.

    Uses integer arithmetic, rounding halves up; null when ``n`` is 0.
    """
    s, k = _col(total_hundredths), _col(n)
    return F.when(
        k > 0, F.floor((s * 2 + k) / (k * 2)).cast("double") / F.lit(100.0)
    )


def is_implausible(seconds: str | Column, max_seconds: int = MAX_PLAUSIBLE_SECONDS) -> Column:
    """Longer than ``max_seconds``; exactly the limit is plausible."""
    return _col(seconds) > F.lit(max_seconds)


def is_nonpositive(seconds: str | Column) -> Column:
    """Zero or negative."""
    return _col(seconds) <= F.lit(0)


def is_valid(seconds: str | Column, max_seconds: int = MAX_PLAUSIBLE_SECONDS) -> Column:
    """Neither implausibly long nor non-positive; null when seconds is null."""
    return ~is_implausible(seconds, max_seconds) & ~is_nonpositive(seconds)
