"""Calendar and duration functions on wall-clock trip times.

Trip times are ``timestamp_ntz``. Some Spark functions (``date_trunc``,
``try_to_timestamp``) silently pass through the session time zone, which
turns the skipped hour of a daylight-saving change into negative durations.
Everything here is built from zone-free parts instead: the calendar date, and
hour, minute and second of the day.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Trip file timestamps: 'YYYY-MM-DD HH:MM:SS' with an optional fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

_MONTH_FORMS = (
    re.compile(r"([0-9]{4})([0-9]{2})"),  # YYYYMM
    re.compile(r"([0-9]{4})-([0-9]{2})"),  # YYYY-MM
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(value: str) -> str:
    """Return ``YYYYMM`` for a month given as ``YYYYMM`` or ``YYYY-MM``.

    Raises ``ValueError`` for anything else, including months outside 01-12.
    """
    for form in _MONTH_FORMS:
        m = form.fullmatch(value) if isinstance(value, str) else None
        if m:
            year, month = m.group(1), m.group(2)
            if 1 <= int(month) <= 12:
                return f"{year}{month}"
    raise ValueError(f"not a calendar month: {value!r}")


def month_bounds(month: str) -> tuple[Column, Column]:
    """First instant of the month and of the next one, as NTZ literals."""
    first_day = F.to_date(F.lit(parse_month(month)), "yyyyMM")
    return first_day.cast("timestamp_ntz"), F.add_months(first_day, 1).cast("timestamp_ntz")


def in_month(ts: str | Column, month: str) -> Column:
    """True when the time lies in the month; false when it is null."""
    lo, hi = month_bounds(month)
    t = _col(ts)
    return F.coalesce((t >= lo) & (t < hi), F.lit(False))


def month_of(ts: str | Column) -> Column:
    """``YYYYMM`` text of a timestamp or date (calendar year)."""
    return F.date_format(F.to_date(_col(ts)), "yyyyMM")


def in_own_month(ts: str | Column, yyyymm: str | Column) -> Column:
    """True when the time falls in the month named by a ``YYYYMM`` column.

    Compares calendar year and month as one integer, so no text is built per
    row; a null time or an unreadable month gives false.
    """
    t = _col(ts)
    own = F.year(t) * 100 + F.month(t)
    return F.coalesce(own == _col(yyyymm).try_cast("int"), F.lit(False))


def whole_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the wall-clock time, truncated."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * SECONDS_PER_DAY
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from start to end (00.900 to 01.100 is 1)."""
    return (whole_seconds(end) - whole_seconds(start)).cast("bigint")


def iso_day_of_week(d: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(F.to_date(_col(d))) + 1).cast("bigint")


def day_name(d: str | Column) -> Column:
    """Full English weekday name, such as 'Monday'."""
    return F.date_format(F.to_date(_col(d)), "EEEE")


def month_name(d: str | Column) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(F.to_date(_col(d)), "MMMM")


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(F.to_date(_col(d))).cast("bigint")


def year_month(d: str | Column) -> Column:
    """'YYYY-MM' using the calendar year."""
    return F.date_format(F.to_date(_col(d)), "yyyy-MM")


def parse_timestamp(text: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS[.f]' as wall-clock time; null if invalid.

    An impossible date or hour gives null. No session zone is involved.
    """
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))
