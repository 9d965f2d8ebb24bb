"""Parsing trip CSV members from the lines of monthly archives.

A CSV member's name ends in ``.csv`` (any case) and its last path segment
does not start with ``._`` (resource forks). Line 1 is the header. It must
name each of the 13 trip columns once and nothing else, in any order, since fields bind
by name; a byte order mark before it is ignored. A trailing ``\\r`` is dropped and empty lines are ignored. Fields follow CSV
quoting: text in double quotes with ``""`` for a quote, an empty unquoted
field is null. Timestamps read ``YYYY-MM-DD HH:MM:SS`` with an optional
fraction, coordinates are numbers, everything else stays text exactly.

Parsing is built from column expressions: split on commas outside quotes,
header lookup, typed casts. Each data line meets its member's header through a
join on the member. Adaptive execution broadcasts the headers when their
measured size allows it and otherwise splits a member that holds a whole month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import timefns

# A comma that is followed by an even number of double quotes is outside quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

TIMESTAMP_COLUMNS = ("started_at", "ended_at")
NUMBER_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")


class MonthRejected(Exception):
    """A monthly archive has no CSV member, or one with a wrong header or a malformed line."""

    def __init__(self, month: str, reason: str):
        super().__init__(f"{month}: {reason}")
        self.month, self.reason = month, reason


def archive_name(month: str) -> str:
    """File name of a month's archive, ``YYYYMM-trips.zip``."""
    return f"{timefns.parse_month(month)}-trips.zip"


def is_csv_member(member: str | Column = "member") -> Column:
    """A ``.csv`` member in any case that is not a ``._`` resource fork."""
    m = F.col(member) if isinstance(member, str) else member
    last = F.element_at(F.split(m, "/"), -1)
    return F.lower(m).endswith(".csv") & ~last.startswith("._")


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _header_names(line: Column) -> Column:
    """Names of a header line, without a byte order mark."""
    return F.transform(split_fields(F.regexp_replace(line, "^\ufeff", "")), unquote)


def is_trip_header(names: Column) -> Column:
    """Whether a header names every trip column once and no other."""
    return F.coalesce(F.array_sort(names) == F.array(*map(F.lit, sorted(schemas.TRIP_COLUMNS))), F.lit(False))


def member_lines(lines: DataFrame, month: str | None = None) -> DataFrame:
    """Lines of CSV members (of one month's archive, if given), ``\\r`` removed."""
    df = lines
    if month is not None:
        df = df.where(F.col("archive") == archive_name(month))
    return df.where(is_csv_member()).withColumn("line", _strip_cr(F.col("line")))


def data_lines(lines: DataFrame, month: str | None = None) -> DataFrame:
    """Non-empty lines after the header of CSV members; null stands for bytes that are no text."""
    df = member_lines(lines, month)
    return df.where((F.col("line_no") > 1) & (F.col("line").isNull() | (F.col("line") != "")))


def split_fields(line: str | Column) -> Column:
    """A CSV line split on the commas outside double quotes; empty fields kept."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, FIELD_SEPARATOR, -1)


def unquote(field: Column) -> Column:
    """Text of one CSV field: quotes removed and ``""`` unescaped; '' is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.regexp_replace(F.regexp_replace(field, '^"|"$', ""), '""', '"')
    return F.when(field == "", F.lit(None).cast("string")).when(quoted, body).otherwise(field)


def headers(lines: DataFrame) -> DataFrame:
    """(archive, member, names) for every CSV member's header line."""
    head = member_lines(lines).where(F.col("line_no") == 1)
    return head.select("archive", "member", _header_names(F.col("line")).alias("_names"))


def parse_lines(lines: DataFrame, month: str | None = None) -> DataFrame:
    """Every data line of CSV members, typed, with the reason it is malformed.

    Columns: archive, member, line_no, the 13 trip columns, and ``reason``:
    null for a good line, else ``encoding`` (the line or its header is not
    UTF-8), ``header`` (the header does not name the trip columns), ``field_count`` (not as many fields as the header), ``timestamp`` (a non-empty time that does not parse, including
    impossible dates and hours) or ``number`` (a non-empty coordinate that
    is not a number), checked in that order.
    """
    scope = lines if month is None else lines.where(F.col("archive") == archive_name(month))
    rows = data_lines(scope).withColumn("_fields", split_fields("line"))
    joined = rows.join(headers(scope), ["archive", "member"])

    # All fields are unquoted once, by one lambda over the field array, so
    # each column's text is a small lookup that later checks can repeat.
    texted = joined.select(
        "archive",
        "member",
        "line_no",
        F.transform("_fields", unquote).alias("_t"),
        "_names",
        (F.col("_fields").isNull() | F.col("_names").isNull()).alias("_no_text"),
        (~is_trip_header(F.col("_names"))).alias("_bad_header"),
        (F.size("_fields") != F.size("_names")).alias("_bad_count"),
    )

    def text_of(name: str) -> Column:
        return F.get(F.col("_t"), F.array_position(F.col("_names"), name).cast("int") - 1)

    typed = {}
    for name, dtype in schemas.TRIP_FIELDS:
        t = text_of(name)
        if name in TIMESTAMP_COLUMNS:
            typed[name] = timefns.parse_timestamp(t)
        elif name in NUMBER_COLUMNS:
            typed[name] = F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
        else:
            typed[name] = t.cast(dtype)

    def bad(name: str) -> Column:
        return (F.coalesce(text_of(name), F.lit("")) != "") & typed[name].isNull()

    bad_time = bad(TIMESTAMP_COLUMNS[0]) | bad(TIMESTAMP_COLUMNS[1])
    bad_number = bad(NUMBER_COLUMNS[0])
    for name in NUMBER_COLUMNS[1:]:
        bad_number = bad_number | bad(name)
    reason = (
        F.when(F.col("_no_text"), "encoding")
        .when(F.col("_bad_header"), "header")
        .when(F.col("_bad_count"), "field_count")
        .when(bad_time, "timestamp")
        .when(bad_number, "number")
    )
    return texted.select(
        "archive",
        "member",
        "line_no",
        *[typed[name].alias(name) for name in schemas.TRIP_COLUMNS],
        reason.alias("reason"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """(archive, member, line_no, reason) of every malformed data line."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select(
        "archive", "member", "line_no", "reason"
    )


def month_status(lines: DataFrame, month: str) -> str | None:
    """Why one month's archive is rejected, or None: ``no_csv_member``, ``wrong_header`` or ``malformed``."""
    report = archive_audit(lines.where(F.col("archive") == archive_name(month))).first()
    status = report["status"] if report else "no_csv_member"
    return None if status == "landed" else status


def read_csv_pinned(lines: DataFrame, month: str) -> DataFrame:
    """All data lines of one month's CSV members as typed trip rows.

    Raises ``MonthRejected`` when the archive has no CSV member, a header is
    wrong or any line is malformed; no month trimming is applied.
    """
    m = timefns.parse_month(month)
    if reason := month_status(lines, m):
        raise MonthRejected(m, reason)
    return parse_lines(lines, m).select(*schemas.TRIP_COLUMNS)


def read_zip_csv(lines: DataFrame, month: str) -> DataFrame:
    """(member, line_no, line) of one month's CSV data lines, unparsed.

    Raises ``MonthRejected`` when the archive has no CSV member.
    """
    m = timefns.parse_month(month)
    if member_lines(lines, m).limit(1).count() == 0:
        raise MonthRejected(m, "no_csv_member")
    return data_lines(lines, m).select("member", "line_no", "line")


def archive_audit(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per archive: CSV members, data lines read, status and landing counts.

    ``status`` is ``no_csv_member``, ``wrong_header`` (a member's header does not
    name the trip columns), ``malformed`` (some data line is
    malformed; both reject the month) or ``landed``; the landed and
    outside counts are given only for landed archives. Two aggregations
    over the lines, no landing needed. ``parsed`` saves parsing them again.
    """
    head = is_csv_member() & (F.col("line_no") == 1)
    archives = lines.groupBy("archive").agg(
        F.count_distinct(F.when(is_csv_member(), F.col("member"))).alias("csv_members"),
        F.count_if(head & ~F.when(head, is_trip_header(_header_names(_strip_cr(F.col("line")))))).alias("_headers"),
    )
    parsed = (parse_lines(lines) if parsed is None else parsed).withColumn("_month", F.substring("archive", 1, 6))
    counts = parsed.groupBy("archive").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNotNull()).alias("_bad"),
        F.count_if(F.col("reason").isNull() & timefns.in_own_month("started_at", "_month")).alias("_kept"),
    )
    out = archives.join(counts, "archive", "left")
    status = (
        F.when(F.col("csv_members") == 0, "no_csv_member")
        .when(F.col("_headers") > 0, "wrong_header")
        .when(F.coalesce("_bad", F.lit(0)) > 0, "malformed")
        .otherwise("landed")
    )
    landed = status == "landed"
    rows_read = F.coalesce("rows_read", F.lit(0)).cast("bigint")
    return out.select(
        F.substring("archive", 1, 6).alias("month"),
        F.col("csv_members").cast("bigint").alias("csv_members"),
        rows_read.alias("rows_read"),
        status.alias("status"),
        F.when(landed, F.coalesce("_kept", F.lit(0))).cast("bigint").alias("rows_landed"),
        F.when(landed, rows_read - F.coalesce("_kept", F.lit(0))).cast("bigint").alias("rows_outside_month"),
    )
