"""Column functions on rows built here, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions import arith, text, timefns


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f")


@pytest.mark.parametrize(
    "start,end,seconds",
    [
        ("2024-01-05 08:00:00.900", "2024-01-05 08:10:00.100", 600),
        ("2024-01-05 08:00:00.900", "2024-01-05 08:00:01.100", 1),
        ("2024-01-05 08:00:01.100", "2024-01-05 08:00:01.900", 0),
        ("2024-03-10 02:30:00.000", "2024-03-10 03:10:00.000", 2400),
        ("2024-03-10 01:59:59.900", "2024-03-10 03:10:00.100", 4201),
        ("2024-11-03 01:30:00.000", "2024-11-03 01:20:00.000", -600),
        ("2023-12-31 23:59:59.999", "2024-01-01 00:00:00.000", 1),
    ],
)
def test_durations_are_wall_clock_in_any_session_zone(spark, start, end, seconds):
    df = spark.createDataFrame([(start, end)], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(timefns.duration_seconds("a", "b").alias("d")).first().d
            assert got == seconds, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 1, 7),)], "d date")
    rows = df.select(
        timefns.iso_day_of_week("d").alias("dow"),
        timefns.day_name("d").alias("day"),
        timefns.month_name("d").alias("mon"),
        timefns.iso_week("d").alias("wk"),
        timefns.year_month("d").alias("ym"),
    ).collect()
    assert tuple(rows[0]) == (1, "Monday", "December", 1, "2024-12")
    assert tuple(rows[1]) == (7, "Sunday", "January", 1, "2024-01")


def test_strip_spaces_removes_unicode_separators_but_keeps_tabs(spark):
    # Values made up for the test: every kind of edge space, and a tab.
    values = ["　 6140.05 ", "\t5980.10 ", "  ", "  ", "a b", None, " x "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.clean_text("s")).collect()]
    assert got == ["6140.05", "\t5980.10", None, None, "a b", None, "x"]


def test_strip_is_idempotent(spark):
    df = spark.createDataFrame([("　 x  ",), (" y",)], "s string")
    once = df.select(text.clean_text("s").alias("s"))
    twice = once.select(text.clean_text("s").alias("s"))
    assert once.collect() == twice.collect()


def test_classify_prefix_is_case_sensitive(spark):
    df = spark.createDataFrame([("SYS001",), ("JC412",), ("jc412",), ("5980.10",), ("UNKNOWN",)], "s string")
    got = [r[0] for r in df.select(text.classify_prefix("s")).collect()]
    assert got == ["system", "jersey_city", "nyc", "nyc", "nyc"]


@pytest.mark.parametrize("value,want", [("202401", "202401"), ("2024-12", "202412"), ("202412", "202412")])
def test_parse_month_accepts_two_spellings(value, want):
    assert timefns.parse_month(value) == want


@pytest.mark.parametrize("value", ["2024-13", "202400", "2024/04", "24-04", "2024-1", "", " 2024-03 ", "2024-03-01"])
def test_parse_month_rejects_other_text(value):
    with pytest.raises(ValueError):
        timefns.parse_month(value)


def test_month_window_rolls_december_into_next_year(spark):
    df = spark.createDataFrame(
        [(_ts("2024-12-31 23:59:59.999"),), (_ts("2025-01-01 00:00:00.000"),), (None,)], "t timestamp_ntz"
    )
    got = [r[0] for r in df.select(timefns.in_month("t", "2024-12")).collect()]
    assert got == [True, False, False]


def test_parse_timestamp_rejects_impossible_values(spark):
    texts = ["2024-02-29 10:00:00", "2024-02-30 10:00:00", "2024-01-01 25:00:00", "2024-01-01 10:00:00.5", "started_at", "2024-1-01 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(timefns.parse_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 10, 0) and got[3] == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert got[1] is None and got[2] is None and got[4] is None and got[5] is None and got[6] is None


def test_minutes_round_half_away_and_mean_is_exact(spark):
    df = spark.createDataFrame([(100,), (86401,), (None,)], "s bigint")
    got = [r[0] for r in df.select(arith.round2(arith.minutes("s"))).collect()]
    assert got == [1.67, 1440.02, None]
    # 10.0 and 10.25 average to 10.125, a half that rounds up.
    means = spark.createDataFrame([(2025, 2), (0, 0), (1001, 1)], "s bigint, k bigint")
    got = [r[0] for r in means.select(arith.rounded_mean("s", "k")).collect()]
    assert got == [10.13, None, 10.01]


def test_validity_is_null_for_null_durations(spark):
    df = spark.createDataFrame([(86400,), (86401,), (0,), (None,)], "s bigint")
    got = [r[0] for r in df.select(arith.is_valid("s")).collect()]
    assert got == [True, False, False, None]


def test_durations_match_naive_datetime_arithmetic(spark):
    import random

    # Made-up wall-clock pairs, many of them around the spring-forward night.
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 10, 1, 0, 0)
    pairs = []
    for _ in range(3000):
        start = base + dt.timedelta(microseconds=rng.randrange(-3 * 86400 * 10**6, 3 * 86400 * 10**6)) // 1000 * 1000
        end = start + dt.timedelta(microseconds=rng.randrange(-7200 * 10**6, 2 * 86400 * 10**6)) // 1000 * 1000
        pairs.append((start, end))
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(timefns.duration_seconds("a", "b").alias("d")).collect()]
    want = [int((b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds()) for a, b in pairs]
    assert got == want
