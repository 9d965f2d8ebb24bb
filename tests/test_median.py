"""Exact medians against numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.operators import aggregates


def _data(seed=7):
    """Made-up station positions for the tests, drawn at random."""
    rng = np.random.default_rng(seed)
    rows = []
    # One hot station with a third of the rows, many small ones, an outlier,
    # repeated values and a single-observation station.
    for i in range(3000):
        rows.append(("hub", float(rng.normal(40.7, 0.001)), float(rng.normal(-74.0, 0.001))))
    for s in range(40):
        for i in range(int(rng.integers(1, 120))):
            rows.append((f"s{s}", float(np.round(rng.normal(40.6 + s / 100, 0.002), 5)), -73.9 - s / 100))
    rows.append(("hub", 89.0, 179.0))
    rows += [("rep", 1.0, 2.0)] * 5 + [("rep", 3.0, 4.0)] * 4
    rows.append(("one", 40.5, -74.1))
    return rows


def _expected(rows):
    out = {}
    for key in {r[0] for r in rows}:
        lat = [r[1] for r in rows if r[0] == key]
        lng = [r[2] for r in rows if r[0] == key]
        out[key] = (float(np.median(lat)), float(np.median(lng)), len(lat))
    return out


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_median_position_matches_numpy(spark, reuse):
    rows = _data()
    df = spark.createDataFrame(rows, "station_id string, lat double, lng double").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {r.station_id: (r.latitude, r.longitude, r.observation_count)
               for r in aggregates.median_position(df).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = _expected(rows)
    assert set(got) == set(want)
    for k, (lat, lng, n) in want.items():
        assert got[k][0] == pytest.approx(lat, abs=1e-12)
        assert got[k][1] == pytest.approx(lng, abs=1e-12)
        assert got[k][2] == n


@pytest.mark.parametrize("scale", [1e-9, 1.0, 1e12])
def test_medians_of_any_values(spark, scale):
    # Made-up values: both signs, zeros, repeats, whole and tiny numbers, and infinities.
    rng = np.random.default_rng(int(np.log10(scale)) + 20)
    rows = [(k, float(v)) for k in range(60) for v in np.round(rng.normal(0, 3, rng.integers(1, 40)), k % 4) * scale]
    rows += [(60, float("inf")), (60, 1.0), (60, 2.0), (61, float("-inf")), (62, 0.0), (62, -0.0), (63, None)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(5)
    got = {r.k: (r.v, r.n) for r in aggregates.exact_median(df, ["k"], "v").collect()}
    for k in range(63):
        values = sorted(v for key, v in rows if key == k)
        low, high = values[(len(values) - 1) // 2], values[len(values) // 2]
        assert got[k][1] == len(values)
        assert got[k][0] == pytest.approx(low if low == high else (low + high) / 2, rel=1e-12)
    assert 63 not in got


def test_a_median_runs_nothing_before_it_is_asked_for(spark):
    started = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("median-plan", "")
    try:
        aggregates.median_position(spark.range(9).selectExpr("id station_id", "double(id) lat", "double(id) lng"))
        assert list(started.getJobIdsForGroup("median-plan")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_hub_of_many_values_is_exact_without_shuffle_reuse(spark):
    # Made-up positions: one station with 300,000 distinct values, in no order.
    n = 300_000
    at = (F.col("id") * 7919) % n
    df = spark.range(n).select(F.lit("hub").alias("station_id"), at.cast("double").alias("lat"), (-at).cast("double").alias("lng"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = [tuple(r) for r in aggregates.median_position(df).collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == [("hub", (n - 1) / 2, -(n - 1) / 2, n)]


def test_modal_name_prefers_count_then_lowest_name(spark):
    # Made-up observations: a tie, a case difference and an all-null station.
    rows = [("a", "Beta"), ("a", "Alpha"), ("b", "Zed"), ("b", "zed"), ("b", "zed"), ("c", None), ("c", None),
            ("d", None), ("d", None), ("d", "Only")]
    df = spark.createDataFrame(rows, "station_id string, station_name string")
    got = {r.station_id: r.station_name for r in aggregates.modal_name(df).collect()}
    assert got == {"a": "Alpha", "b": "zed", "c": None, "d": "Only"}


def test_approx_median_is_within_the_rank_bound(spark):
    rows = _data(11)
    df = spark.createDataFrame(rows, "station_id string, lat double, lng double")
    got = {r.station_id: r for r in aggregates.approx_median_position(df).collect()}
    for key in {r[0] for r in rows}:
        lat = sorted(r[1] for r in rows if r[0] == key)
        n = len(lat)
        lo, hi = np.searchsorted(lat, got[key].latitude, "left"), np.searchsorted(lat, got[key].latitude, "right")
        assert got[key].observation_count == n
        assert lo - n / 100 - 1 <= n / 2 <= hi + n / 100 + 1


def test_a_null_key_has_a_median_too(spark):
    rows = [(None, float(i), float(-i)) for i in range(50)] + [("a", 1.0, 2.0), ("a", 3.0, 4.0)]
    df = spark.createDataFrame(rows, "station_id string, lat double, lng double")
    got = {r.station_id: (r.latitude, r.longitude, r.observation_count)
           for r in aggregates.median_position(df).collect()}
    assert got == {None: (24.5, -24.5, 50), "a": (2.0, 3.0, 2)}
