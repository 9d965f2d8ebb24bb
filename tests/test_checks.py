"""Each data test on clean input (empty) and on an injected fault (not empty)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import ROWS, records
from tripmart.operators import landing_ops
from tripmart.plans import models, quality


def _models(spark, rows=ROWS):
    landed = landing_ops.land_all_rows(records(spark, rows))
    return models.build_models(landed) | {"landed": landed}


def _replace(rows, ride, **changes):
    fields = ["ride", "bike", "start", "end", "sname", "sid", "ename", "eid", "coords", "rider"]
    out = []
    for r in rows:
        d = dict(zip(fields, r))
        if d["ride"] == ride:
            d.update(changes)
        out.append(tuple(d[f] for f in fields))
    return out


@pytest.fixture(scope="module")
def clean(spark):
    return _models(spark)


def test_not_null_finds_a_missing_end_time(spark, clean):
    assert quality.check_not_null(clean["stg_trips"], "ended_at").count() == 0
    faulty = clean["stg_trips"].withColumn(
        "ended_at", F.when(F.col("ride_id") == "r1", F.lit(None)).otherwise(F.col("ended_at"))
    )
    assert [r.ride_id for r in quality.check_not_null(faulty, "ended_at").collect()] == ["r1"]


def test_not_null_honours_a_row_filter(clean):
    scope = F.col("station_id") != "UNKNOWN"
    assert quality.check_not_null(clean["dim_station"], "latitude", scope).count() == 0
    assert quality.check_not_null(clean["dim_station"], "latitude").count() == 1


def test_unique_reports_a_repeated_ride(spark, clean):
    assert quality.check_unique(clean["landed"], "ride_id").count() == 0
    m = _models(spark, ROWS + [ROWS[0]])
    assert [tuple(r) for r in quality.check_unique(m["landed"], "ride_id").collect()] == [("r1", 2)]


def test_accepted_values_reports_an_unknown_bike(spark, clean):
    assert quality.check_accepted_values(clean["stg_trips"], "bike_type", quality.BIKE_TYPES).count() == 0
    m = _models(spark, _replace(ROWS, "r1", bike="docked_bike"))
    got = quality.check_accepted_values(m["stg_trips"], "bike_type", quality.BIKE_TYPES).collect()
    assert [tuple(r) for r in got] == [("docked_bike", 1)]


def test_relationships_find_a_station_seen_only_without_coordinates(spark, clean):
    fct, dim = clean["fct_trips"], clean["dim_station"]
    assert quality.check_relationships(fct, "end_station_key", dim, "station_id").count() == 0
    m = _models(spark, _replace(ROWS, "r5", coords=(None, None, None, None)))
    got = quality.check_relationships(
        m["fct_trips"], "end_station_key", m["dim_station"], "station_id", keep=("ride_id",)
    ).collect()
    assert [tuple(r) for r in got] == [("r5", "SYS033")]


def test_unique_combination_reports_a_repeated_daily_row(clean):
    agg = clean["agg_daily_station"]
    assert quality.check_unique_combination(agg, ["station_key", "trip_date"]).count() == 0
    doubled = agg.unionByName(agg.where(F.col("station_key") == "SYS033"))
    got = quality.check_unique_combination(doubled, ["station_key", "trip_date"]).collect()
    assert [(r.station_key, r.n) for r in got] == [("SYS033", 2)]


def test_row_reconciliation_reports_a_dropped_trip(clean):
    assert quality.check_row_reconciliation(clean["landed"], clean["fct_trips"]).count() == 0
    fct = clean["fct_trips"].where(F.col("ride_id") != "r6")
    assert [tuple(r) for r in quality.check_row_reconciliation(clean["landed"], fct).collect()] == [(6, 5, -1)]


def test_aggregate_totals_report_a_dropped_daily_row(spark, clean):
    assert quality.check_aggregate_totals(clean["agg_daily_station"], clean["fct_trips"]).count() == 0
    agg = clean["agg_daily_station"].where(F.col("station_key") != "UNKNOWN")
    assert [tuple(r) for r in quality.check_aggregate_totals(agg, clean["fct_trips"]).collect()] == [(5, 6, -1)]
    empty = clean["agg_daily_station"].limit(0)
    assert [tuple(r) for r in quality.check_aggregate_totals(empty, clean["fct_trips"]).collect()] == [(0, 6, -6)]


def test_date_coverage_reports_a_missing_day(clean):
    assert quality.check_date_coverage(clean["fct_trips"], clean["dim_date"]).count() == 0
    cal = clean["dim_date"].where(F.col("date_day") != dt.date(2024, 1, 7))
    got = sorted(tuple(r) for r in quality.check_date_coverage(clean["fct_trips"], cal).collect())
    assert got == [(dt.date(2024, 1, 6), "gap in spine"), (dt.date(2024, 1, 7), "missing from dim_date")]


def test_date_gaps_count_every_repeated_day(clean):
    cal = clean["dim_date"]
    doubled = cal.unionByName(cal.where(F.col("date_day") == dt.date(2024, 1, 10)))
    tripled = doubled.unionByName(cal.where(F.col("date_day") == dt.date(2024, 1, 10)))
    from tripmart.operators import windows

    got = [tuple(r) for r in windows.find_date_gaps(tripled).collect()]
    assert got == [(dt.date(2024, 1, 10), "gap in spine")] * 2
    last = cal.where(F.col("date_day") == dt.date(2024, 1, 31))
    assert windows.find_date_gaps(cal.unionByName(last)).count() == 1


def test_flag_consistency_reports_an_inverted_flag(clean):
    stg, fct = clean["stg_trips"], clean["fct_trips"]
    assert quality.check_flag_consistency(stg, fct).count() == 0
    flipped = stg.withColumn("is_missing_end_station", ~F.col("is_missing_end_station"))
    got = [tuple(r) for r in quality.check_flag_consistency(flipped, fct).collect()]
    assert got == [("end flag disagrees with station id", 6)]


def test_daily_flow_balance(clean):
    agg = clean["agg_daily_station"]
    assert quality.check_daily_flow_balance(agg).count() == 0
    skewed = agg.withColumn("net_flow", F.when(F.col("station_key") == "SYS033", 5).otherwise(F.col("net_flow")))
    got = [tuple(r) for r in quality.check_daily_flow_balance(skewed).collect()]
    assert got == [(dt.date(2024, 1, 7), 4)]


def test_station_name_collisions(clean):
    got = [tuple(r) for r in quality.check_station_name_collisions(clean["int_station_observations"]).collect()]
    assert got == []
    obs = clean["int_station_observations"].unionByName(
        clean["int_station_observations"].where(F.col("station_id") == "SYS033").withColumn("station_id", F.lit("SYS034"))
    )
    assert [tuple(r) for r in quality.check_station_name_collisions(obs).collect()] == [("Depot", 2)]


def test_suite_counts_failures_per_test(spark):
    m = _models(spark, ROWS + [ROWS[0]])
    results = {
        r.test_name: r.failures
        for r in quality.run_checks(
            m["landed"], m["stg_trips"], m["int_station_observations"], m["fct_trips"],
            m["dim_station"], m["dim_date"], m["agg_daily_station"],
        ).collect()
    }
    assert len(results) == 39
    failing = {k: v for k, v in results.items() if v}
    assert failing == {
        "unique:landing:ride_id": 1,
        "unique:stg_trips:ride_id": 1,
        "unique:fct_trips:ride_id": 1,
    }


def test_fused_suite_equals_one_query_per_test(spark, data_dir):
    from tripmart.plans import queries as q

    landed = q._landed(spark, f"{data_dir}/odd")
    m = models.build_models(landed)
    args = (landed, m["stg_trips"], m["int_station_observations"], m["fct_trips"],
            m["dim_station"], m["dim_date"], m["agg_daily_station"])
    fused = {r.test_name: r.failures for r in quality.run_checks(*args).collect()}
    single = {r.test_name: r.failures for r in quality.run_checks_per_test(*args).collect()}
    assert fused == single and len(fused) == 39 and any(fused.values())
