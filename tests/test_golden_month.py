"""The eight-trip month through landing, staging, the marts and the tests."""

import datetime as dt

import pytest

from golden import records
from tripmart.operators import landing_ops
from tripmart.plans import jobs, models, quality
from tripmart.sources import publish


@pytest.fixture(scope="module")
def built(spark):
    landed = landing_ops.land_all_rows(records(spark))
    return models.build_models(landed) | {"landed": landed}


def test_landing_keeps_the_six_trips_of_the_month(built):
    rides = sorted(r.ride_id for r in built["landed"].collect())
    assert rides == ["r1", "r2", "r3", "r4", "r5", "r6"]


def test_fact_rows(built):
    got = {r.ride_id: r for r in built["fct_trips"].collect()}
    want = {
        "r1": ("5980.10", "JC009", 600, 10.0, "Friday", True, False),
        "r2": ("5980.10", "5980.10", 630, 10.5, "Friday", True, True),
        "r3": ("JC009", "5980.10", 86400, 1440.0, "Sunday", True, False),
        "r4": ("JC009", "UNKNOWN", 86401, 1440.02, "Sunday", False, False),
        "r5": ("UNKNOWN", "SYS033", 0, 0.0, "Sunday", False, False),
        "r6": ("6173.08_Pillar", "5980.10", 100, 1.67, "Wednesday", True, False),
    }
    for ride, (sk, ek, secs, mins, day, valid, rt) in want.items():
        r = got[ride]
        assert (r.start_station_key, r.end_station_key) == (sk, ek)
        assert r.duration_seconds == secs and r.duration_minutes == pytest.approx(mins)
        assert (r.day_name, r.is_valid_duration, r.is_round_trip) == (day, valid, rt)
    assert got["r6"].trip_date == dt.date(2024, 1, 31) and got["r6"].start_hour == 23
    assert got["r3"].is_weekend and not got["r1"].is_weekend


def test_station_dimension(built):
    got = {r.station_id: r for r in built["dim_station"].collect()}
    want = {
        "5980.10": ("Alpha", 40.72, -74.0, 5, "nyc"),
        "JC009": ("Beta", 40.61, -74.0, 2, "jersey_city"),
        "SYS033": ("Depot", 40.50, -74.0, 1, "system"),
        "6173.08_Pillar": ("Pillar", 40.80, -74.0, 1, "nyc"),
        "UNKNOWN": ("Unknown", None, None, 0, "unknown"),
    }
    assert set(got) == set(want)
    for sid, (name, lat, lng, n, group) in want.items():
        r = got[sid]
        assert (r.station_name, r.observation_count, r.station_group) == (name, n, group)
        if lat is None:
            assert r.latitude is None and r.longitude is None
        else:
            assert r.latitude == pytest.approx(lat) and r.longitude == pytest.approx(lng)


def test_observations_count_every_endpoint_with_an_id(built):
    obs = built["int_station_observations"].collect()
    assert len(obs) == 10
    assert sum(1 for o in obs if o.lat is not None and o.lng is not None) == 9


def test_calendar_spans_first_to_last_trip_date(built):
    days = sorted(r.date_day for r in built["dim_date"].collect())
    assert len(days) == 27 and days[0] == dt.date(2024, 1, 5) and days[-1] == dt.date(2024, 1, 31)


def test_daily_station_table(built):
    got = {(r.station_key, r.trip_date.day): r for r in built["agg_daily_station"].collect()}
    want = {
        ("5980.10", 5): (2, 1, -1, 10.25, 1, 1, 1),
        ("JC009", 5): (0, 1, 1, None, 0, 0, 0),
        ("5980.10", 7): (0, 1, 1, None, 0, 0, 0),
        ("JC009", 7): (2, 0, -2, 1440.0, 1, 1, 1),
        ("SYS033", 7): (0, 1, 1, None, 0, 0, 0),
        ("UNKNOWN", 7): (1, 1, 0, None, 1, 0, 1),
        ("5980.10", 31): (0, 1, 1, None, 0, 0, 0),
        ("6173.08_Pillar", 31): (1, 0, -1, 1.67, 1, 0, 0),
    }
    assert set(got) == set(want)
    for key, (s, e, net, avg, m, c, el) in want.items():
        r = got[key]
        assert (r.trips_started, r.trips_ended, r.net_flow) == (s, e, net)
        assert (r.member_trips, r.casual_trips, r.electric_trips) == (m, c, el)
        assert r.avg_duration_minutes == (None if avg is None else pytest.approx(avg))
    assert got[("UNKNOWN", 7)].station_name == "Unknown"


def test_all_39_tests_pass(spark, built, workdir):
    results = jobs.check_marts(
        jobs.write_marts(spark, built["landed"], workdir, publish.new_run_id())
    ).collect()
    assert len(results) == 39
    assert [r.test_name for r in results if not r.passed] == []
    assert quality.all_passed(spark.createDataFrame(results))
