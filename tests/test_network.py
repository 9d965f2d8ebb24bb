"""Network reports and trip screening on small hand-worked cases (all rows are made up)."""

import datetime as dt

import numpy as np

from golden import records
from tripmart.operators import landing_ops
from tripmart.plans import jobs, models, network
from tripmart.plans import queries as q
from tripmart.sources import publish


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def trip(ride, start, end, a="A", b="B", bike="classic_bike", rider="member", where=(40.0, -74.0, 40.0, -74.0)):
    return (ride, bike, start and at(start), end and at(end), a, a, b, b, where, rider)


def landed(spark, rows):
    return landing_ops.land_all_rows(
        records(spark, []).unionByName(
            spark.createDataFrame([(*r[:8], *r[8], r[9], "202403") for r in rows], records(spark, []).schema)
        )
    )


def fact(spark, rows):
    return models.fct_trips(models.stg_trips(landed(spark, rows)))


def test_routes_know_their_way_back(spark):
    rows = [
        trip("1", "01 08:00", "01 08:10"),
        trip("2", "01 09:00", "01 09:20", rider="casual"),
        trip("3", "01 10:00", "01 10:05", a="B", b="A"),
        trip("4", "01 10:00", "01 10:07", b="A"),
        trip("5", "01 10:00", "01 10:00", b=None),
    ]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in network.route_summary(fact(spark, rows)).collect()}
    assert got == {
        ("A", "B"): (2, 1, 1, 15.0),
        ("B", "A"): (1, 2, 1, 5.0),
        ("A", "A"): (1, 1, 1, 7.0),
        ("A", "UNKNOWN"): (1, 0, 1, None),
    }


def test_bikes_in_use_counts_rides_not_rows(spark):
    rows = [
        trip("1", "10 01:30", "10 03:30"),
        trip("1", "10 01:30", "10 03:30"),
        trip("1", "10 01:30", "10 03:45"),
        trip("2", "10 03:45", "10 04:00"),
        trip("3", "10 03:00", "10 03:15"),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in network.bikes_in_use(fact(spark, rows)).orderBy("hour_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(at("10 01:00"), 1, 0.5), (at("10 02:00"), 1, 1.0), (at("10 03:00"), 2, 1.25)]


def test_weather_fit_equals_least_squares(spark):
    rows, weather, x, y = [], [], [], []
    for day in range(1, 9):
        n, temp, rain = day % 4 + (day > 5), 10 * day, (day * 7) % 5
        rows += [trip(f"{day}-{i}", f"{day:02} 08:00", f"{day:02} 08:10") for i in range(n)]
        readings = [("TMAX", temp, None), ("TMAX", 9999, "X"), ("PRCP", rain, None), ("PRCP", -9999, None), ("SNOW", 0, None)]
        if day != 3:
            weather += [("W", at(f"{day:02}").date(), *r) for r in readings] * 2
            x.append((1, temp / 10, rain / 10, 0))
            y.append(n)
    schema = "weather_station string, observed_on date, element string, value long, quality_flag string"
    # Day 4 has no trips in this list: 4 % 4 is 0.
    out, fit = network.weather_demand(fact(spark, rows), spark.createDataFrame(weather, schema))
    got = out.orderBy("trip_date").collect()
    want = np.array(x) @ np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]
    assert [r.trips for r in got] == [1, 2, 3, 0, 1, 3, 4, 1]
    assert got[2].expected_trips is None and got[2].max_temp_c is None
    np.testing.assert_allclose([r.expected_trips for r in got if r.expected_trips is not None], want, atol=1e-9)
    assert abs(fit.explained - np.var(want) / np.var(y)) < 1e-9


def test_dock_versions_meet_the_trips_of_their_time(spark):
    feed = [
        ("A", "A", 40.0, -74.0, at("01")),
        ("A", "A", 40.0, -74.0, at("02")),
        ("A", "Elm", 40.001, -74.0, at("05")),
        ("A", "Elm", 40.001, -74.0, at("05")),
        ("Z", "Zoo", 41.0, -74.0, at("01")),
    ]
    rows = [trip("1", "02 08:00", "02 08:10"), trip("2", "04 23:59", "05 00:00", b="A"), trip("3", "06 08:00", None)]
    docks = spark.createDataFrame(feed, "station_id string, name string, lat double, lng double, valid_from timestamp_ntz")
    got = network.dock_history_audit(models.stg_trips(landed(spark, rows)), docks).orderBy("station_id", "valid_from").collect()
    assert [(r.name, r.valid_from, r.valid_to, r.observation_count, r.same_name_count, r.offset_m) for r in got] == [
        ("A", at("01"), at("05"), 2, 2, 0),
        ("Elm", at("05"), None, 2, 0, 111),
        ("Zoo", at("01"), None, 0, 0, None),
    ]


def test_screened_trips_pass_every_test(spark, workdir):
    nowhere = (None, None, None, None)
    rows = [
        trip("ok", "01 08:00", "01 08:10"),
        trip("ok", "01 08:00", "01 08:10"),
        trip("ok", "01 08:00", "01 08:05"),
        trip("open", "01 08:00", None),
        trip("odd", "01 08:00", "01 08:10", bike="docked_bike"),
        trip("taken", "01 08:00", "01 08:10", a=" UNKNOWN "),
        trip("lost", "01 08:00", "01 08:10", a="C", b="D", where=(None, None, 40.0, -74.0)),
        trip("then lost", "01 08:00", "01 08:10", a="A", b="D", where=nowhere),
    ]
    quarantined, results = jobs.publish_clean_marts(landed(spark, rows), workdir)
    assert sorted((r.ride_id, r.reason) for r in quarantined.collect()) == [
        ("lost", "unlocated_station"),
        ("odd", "unexpected_type"),
        ("ok", "superseded"),
        ("ok", "superseded"),
        ("open", "missing_end_time"),
        ("taken", "reserved_station"),
        ("then lost", "unlocated_station"),
    ]
    assert all(r.passed for r in results.collect())
    kept = publish.read_published(spark, workdir, "fct_trips").collect()
    assert [(r.ride_id, r.duration_minutes) for r in kept] == [("ok", 10.0)]


def test_reports_add_up_on_whole_tables(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    trips = q.fct_trips(spark, source).count()
    assert q.route_summary(spark, source).agg({"trips": "sum"}).first()[0] == trips
    weather = q.weather_demand(spark, source).where("expected_trips is not null").toPandas()
    assert abs(weather.trips.sum() - weather.expected_trips.sum()) < 1e-6 * trips
    assert q.bikes_in_use(spark, source).where("not (0 < mean_bikes and mean_bikes <= peak_bikes)").isEmpty()
    for query in (q.publish_clean_marts, q.dock_history_audit):
        assert query(spark, source).count() > 0
