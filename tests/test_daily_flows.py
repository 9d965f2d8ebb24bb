"""Daily flows, their joins and the calendar against hand-worked results of the made-up month."""

import datetime as dt

import pytest

from golden import record_tuples
from tripmart import schemas
from tripmart.operators import aggregates, cleaning, joins, landing_ops
from tripmart.plans import analytics, models


def day(d):
    return dt.date(2024, 1, d)


@pytest.fixture(scope="module")
def built(spark):
    records = spark.createDataFrame(record_tuples(), schemas.TRIP_RECORDS)
    return models.build_models(landing_ops.land_all_rows(records))


def found(df, *columns):
    return {(r.station_key, r.trip_date): tuple(r[c] for c in columns) for r in df.collect()}


# Of r3 and r4, one lasts a whole day and the other a second more, which is too long to count.
DEPARTURES = {
    ("5980.10", day(5)): (2, 1, 1, 1, 10.25),
    ("JC009", day(7)): (2, 1, 1, 1, 1440.0),
    ("UNKNOWN", day(7)): (1, 1, 0, 1, None),
    ("6173.08_Pillar", day(31)): (1, 1, 0, 0, 1.67),
}
ARRIVALS = {
    ("JC009", day(5)): 1,
    ("5980.10", day(5)): 1,
    ("5980.10", day(7)): 1,
    ("UNKNOWN", day(7)): 1,
    ("SYS033", day(7)): 1,
    ("5980.10", day(31)): 1,
}


def test_departures_and_their_mean(built):
    fct = built["fct_trips"]
    counts = found(aggregates.daily_departures(fct), "trips_started", "member_trips", "casual_trips", "electric_trips")
    assert counts == {k: v[:4] for k, v in DEPARTURES.items()}
    means = found(aggregates.avg_valid_duration(fct), "avg_duration_minutes")
    assert {k: v[0] for k, v in means.items()} == {k: v[4] for k, v in DEPARTURES.items()}


def test_arrivals_count_on_the_day_of_the_start(built):
    assert {k: v[0] for k, v in found(aggregates.daily_arrivals(built["fct_trips"]), "trips_ended").items()} == ARRIVALS


def test_flows_are_merged_and_filled(built):
    fct = built["fct_trips"]
    merged = joins.merge_flows(aggregates.daily_departures(fct), aggregates.daily_arrivals(fct))
    keys = DEPARTURES.keys() | ARRIVALS.keys()
    assert found(merged, "trips_started", "trips_ended") == {k: (DEPARTURES.get(k, [None])[0], ARRIVALS.get(k)) for k in keys}
    net = {k: (ARRIVALS.get(k, 0) - DEPARTURES.get(k, [0])[0],) for k in keys}
    assert found(cleaning.net_flow(merged), "net_flow") == net
    assert found(built["agg_daily_station"], "net_flow") == net


def test_months_and_running_sums_of_stations(built):
    agg = built["agg_daily_station"]
    month = {r.station_key: r.asDict() for r in analytics.station_month_flow(agg, built["dim_date"]).collect()}
    assert (month["5980.10"]["trips_started"], month["5980.10"]["trips_ended"], month["5980.10"]["net_flow"]) == (2, 3, 1)
    need = sorted((r.trip_date, r) for r in analytics.station_rebalancing_need(agg).where("station_key = '5980.10'").collect())
    assert [d for d, _ in need] == [day(5), day(7), day(31)]
    assert [(r.running_net_flow, r.peak_surplus, r.peak_deficit) for _, r in need] == [(-1, -1, -1), (0, 0, -1), (1, 1, -1)]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_the_calendar_is_the_same_in_every_zone(spark, built, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = sorted(built["dim_date"].collect(), key=lambda r: r.date_day)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.date_day for r in days] == [day(d) for d in range(5, 32)]
    friday, sunday = days[0].asDict(), days[2].asDict()
    assert {friday["day_name"], sunday["day_name"]} == {"Friday", "Sunday"}
    assert (friday["iso_day_of_week"], friday["is_weekend"], sunday["iso_day_of_week"], sunday["is_weekend"]) == (5, False, 7, True)
    assert {r.year_month for r in days} == {"2024-01"}
