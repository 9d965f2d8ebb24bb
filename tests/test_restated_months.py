"""Landing versions, header checks and restated months, on made-up trips."""

from collections import Counter

import pytest

from tripmart import schemas
from tripmart.plans import jobs
from tripmart.sources import landing, publish

HEADER = ",".join(schemas.TRIP_COLUMNS)


def trip(ride, month, name="A"):
    start = f"2024-{month:02}-05"
    return f'"{ride}","classic_bike",{start} 08:00:00,{start} 08:10:00,"{name}","1",,,40.5,-74,,,"member"'


def lines(spark, members):
    rows = [(f"2024{m:02}-trips.zip", name, i, text) for (m, name), part in members.items() for i, text in enumerate(part, 1)]
    return spark.createDataFrame(rows, schemas.CSV_LINES)


def rides(df):
    return sorted((r.ride_id, r.partition_month) for r in df.collect())


def test_a_version_stays_as_it_was(spark, workdir, monkeypatch):
    first = lines(spark, {(1, "a.csv"): [HEADER, trip("r1", 1)], (2, "a.csv"): [HEADER, trip("r2", 2)]})
    jobs.land_csv_months(first, workdir)
    version, reader = landing.current_version(spark, workdir), landing.read_landing(spark, workdir)
    second = lines(spark, {(1, "a.csv"): [HEADER, trip("r3", 1), trip("r4", 1)]})

    def stopped(*args):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(publish, "publish_months", stopped)
        with pytest.raises(RuntimeError):
            jobs.land_csv_months(second, workdir)
    assert rides(landing.read_landing(spark, workdir)) == [("r1", "202401"), ("r2", "202402")]
    jobs.land_csv_months(second, workdir)
    assert rides(landing.read_landing(spark, workdir)) == [("r2", "202402"), ("r3", "202401"), ("r4", "202401")]
    assert rides(landing.read_landing(spark, workdir, "2024-01")) == [("r3", "202401"), ("r4", "202401")]
    for old in (reader, landing.read_version(spark, workdir, version)):
        assert rides(old) == [("r1", "202401"), ("r2", "202402")]


def test_headers_must_name_the_trip_columns(spark, workdir):
    given = lines(
        spark,
        {
            (1, "a.csv"): ["﻿" + HEADER + "\r", trip("r1", 1) + "\r"],
            (2, "a.csv"): [HEADER, trip("r2", 2)],
            (2, "b.csv"): [HEADER.replace("ride_id", "trip_id")],
            (3, "a.csv"): [HEADER + ",extra", trip("r3", 3) + ","],
            (4, "a.csv"): [HEADER.replace("end_lng", "end_lat"), trip("r4", 4)],
            (5, "a.csv"): [",".join(f'"{c}"' for c in schemas.TRIP_COLUMNS), trip("r5", 5)],
            (6, "a.csv"): [HEADER.split(",", 1)[1], trip("r6", 6).split(",", 1)[1]],
        },
    )
    report = {r.month[4:]: r.status for r in jobs.land_csv_months(given, workdir).collect()}
    assert report == {"01": "landed", "05": "landed"} | dict.fromkeys(("02", "03", "04", "06"), "wrong_header")
    assert rides(landing.read_landing(spark, workdir)) == [("r1", "202401"), ("r5", "202405")]


def test_restating_lists_what_changes(spark, workdir):
    old = {(1, "a.csv"): [HEADER, trip("r1", 1), trip("r1", 1), trip("r1", 1), trip("r2", 1)], (2, "a.csv"): [HEADER, trip("r3", 2)]}
    jobs.land_csv_months(lines(spark, old), workdir)
    new = {
        (1, "a.csv"): [HEADER, trip("r1", 1), trip("r2", 1, "B"), trip("r2", 1, "B"), trip("off", 3)],
        (2, "a.csv"): [HEADER.replace("ride_id", "trip_id"), trip("r9", 2)],
        (3, "a.csv"): [HEADER, trip("r5", 3)],
    }
    report, changes = jobs.restate_months(lines(spark, new), workdir)
    assert {(r.month, r.status) for r in report.collect()} == {("202401", "landed"), ("202402", "wrong_header"), ("202403", "landed")}
    assert changes.columns == [*schemas.LANDED_COLUMNS, "change"]
    assert Counter((r.ride_id, r.start_station_name, r.change) for r in changes.collect()) == {
        ("r1", "A", "removed"): 2,
        ("r2", "A", "removed"): 1,
        ("r2", "B", "added"): 2,
        ("r5", "A", "added"): 1,
    }
    assert jobs.restate_months(lines(spark, new), workdir)[1].collect() == []
    assert ("r3", "202402") in rides(landing.read_landing(spark, workdir))
