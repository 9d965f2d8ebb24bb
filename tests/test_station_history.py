"""Station versions from monthly snapshots, checked against a hand-made history."""

from tripmart.plans import analytics

SNAPSHOT = (
    "station_id string, partition_month string, station_name string, latitude double, "
    "longitude double, observation_count bigint, station_group string"
)


def test_versions_start_on_rename_or_move(spark):
    # Made-up monthly snapshots: a 10 m drift, a rename, then a 500 m move.
    rows = [
        ("A", "202401", "Elm St", 40.70000, -74.0, 10, "nyc"),
        ("A", "202402", "Elm St", 40.70009, -74.0, 12, "nyc"),
        ("A", "202403", "Elm Street", 40.70009, -74.0, 8, "nyc"),
        ("A", "202404", "Elm Street", 40.70459, -74.0, 5, "nyc"),
        ("A", "202405", "Elm Street", 40.70460, -74.0, 7, "nyc"),
        ("JC1", "202402", None, 40.6, -74.1, 3, "jersey_city"),
    ]
    snaps = spark.createDataFrame(rows, SNAPSHOT)
    got = sorted(
        (r.station_id, r.version, r.station_name, r.valid_from, r.valid_to, r.months_observed, r.observation_count, r.is_current)
        for r in analytics.station_history(snaps).collect()
    )
    assert got == [
        ("A", 1, "Elm St", "202401", "202403", 2, 22, False),
        ("A", 2, "Elm Street", "202403", "202404", 1, 8, False),
        ("A", 3, "Elm Street", "202404", None, 2, 12, True),
        ("JC1", 1, None, "202402", None, 1, 3, True),
    ]


def test_slow_moves_add_up(spark):
    # Made-up monthly snapshots: a dock that moves 89 m every month.
    rows = [("A", f"20240{m}", "Elm St", 40.7 + 0.0008 * m, -74.0, 1, "nyc") for m in range(1, 7)]
    got = analytics.station_history(spark.createDataFrame(rows, SNAPSHOT)).orderBy("version")
    assert [r.valid_from for r in got.collect()] == ["202401", "202403", "202405"]


def test_history_from_the_tables_has_one_current_version_per_station(spark, data_dir):
    from tripmart.plans import queries as q

    hist = q.station_history(spark, f"{data_dir}/sf0.001")
    rows = hist.collect()
    current = {}
    for r in rows:
        current[r.station_id] = current.get(r.station_id, 0) + int(r.is_current)
    assert rows and all(v == 1 for v in current.values())
