"""Landing partitions, reruns, the landing check, builds and refreshes."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from golden import ROWS, record_tuples, records
from tripmart import schemas
from tripmart.operators import landing_ops
from tripmart.plans import jobs, quality
from tripmart.sources import landing, publish


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_land_month_drops_off_month_rows_and_reports_counts(spark, workdir):
    audit = jobs.land_month(records(spark), workdir, "2024-01").collect()
    assert [tuple(r) for r in audit] == [("202401", 8, 6, 2)]
    landed = landing.read_landing(spark, workdir, "202401")
    assert landed.count() == 6
    assert {r.partition_month for r in landed.collect()} == {"202401"}
    assert dict(landed.dtypes)["partition_month"] == "string"


def test_rerun_replaces_only_its_month(spark, workdir):
    jan = records(spark)
    feb = spark.createDataFrame(
        [t[:-1] + ("202402",) for t in record_tuples()], schemas.TRIP_RECORDS
    )
    jobs.land_month(jan, workdir, "202401")
    jobs.land_month(feb, workdir, "202402")
    before = _rows(landing.read_landing(spark, workdir, "202402"))
    jobs.land_month(jan, workdir, "202401")
    jobs.land_month(jan, workdir, "202401")
    assert _rows(landing.read_landing(spark, workdir, "202402")) == before
    assert landing.read_landing(spark, workdir, "202401").count() == 6
    assert landing.read_landing(spark, workdir).count() == 6 + len(before)


def test_an_empty_month_replaces_a_stale_partition(spark, workdir):
    jobs.land_month(records(spark), workdir, "202401")
    empty = records(spark).where(F.lit(False))
    assert [tuple(r) for r in jobs.land_month(empty, workdir, "202401").collect()] == [("202401", 0, 0, 0)]
    assert landing.read_landing(spark, workdir, "202401").count() == 0


def test_months_outside_01_to_12_are_rejected(spark, workdir):
    with pytest.raises(ValueError):
        jobs.land_month(records(spark), workdir, "202413")


def test_land_all_months_clears_months_that_land_nothing(spark, workdir):
    # A made-up file month whose only row starts in another month.
    stray = record_tuples(ROWS[6:7], month="202403")
    df = spark.createDataFrame(record_tuples() + stray, schemas.TRIP_RECORDS)
    landing.write_month(landing_ops.land_rows(records(spark), "202401").withColumn("partition_month", F.lit("202403")), workdir, "202403")
    audit = {r.month: tuple(r)[1:] for r in jobs.land_all_months(df, workdir).collect()}
    assert audit == {"202401": (8, 6, 2), "202403": (1, 0, 1)}
    assert landing.read_landing(spark, workdir, "202403").count() == 0
    assert landing.read_landing(spark, workdir).count() == 6


def test_landed_partition_check(spark, workdir):
    missing = quality.check_landed_partition(spark, workdir, "202401").collect()[0]
    assert (missing.present, missing.rows, missing.passed) == (False, None, False)
    jobs.land_month(records(spark), workdir, "202401")
    ok = quality.check_landed_partition(spark, workdir, "202401").collect()[0]
    assert (ok.present, ok.rows, ok.rows_outside_month, ok.passed) == (True, 6, 0, True)
    untrimmed = landing_ops.tag_partition(landing_ops.month_file_rows(records(spark), "202401"), "202401")
    landing.write_month(untrimmed, workdir, "202401")
    bad = quality.check_landed_partition(spark, workdir, "202401").collect()[0]
    assert (bad.rows, bad.rows_outside_month, bad.passed) == (8, 2, False)
    landing.write_month(untrimmed.limit(0), workdir, "202401")
    empty = quality.check_landed_partition(spark, workdir, "202401").collect()[0]
    assert (empty.present, empty.rows, empty.passed) == (True, 0, False)


def test_build_publishes_only_when_every_test_passes(spark, workdir):
    land, marts = f"{workdir}/landing", f"{workdir}/marts"
    jobs.land_month(records(spark), land, "202401")
    first = jobs.build_marts(spark, land, marts).collect()
    assert all(r.passed for r in first) and len(first) == 39
    published = publish.published_run(spark, marts)
    fact = publish.read_published(spark, marts, "fct_trips")
    assert fact.count() == 6
    # A repeated ride makes the uniqueness tests fail: nothing is published.
    dup = spark.createDataFrame(record_tuples() + record_tuples(ROWS[:1]), schemas.TRIP_RECORDS)
    jobs.land_month(dup, land, "202401")
    second = jobs.build_marts(spark, land, marts).collect()
    assert not all(r.passed for r in second)
    assert publish.published_run(spark, marts) == published
    assert publish.read_published(spark, marts, "fct_trips").count() == 6


def test_refresh_stops_at_a_failed_landing_check(spark, workdir):
    land, marts = f"{workdir}/landing", f"{workdir}/marts"
    out = jobs.refresh_month(spark, records(spark).where(F.lit(False)), land, marts, "202401").collect()
    assert [tuple(r) for r in out] == [("landed_partition", 0, False)]
    assert publish.published_run(spark, marts) is None
    out = jobs.refresh_month(spark, records(spark), land, marts, "202401").collect()
    assert out[0].test_name == "landed_partition" and out[0].passed and len(out) == 40
    again = jobs.refresh_month(spark, records(spark), land, marts, "202401").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in out]


def test_materialize_view_and_table(spark, workdir):
    df = records(spark).select("ride_id", "file_month")
    view = publish.materialize(df, "trips", "view", "staging")
    assert view.count() == 8 and spark.table("staging__trips").count() == 8
    publish.materialize(df, "trips", "table", "marts", workdir)
    again = publish.materialize(df.limit(3), "trips", "table", "marts", workdir)
    assert again.count() == 3
    with pytest.raises(ValueError):
        publish.materialize(df, "trips", "table", "nowhere", workdir)


def test_incremental_fact_in_any_order_with_repeats(spark, workdir):
    jan = record_tuples()
    four_weeks = dt.timedelta(days=28)
    feb = [
        (f"f{t[0]}", t[1], t[2] + four_weeks, t[3] + four_weeks) + t[4:-1] + ("202402",)
        for t in record_tuples()
    ]
    landed = landing_ops.land_all_rows(spark.createDataFrame(jan + feb, schemas.TRIP_RECORDS))
    for order in (["202402", "202401", "202402"], ["202401"]):
        root = f"{workdir}/fact-{len(order)}"
        for m in order:
            out = jobs.update_fact_months(landed, root, [m])
        months = sorted(set(order))
        assert sorted(r.partition_month for r in out.select("partition_month").distinct().collect()) == months
        want = landed.where(F.col("partition_month").isin(months)).count()
        assert out.count() == want


def test_replay_is_idempotent_and_reports_outcomes(spark, workdir):
    # A made-up request log: a retry logged twice, a padded key, a bad month, a month with no file.
    reqs = spark.createDataFrame(
        [
            (1, pd.Timestamp("2024-02-05 06:00").to_pydatetime(), "2024-01-01", "schedule"),
            (2, pd.Timestamp("2024-02-06 06:00").to_pydatetime(), "2024-01", "retry"),
            (2, pd.Timestamp("2024-02-06 06:00").to_pydatetime(), "2024-01", "retry"),
            (3, pd.Timestamp("2024-02-07 06:00").to_pydatetime(), " 2024-01 ", "manual"),
            (4, pd.Timestamp("2024-02-08 06:00").to_pydatetime(), "2024-13", "manual"),
            (5, pd.Timestamp("2024-02-09 06:00").to_pydatetime(), "202312", "manual"),
        ],
        schemas.REFRESH_REQUESTS,
    )
    first = sorted(tuple(r) for r in jobs.replay_refresh_requests(spark, reqs, records(spark), workdir).collect())
    again = sorted(tuple(r) for r in jobs.replay_refresh_requests(spark, reqs, records(spark), workdir).collect())
    assert first == again == [
        (1, "202401", "landed", 6),
        (2, "202401", "landed", 6),
        (3, None, "invalid", None),
        (4, None, "invalid", None),
        (5, "202312", "no_file", None),
    ]
    assert landing.read_landing(spark, workdir).count() == 6
