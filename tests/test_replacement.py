"""Months and marts are replaced whole, or not at all."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tripmart.functions.timefns import parse_month
from tripmart.operators import landing_ops
from tripmart.plans import jobs, models
from tripmart.sources import landing, publish, tables
from tripmart.streaming import trip_streams


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, workdir):
    records = tables.read_trip_records(spark, f"{data_dir}/sf0.001")
    records.repartition(3).write.parquet(f"{workdir}/in/trip_records.parquet")
    records.limit(1).write.parquet(f"{workdir}/in/trip_records_old.parquet")
    stream = trip_streams.read_trip_stream(spark, f"{workdir}/in")
    trip_streams.land_stream(stream, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    assert spark.read.parquet(f"{workdir}/out").count() == landing_ops.land_all_rows(records).count() > 0


def test_marts_stay_when_the_landing_zone_is_missing(spark, data_dir, workdir):
    records = tables.read_trip_records(spark, f"{data_dir}/sf0.001")
    jobs.land_month(records, f"{workdir}/landing", "202402")
    jobs.write_marts(spark, landing.read_landing(spark, f"{workdir}/landing"), f"{workdir}/marts", "first")
    publish.publish_run(spark, f"{workdir}/marts", "first")
    with pytest.raises(AnalysisException):
        jobs.build_marts(spark, f"{workdir}/wrong", f"{workdir}/marts")
    os.mkdir(f"{workdir}/empty")
    with pytest.raises(ValueError):
        jobs.build_marts(spark, f"{workdir}/empty", f"{workdir}/marts")
    assert publish.read_published(spark, f"{workdir}/marts", "fct_trips").count() > 0


def test_month_that_lands_nothing_ends_up_empty(spark, data_dir, workdir):
    records = tables.read_trip_records(spark, f"{data_dir}/sf0.001")
    landed = landing_ops.land_all_rows(records)
    assert jobs.update_fact_months(landed, workdir, ["202401", "202402"]).where("partition_month = '202401'").count() > 0
    fact = jobs.update_fact_months(landed.where("partition_month <> '202401'"), workdir, ["202401"])
    assert [r[0] for r in fact.select("partition_month").distinct().collect()] == ["202402"]

    root = f"{workdir}/landing"
    jobs.land_month(records, root, "202401")
    asked = spark.createDataFrame([(1, "2024-01"), (2, "2024-01\n"), (3, "202401\n")], "request_id long, partition_key string")
    off_month = records.where("file_month = '202401'").withColumn("started_at", F.lit("2020-01-01").cast("timestamp_ntz"))
    got = jobs.replay_refresh_requests(spark, asked, off_month, root).orderBy("request_id").collect()
    assert [(r.outcome, r.rows_landed) for r in got] == [("landed", 0), ("invalid", None), ("invalid", None)]
    assert landing.read_landing(spark, root, "202401").count() == 0


@pytest.mark.parametrize("key", ["202401\n", "2024-01\n", "\u0662024-01"])
def test_month_keys_are_exact(key):
    with pytest.raises(ValueError):
        parse_month(key)


def test_a_stopped_switch_leaves_the_old_month(spark, data_dir, workdir, monkeypatch):
    landed = landing_ops.land_all_rows(tables.read_trip_records(spark, f"{data_dir}/sf0.001"))
    before = jobs.update_fact_months(landed, workdir, ["202401"]).count()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(publish, "publish_months", stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.update_fact_months(landed.limit(1), workdir, ["202401"])
    assert jobs.read_fact(spark, workdir).count() == before > 1


def test_view_follows_the_landing_zone(spark, data_dir, workdir):
    records = tables.read_trip_records(spark, f"{data_dir}/sf0.001")
    jobs.land_month(records, workdir, "202401")

    def stations():
        return models.dim_station(models.int_station_observations(models.stg_trips(landing.read_landing(spark, workdir))))

    read = publish.publish_view(stations, "dim_station", "marts")
    first = read().agg(F.sum("observation_count")).first()[0]
    jobs.land_month(records, workdir, "202402")
    jobs.land_month(records, workdir, "202401")
    assert read().agg(F.sum("observation_count")).first()[0] > first
    assert spark.table("marts__dim_station").count() == stations().count()
