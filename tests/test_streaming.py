"""Streams land each row once and keep daily flows right across restarts."""

import os

import pyarrow.parquet as pq

from helpers import assert_same_rows
from tripmart.operators import aggregates, landing_ops
from tripmart.plans import models
from tripmart.sources import tables
from tripmart.streaming import trip_streams


def _split_source(data_dir, folder, parts=3):
    """Trip records as several files, the way monthly files arrive."""
    table = pq.read_table(f"{data_dir}/sf0.001/trip_records.parquet").to_pandas()
    months = sorted(table.file_month.unique())
    chunks = [months[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"trip_records-{i}.parquet")
        table[table.file_month.isin(chunk)].to_parquet(path, index=False)
        paths.append(path)
    return paths


def test_landing_stream_survives_a_restart(spark, data_dir, workdir):
    src, staged = f"{workdir}/source", f"{workdir}/staged"
    os.makedirs(src)
    os.makedirs(staged)
    paths = _split_source(data_dir, staged)
    os.rename(paths[0], f"{src}/{os.path.basename(paths[0])}")
    stream = trip_streams.read_trip_stream(spark, src, max_files_per_trigger=1)
    trip_streams.land_stream(stream, f"{workdir}/landing", f"{workdir}/ck").awaitTermination()
    for p in paths[1:]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    stream = trip_streams.read_trip_stream(spark, src, max_files_per_trigger=1)
    trip_streams.land_stream(stream, f"{workdir}/landing", f"{workdir}/ck").awaitTermination()
    trip_streams.land_stream(stream, f"{workdir}/landing", f"{workdir}/ck").awaitTermination()
    got = trip_streams.read_streamed_landing(spark, f"{workdir}/landing").toPandas()
    want = landing_ops.land_all_rows(tables.read_trip_records(spark, f"{data_dir}/sf0.001")).toPandas()
    assert_same_rows(got, want)


def test_daily_flows_stream_counts_each_trip_once(spark, data_dir, workdir):
    src, staged = f"{workdir}/source", f"{workdir}/staged"
    os.makedirs(src)
    os.makedirs(staged)
    paths = _split_source(data_dir, staged)
    for i, p in enumerate(paths):
        os.rename(p, f"{src}/{os.path.basename(p)}")
        stream = trip_streams.read_trip_stream(spark, src, max_files_per_trigger=1)
        trip_streams.daily_flow_stream(stream, f"{workdir}/changes", f"{workdir}/ck").awaitTermination()
        if i == 1:
            upto = trip_streams.compact_flows(spark, f"{workdir}/changes", f"{workdir}/snapshots")
            assert upto >= 1
            assert trip_streams.compact_flows(spark, f"{workdir}/changes", f"{workdir}/snapshots") == upto
    landed = landing_ops.land_all_rows(tables.read_trip_records(spark, f"{data_dir}/sf0.001"))
    want = aggregates.daily_station_flows(models.fct_trips(models.stg_trips(landed))).toPandas()
    for snapshots in (None, f"{workdir}/snapshots"):
        got = trip_streams.current_flows(spark, f"{workdir}/changes", snapshots).toPandas()
        assert_same_rows(got, want)
