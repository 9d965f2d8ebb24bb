"""Every query against the DuckDB statement of its result.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from helpers import assert_same_rows, duck
from tripmart.plans import queries as q
from tripmart.plans import queries_sql as qs

PAIRS = {
    "stg_trips": qs.STG_TRIPS_SQL,
    "int_station_observations": qs.INT_STATION_OBSERVATIONS_SQL,
    "dim_station": qs.DIM_STATION_SQL,
    "fct_trips": qs.FCT_TRIPS_SQL,
    "land_month": qs.LAND_MONTH_202403_SQL,
    "land_all_months": qs.LANDING_COUNTS_SQL,
    "write_month": qs.WRITE_MONTH_202402_SQL,
    "read_landing": qs.LANDED_ROWS_SQL,
    "trim_to_month": qs.TRIM_TO_MONTH_2024_02_SQL,
    "tag_partition": qs.TAG_PARTITION_2024_05_SQL,
    "ingest_audit": qs.INGEST_AUDIT_202403_SQL,
    "check_landed_partition": qs.CHECK_LANDED_PARTITION_202402_SQL,
    "rename_columns": qs.RENAME_COLUMNS_SQL,
    "blank_to_null": qs.BLANK_TO_NULL_SQL,
    "flag_missing": qs.FLAG_MISSING_SQL,
    "flag_duration": qs.FLAG_DURATION_SQL,
    "drop_incomplete": qs.DROP_INCOMPLETE_SQL,
    "sentinel_keys": qs.SENTINEL_KEYS_SQL,
    "flag_round_trip": qs.FLAG_ROUND_TRIP_SQL,
    "classify_prefix": qs.CLASSIFY_PREFIX_SQL,
    "compare_totals": qs.COMPARE_TOTALS_SQL,
    "modal_name": qs.MODAL_NAME_SQL,
    "median_position": qs.MEDIAN_POSITION_SQL,
    "date_bounds": qs.DATE_BOUNDS_SQL,
    "distinct_dates": qs.DISTINCT_DATES_SQL,
    "stack_endpoints": qs.STACK_ENDPOINTS_SQL,
    "add_sentinel_member": qs.ADD_SENTINEL_MEMBER_SQL,
    "scalar_string": qs.SCALAR_STRING_SQL,
    "scalar_datetime": qs.SCALAR_DATETIME_SQL,
    "scalar_math": qs.SCALAR_MATH_SQL,
    "check_not_null": qs.CHECK_NOT_NULL_SQL,
    "check_unique": qs.CHECK_UNIQUE_SQL,
    "check_accepted_values": qs.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": qs.CHECK_RELATIONSHIPS_SQL,
    "check_row_reconciliation": qs.CHECK_ROW_RECONCILIATION_SQL,
    "check_station_name_collisions": qs.CHECK_STATION_NAME_COLLISIONS_SQL,
    "replay_refresh_requests": qs.REPLAY_REFRESH_REQUESTS_SQL,
    "incremental_fct_trips": qs.INCREMENTAL_FCT_TRIPS_SQL,
    "defect_rate_by_month": qs.DEFECT_RATE_BY_MONTH_SQL,
    "source_quality_profile": qs.SOURCE_QUALITY_PROFILE_SQL,
    "station_monthly_snapshot": qs.STATION_MONTHLY_SNAPSHOT_SQL,
    "hourly_demand": qs.HOURLY_DEMAND_SQL,
    "stream_land_trips": qs.STREAM_LAND_TRIPS_SQL,
    "trip_duration_profile": qs.TRIP_DURATION_PROFILE_SQL,
    "resent_rides_by_month": qs.RESENT_RIDES_BY_MONTH_SQL,
    "validate_csv_lines": qs.VALIDATE_CSV_LINES_SQL,
    "read_zip_csv": qs.READ_ZIP_CSV_202404_SQL,
    "read_csv_pinned": qs.READ_CSV_PINNED_202403_SQL,
    "land_month_from_csv": qs.LAND_MONTH_FROM_CSV_202402_SQL,
    "csv_archive_audit": qs.CSV_ARCHIVE_AUDIT_SQL,
    "materialize": qs.MATERIALIZE_SQL,
}

# A mean of rounded minutes may land on an exact half and round either way.
TOLERANCES = {"avg_duration_minutes": 0.0100001}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    got = getattr(q, name)(spark, source).toPandas()
    want = duck(source).execute(PAIRS[name]).df()
    assert_same_rows(got, want, TOLERANCES)


def test_materialize_reads_back_the_latest_publish(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    got = q.materialize(spark, source).toPandas()
    want = duck(source).execute(qs.DIM_STATION_SQL).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["stg_trips", "fct_trips", "scalar_datetime", "land_month"])
def test_results_do_not_depend_on_the_session_zone(spark, data_dir, name):
    source = f"{data_dir}/odd"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = getattr(q, name)(spark, source).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = duck(source).execute(PAIRS[name]).df()
    assert_same_rows(got, want, TOLERANCES)
