"""Runnable queries: each takes a session and the folder holding the raw tables.

The folder holds ``trip_records``, ``trip_csv_lines`` and ``refresh_requests``
as Parquet. Model queries compute landed rows on the fly (the rows that
landing every monthly file would keep); queries of sources, sinks and jobs
write into a fresh folder under the session's shared checkpoint root and
return what they read back.

Parameterised queries use fixed example arguments, named in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import arith, text, timefns
from tripmart.operators import aggregates, cleaning, joins, landing_ops, sets, windows
from tripmart.plans import analytics, jobs, models, network, quality
from tripmart.session import new_work_dir
from tripmart.streaming import trip_streams
from tripmart.sources import csv_lines, landing, publish, tables


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_trip_records(spark, source_dir)


def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_ops.land_all_rows(_records(spark, source_dir))


def _stg(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.stg_trips(_landed(spark, source_dir))


def _obs(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.int_station_observations(_stg(spark, source_dir))


def _fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.fct_trips(_stg(spark, source_dir))


def _dim_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.dim_station(_obs(spark, source_dir))


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.station_labels(_obs(spark, source_dir))


def _agg(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.agg_daily_station(_fct(spark, source_dir), _labels(spark, source_dir))


# Models --------------------------------------------------------------------


def _as_table(df: DataFrame, name: str) -> DataFrame:
    """The model written as a fully replaced table and read back."""
    return publish.materialize(df, name, "table", "marts", new_work_dir(df.sparkSession, "models"))


def stg_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips over every landed month."""
    return _stg(spark, source_dir)


def int_station_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One (station_id, station_name, lat, lng) row per trip endpoint with a station ID."""
    return _obs(spark, source_dir)


def dim_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station dimension: modal name, exact median position, count, group, plus UNKNOWN."""
    return _as_table(_dim_station(spark, source_dir), "dim_station")


def fct_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip fact over every landed month: keys, minutes, calendar attributes, flags."""
    return _as_table(_fct(spark, source_dir), "fct_trips")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free calendar from the first to the last trip date."""
    return _as_table(models.dim_date(_fct(spark, source_dir)), "dim_date")


def agg_daily_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily per-station departures, arrivals, net flow, valid-trip mean and mix."""
    return _as_table(_agg(spark, source_dir), "agg_daily_station")


# Landing and sources -------------------------------------------------------


def land_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land month 202403 (twice, to show the rerun is idempotent); read it back."""
    root = new_work_dir(spark, "landing")
    records = _records(spark, source_dir)
    jobs.land_month(records, root, "202403")
    jobs.land_month(records, root, "202403")
    return landing.read_landing(spark, root, "202403")


def land_all_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill every monthly file into a fresh landing root; per-month counts."""
    root = new_work_dir(spark, "landing")
    return jobs.land_all_months(_records(spark, source_dir), root)


def write_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write month 202402 twice beside 202403 and read the partition back."""
    root = new_work_dir(spark, "landing")
    records = _records(spark, source_dir)
    landing.write_month(landing_ops.land_rows(records, "202402"), root, "202402")
    landing.write_month(landing_ops.land_rows(records, "202403"), root, "202403")
    landing.write_month(landing_ops.land_rows(records, "202402"), root, "202402")
    return landing.read_landing(spark, root, "202402")


def read_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every month, then scan the whole landing root."""
    root = new_work_dir(spark, "landing")
    jobs.land_all_months(_records(spark, source_dir), root)
    return landing.read_landing(spark, root)


def materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish dim_station as a marts table: first from January, then from all months.

    The second publish replaces the first whole; the table read back holds
    only the stations of the full build.
    """
    warehouse = new_work_dir(spark, "warehouse")
    january = models.dim_station(
        models.int_station_observations(
            models.stg_trips(_landed(spark, source_dir).where(F.col("partition_month") == "202401"))
        )
    )
    publish.materialize(january, "dim_station", "table", "marts", warehouse)
    return publish.materialize(_dim_station(spark, source_dir), "dim_station", "table", "marts", warehouse)


def trim_to_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """All trip rows starting in 2024-02, whatever their file month."""
    return landing_ops.trim_to_month(_records(spark, source_dir), "2024-02")


def tag_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the 2024-05 file, untrimmed, tagged with partition_month."""
    rows = landing_ops.month_file_rows(_records(spark, source_dir), "2024-05")
    return landing_ops.tag_partition(rows, "2024-05").select(*schemas.LANDED_COLUMNS)


def ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, landed and outside the month for file month 202403."""
    return landing_ops.ingest_audit(_records(spark, source_dir), "202403")


def check_landed_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every month, then check the 202402 partition."""
    root = new_work_dir(spark, "landing")
    jobs.land_all_months(_records(spark, source_dir), root)
    return quality.check_landed_partition(spark, root, "202402")


# Cleaning and flags ----------------------------------------------------------


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows under the staging column names, values unchanged."""
    return cleaning.rename_columns(_landed(spark, source_dir))


def blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station names and IDs of every raw row with edge spaces removed, '' as null."""
    df = _records(spark, source_dir).select("ride_id", *cleaning.STATION_TEXT_COLUMNS)
    return cleaning.blank_to_null(df)


def flag_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing start station, end station and end position flags per landed row."""
    df = cleaning.flag_missing(cleaning.blank_to_null(_landed(spark, source_dir)))
    return df.select("ride_id", "is_missing_start_station", "is_missing_end_station", "is_missing_end_coords")


def flag_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausible, non-positive and valid duration flags per staged trip."""
    df = cleaning.valid_duration(cleaning.flag_duration(_stg(spark, source_dir)))
    return df.select(
        "ride_id", "duration_seconds", "is_implausible_duration", "is_nonpositive_duration", "is_valid_duration"
    )


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station observations that carry both coordinates."""
    return cleaning.drop_incomplete(_obs(spark, source_dir))


def sentinel_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station keys per staged trip, UNKNOWN where the ID is missing."""
    return cleaning.sentinel_keys(_stg(spark, source_dir)).select(
        "ride_id", "start_station_key", "end_station_key"
    )


def flag_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each staged trip starts and ends at the same known station."""
    return cleaning.flag_round_trip(_stg(spark, source_dir)).select("ride_id", "is_round_trip")


def classify_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station group of every distinct observed station ID."""
    ids = _obs(spark, source_dir).select("station_id").distinct()
    return cleaning.classify_prefix(ids)


# Aggregates, joins, windows and sets ------------------------------------------


def _departures(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregates.daily_departures(_fct(spark, source_dir))


def _arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return aggregates.daily_arrivals(_fct(spark, source_dir))


def daily_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start station and date: trips, unrounded valid mean, rider and bike mix."""
    return _departures(spark, source_dir).select(
        "station_key", "trip_date", "trips_started", "avg_duration_minutes",
        "member_trips", "casual_trips", "electric_trips",
    )


def daily_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per end station and trip start date."""
    return _arrivals(spark, source_dir)


def avg_valid_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded mean of valid-trip minutes per start station and date."""
    return aggregates.avg_valid_duration(_fct(spark, source_dir))


def merge_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures and arrivals per station-day, full outer joined, not zero-filled."""
    return joins.merge_flows(_departures(spark, source_dir), _arrivals(spark, source_dir))


def _net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = joins.merge_flows(_departures(spark, source_dir), _arrivals(spark, source_dir))
    fct = _fct(spark, source_dir)
    rounded = aggregates.avg_valid_duration(fct).withColumnRenamed("avg_duration_minutes", "_avg")
    with_avg = merged.join(rounded, ["station_key", "trip_date"], "left").withColumn(
        "avg_duration_minutes", F.col("_avg")
    )
    return cleaning.net_flow(with_avg).select(
        "station_key", "trip_date", "trips_started", "trips_ended", "net_flow",
        "avg_duration_minutes", "member_trips", "casual_trips", "electric_trips",
    )


def net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-filled merged flows with net flow and the rounded valid mean."""
    return _net_flow(spark, source_dir)


def enrich_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-filled station-day flows labelled from the station dimension."""
    return joins.enrich_station(_net_flow(spark, source_dir), _labels(spark, source_dir))


def missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip dates absent from the calendar (empty for a calendar built from the fact)."""
    fct = _fct(spark, source_dir)
    return joins.missing_keys(fct, models.dim_date(fct), "trip_date", "date_day", "offending_date")


def compare_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed row count against fact row count."""
    return joins.compare_totals(
        aggregates.table_total(_landed(spark, source_dir)),
        aggregates.table_total(_fct(spark, source_dir)),
    )


def modal_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent name per station among complete observations."""
    return aggregates.modal_name(cleaning.drop_incomplete(_obs(spark, source_dir)))


def median_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median latitude and longitude and observation count per station."""
    return aggregates.median_position(cleaning.drop_incomplete(_obs(spark, source_dir)))


def approx_station_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based medians (rank error within n/10000) with exact counts."""
    return aggregates.approx_median_position(cleaning.drop_incomplete(_obs(spark, source_dir)))


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest trip date."""
    return aggregates.date_bounds(_fct(spark, source_dir))


def table_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, landed rows and summed departures, stacked in one row."""
    fct_rows = aggregates.table_total(_fct(spark, source_dir), out="fact_rows")
    landed_rows = aggregates.table_total(_landed(spark, source_dir), out="landed_rows")
    started = aggregates.table_total(_agg(spark, source_dir), "trips_started", "agg_trips_started")
    parts = [
        fct_rows.select(F.col("fact_rows").cast("bigint"), F.lit(None).cast("bigint").alias("landed_rows"), F.lit(None).cast("bigint").alias("agg_trips_started")),
        landed_rows.select(F.lit(None).cast("bigint").alias("fact_rows"), F.col("landed_rows").cast("bigint"), F.lit(None).cast("bigint").alias("agg_trips_started")),
        started.select(F.lit(None).cast("bigint").alias("fact_rows"), F.lit(None).cast("bigint").alias("landed_rows"), F.col("agg_trips_started").cast("bigint")),
    ]
    return sets.collect_violations(parts).agg(
        F.max("fact_rows").alias("fact_rows"),
        F.max("landed_rows").alias("landed_rows"),
        F.max("agg_trips_started").alias("agg_trips_started"),
    )


def distinct_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trip dates of the fact."""
    return aggregates.distinct_dates(_fct(spark, source_dir))


def find_date_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days followed by a gap or a repeat (empty for a gap-free calendar)."""
    return windows.find_date_gaps(models.dim_date(_fct(spark, source_dir)))


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day from the first to the last trip date."""
    return windows.date_spine(_fct(spark, source_dir))


def stack_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start and end columns of every staged trip stacked under shared names."""
    return sets.stack_endpoints(_stg(spark, source_dir))


def add_sentinel_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aggregated stations with the UNKNOWN member appended."""
    return sets.add_sentinel_member(models.station_aggregates(_obs(spark, source_dir)))


def collect_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar coverage violations of both kinds, stacked."""
    fct = _fct(spark, source_dir)
    return quality.check_date_coverage(fct, models.dim_date(fct))


# Scalar functions -----------------------------------------------------------


def scalar_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text functions of cleaning and grouping applied to every raw start ID."""
    df = _records(spark, source_dir)
    trimmed = text.strip_spaces("start_station_id")
    clean = text.null_if_empty(trimmed)
    key = text.with_sentinel(clean)
    return df.select(
        "ride_id",
        trimmed.alias("id_trimmed"),
        clean.alias("id_clean"),
        key.alias("station_key"),
        key.startswith("SYS").alias("is_system"),
        text.classify_prefix(key).alias("station_group"),
    )


def scalar_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts, month formats and durations of every raw trip with a start."""
    df = _records(spark, source_dir).where(F.col("started_at").isNotNull())
    start, end = F.col("started_at"), F.col("ended_at")
    day = F.to_date(start)
    return df.select(
        "ride_id",
        day.alias("trip_date"),
        F.hour(start).cast("bigint").alias("start_hour"),
        timefns.iso_day_of_week(day).alias("iso_day_of_week"),
        timefns.day_name(day).alias("day_name"),
        timefns.month_name(day).alias("month_name"),
        timefns.iso_week(day).alias("iso_week"),
        timefns.year_month(day).alias("year_month"),
        timefns.month_of(day).alias("start_month"),
        timefns.duration_seconds(start, end).alias("duration_seconds"),
        F.datediff(F.to_date(end), day).cast("bigint").alias("days_to_end"),
    )


def scalar_math(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes, rounded minutes and validity of every staged trip."""
    df = _stg(spark, source_dir)
    secs = F.col("duration_seconds")
    return df.select(
        "ride_id",
        arith.minutes(secs).alias("minutes"),
        arith.round2(arith.minutes(secs)).alias("duration_minutes"),
        arith.is_valid(secs).alias("is_valid"),
    )


# Checks ---------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """stg_trips rows with a null ended_at."""
    return quality.check_not_null(_stg(spark, source_dir), "ended_at").select("ride_id", "partition_month")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed ride IDs occurring more than once."""
    return quality.check_unique(_landed(spark, source_dir), "ride_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged bike types outside electric_bike and classic_bike."""
    return quality.check_accepted_values(_stg(spark, source_dir), "bike_type", quality.BIKE_TYPES)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose end station key is not in dim_station."""
    return quality.check_relationships(
        _fct(spark, source_dir), "end_station_key", _labels(spark, source_dir), "station_id", keep=("ride_id",)
    )


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days occurring more than once in the daily table."""
    return quality.check_unique_combination(_agg(spark, source_dir), ["station_key", "trip_date"])


def check_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """A row when the fact and the landed rows differ in count."""
    return quality.check_row_reconciliation(_landed(spark, source_dir), _fct(spark, source_dir))


def check_aggregate_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """A row when summed departures differ from the fact's row count."""
    return quality.check_aggregate_totals(_agg(spark, source_dir), _fct(spark, source_dir))


def check_date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip dates missing from the calendar, and calendar gaps."""
    fct = _fct(spark, source_dir)
    return quality.check_date_coverage(fct, models.dim_date(fct))


def check_flag_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reasons and counts where a defect flag disagrees with its rule."""
    stg = _stg(spark, source_dir)
    return quality.check_flag_consistency(stg, models.fct_trips(stg))


def check_daily_flow_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates whose net flow over all stations is not zero."""
    return quality.check_daily_flow_balance(_agg(spark, source_dir))


def check_station_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station names used by more than one station ID."""
    return quality.check_station_name_collisions(_obs(spark, source_dir))


def run_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 39 tests over landed rows and the six models built from them.

    The marts are written to a fresh run folder (not published) so that
    the tests scan stored tables rather than recompute them.
    """
    marts_root = new_work_dir(spark, "checks")
    built = jobs.write_marts(spark, _landed(spark, source_dir), marts_root, publish.new_run_id())
    return jobs.check_marts(built)


# Jobs -----------------------------------------------------------------------


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every month, then build, test and (if clean) publish the marts."""
    work = new_work_dir(spark, "marts")
    jobs.land_all_months(_records(spark, source_dir), f"{work}/landing")
    return jobs.build_marts(spark, f"{work}/landing", f"{work}/marts")


def refresh_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly refresh of 202406 after the earlier months have been landed."""
    work = new_work_dir(spark, "refresh")
    records = _records(spark, source_dir)
    jobs.land_all_months(records.where(F.col("file_month") < "202406"), f"{work}/landing")
    return jobs.refresh_month(spark, records, f"{work}/landing", f"{work}/marts", "202406")


def replay_refresh_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the whole request log into a fresh landing root."""
    root = new_work_dir(spark, "landing")
    requests = tables.read_refresh_requests(spark, source_dir)
    return jobs.replay_refresh_requests(spark, requests, _records(spark, source_dir), root)


INCREMENTAL_MONTHS = ("202402", "202401", "202402", "202403")


def incremental_fct_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply months 202402, 202401, 202402, 202403 in turn to an empty fact."""
    fact_root = new_work_dir(spark, "fact")
    landed = _landed(spark, source_dir)
    out = None
    for month in INCREMENTAL_MONTHS:
        out = jobs.update_fact_months(landed, fact_root, [month])
    return out


# Reports --------------------------------------------------------------------


def defect_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect counts per landed month."""
    return analytics.defect_rate_by_month(_stg(spark, source_dir))


def source_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known defects of each raw monthly file, before landing."""
    return analytics.source_quality_profile(_records(spark, source_dir))


def station_month_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly per-station departures, arrivals, net flow and weekend share."""
    fct = _fct(spark, source_dir)
    agg = models.agg_daily_station(fct, _labels(spark, source_dir))
    return analytics.station_month_flow(agg, models.dim_date(fct))


def station_monthly_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and landed month: name, median position, count, group."""
    return analytics.station_monthly_snapshot(_stg(spark, source_dir))


def station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station versions from monthly snapshots (rename or a move over 100 m)."""
    return analytics.station_history(analytics.station_monthly_snapshot(_stg(spark, source_dir)))


def hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips by weekday, start hour and rider type."""
    return analytics.hourly_demand(_fct(spark, source_dir))


# CSV archives ---------------------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_csv_lines(spark, source_dir)


def read_zip_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines of the CSV members of archive 202404, unparsed."""
    try:
        return csv_lines.read_zip_csv(_lines(spark, source_dir), "202404")
    except csv_lines.MonthRejected:
        return spark.createDataFrame([], "member string, line_no bigint, line string")


def read_csv_pinned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the CSV members of archive 202403."""
    try:
        return csv_lines.read_csv_pinned(_lines(spark, source_dir), "202403")
    except csv_lines.MonthRejected:
        return spark.createDataFrame([], schemas.TRIP)


def land_month_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land month 202402 from its archive lines and read the partition back."""
    root = new_work_dir(spark, "landing")
    status = jobs.land_month_from_csv(_lines(spark, source_dir), root, "202402").collect()[0]
    if status["status"] != "landed":
        return spark.createDataFrame([], schemas.LANDED)
    return landing.read_landing(spark, root, "202402")


def csv_archive_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per archive: CSV members, data lines, landing status and counts."""
    return csv_lines.archive_audit(_lines(spark, source_dir))


def validate_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed data lines of every CSV member, with the reason."""
    return csv_lines.malformed_lines(_lines(spark, source_dir))


# Streams --------------------------------------------------------------------


def stream_land_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the trip file rows into month partitions, then read them back."""
    work = new_work_dir(spark, "stream-landing")
    stream = trip_streams.read_trip_stream(spark, source_dir)
    query = trip_streams.land_stream(stream, f"{work}/landing", f"{work}/checkpoint")
    query.awaitTermination()
    return trip_streams.read_streamed_landing(spark, f"{work}/landing")


def stream_agg_daily_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream trips into running station-day sums; label from landed rows."""
    work = new_work_dir(spark, "stream-flows")
    flows_q = trip_streams.daily_flow_stream(
        trip_streams.read_trip_stream(spark, source_dir), f"{work}/changes", f"{work}/flows-checkpoint"
    )
    land_q = trip_streams.land_stream(
        trip_streams.read_trip_stream(spark, source_dir), f"{work}/landing", f"{work}/landing-checkpoint"
    )
    flows_q.awaitTermination()
    land_q.awaitTermination()
    flows = trip_streams.current_flows(spark, f"{work}/changes")
    landed = trip_streams.read_streamed_landing(spark, f"{work}/landing")
    return trip_streams.daily_station_table(flows, landed)


def station_rebalancing_need(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running net flow per station over its active days."""
    return analytics.station_rebalancing_need(_agg(spark, source_dir))


def trip_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips per bike type, rider type and duration band."""
    return analytics.trip_duration_profile(_fct(spark, source_dir))


def resent_rides_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly file, rides sent again later, seen before, or corrected."""
    return analytics.resent_rides_by_month(_records(spark, source_dir))


# The network in use ----------------------------------------------------------


def route_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, return trips and median minutes for every pair of stations."""
    return network.route_summary(_fct(spark, source_dir))


def bikes_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak and mean number of bikes out at the same time in each hour."""
    return network.bikes_in_use(_fct(spark, source_dir))


def weather_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips beside the weather, and the trips a linear fit expects; the fit is logged."""
    return network.weather_demand(_fct(spark, source_dir), tables.read_weather_observations(spark, source_dir))[0]


def dock_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each dock, checked against the trips of its time."""
    return network.dock_history_audit(_stg(spark, source_dir), tables.read_dock_feed(spark, source_dir))


def publish_clean_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined trips with their reason, after publishing marts built from the others."""
    return jobs.publish_clean_marts(_landed(spark, source_dir), new_work_dir(spark, "clean-marts"))[0]
