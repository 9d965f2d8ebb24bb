"""Jobs that write: landing, mart builds, refreshes, replays, incremental fact.

Each job is a short sequence of distributed Spark jobs. The only values that
reach the driver are small reports: per-month counts, the 39 test results,
the list of requested months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.timefns import in_month, in_own_month, parse_month
from tripmart.operators import landing_ops
from tripmart.plans import models, quality, screening
from tripmart.session import new_work_dir
from tripmart.sources import archives, csv_lines, landing, publish

AUDIT_SCHEMA = "month string, rows_read bigint, rows_landed bigint, rows_outside_month bigint"


def land_month(records: DataFrame, root: str, month: str) -> DataFrame:
    """Land one monthly file as its partition and report the counts.

    The counts are observed during the single scan that writes the month.
    Rerunning replaces the partition with the same rows.
    """
    m = parse_month(month)
    spark = records.sparkSession
    seen = Observation(f"land_{m}")
    rows = landing_ops.month_file_rows(records, m).observe(
        seen,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(in_month("started_at", m)).alias("rows_landed"),
    )
    landing.write_month(landing_ops.tag_partition(landing_ops.trim_to_month(rows, m), m), root, m)
    got = seen.get
    read, landed = int(got.get("rows_read", 0) or 0), int(got.get("rows_landed", 0) or 0)
    return spark.createDataFrame([(m, read, landed, read - landed)], AUDIT_SCHEMA)


def land_all_months(records: DataFrame, root: str) -> DataFrame:
    """Backfill: land every monthly file present in one write job.

    Returns one row per file month with rows read, landed and outside.
    """
    spark = records.sparkSession
    audit = landing_ops.landing_audit(records).collect()
    empty = [r["month"] for r in audit if r["rows_landed"] == 0]
    landing.write_months(landing_ops.land_all_rows(records), root, empty)
    return spark.createDataFrame(
        [(r["month"], r["rows_read"], r["rows_landed"], r["rows_outside_month"]) for r in audit],
        AUDIT_SCHEMA,
    )


def write_marts(
    spark: SparkSession, landed: DataFrame, marts_root: str, run_id: str
) -> dict[str, DataFrame]:
    """Build all models from landed rows; write the four marts of one run.

    Staging and observations stay lazy; each mart is written once and read
    back, so later marts and the tests scan stored files instead of
    recomputing their inputs.
    """
    stg = models.stg_trips(landed)
    obs = models.int_station_observations(stg)
    fct = publish.write_mart(models.fct_trips(stg), marts_root, run_id, "fct_trips")
    dim_s = publish.write_mart(models.dim_station(obs), marts_root, run_id, "dim_station")
    dim_rows = dim_s.count()
    dim_d = publish.write_mart(models.dim_date(fct), marts_root, run_id, "dim_date")
    agg = publish.write_mart(
        models.agg_daily_station(fct, dim_s, dim_rows), marts_root, run_id, "agg_daily_station"
    )
    return {
        "dim_rows": dim_rows,
        "landed": landed,
        "stg_trips": stg,
        "int_station_observations": obs,
        "fct_trips": fct,
        "dim_station": dim_s,
        "dim_date": dim_d,
        "agg_daily_station": agg,
    }


def check_marts(built: dict[str, DataFrame]) -> DataFrame:
    """The 39 tests over the landed rows and a built set of models."""
    return quality.run_checks(
        built["landed"],
        built["stg_trips"],
        built["int_station_observations"],
        built["fct_trips"],
        built["dim_station"],
        built["dim_date"],
        built["agg_daily_station"],
        built.get("dim_rows"),
    )


def build_marts(spark: SparkSession, landing_root: str, marts_root: str) -> DataFrame:
    """Rebuild every model from all landed months, test, publish on success.

    Staging and observations stay lazy views; the four marts are written to
    a new run folder and read back, the 39 tests run over them, and the run
    is published only if every test passes. A failed build leaves the
    previously published marts in place, and so does a landing zone that is
    missing or holds no trips, which is an error.
    """
    landed = landing.read_landing(spark, landing_root)
    if landed.isEmpty():
        raise ValueError(f"no landed trips under {landing_root}")
    return _publish_if_passed(landed, marts_root, publish.new_run_id())


def _publish_if_passed(landed: DataFrame, marts_root: str, run_id: str) -> DataFrame:
    """Write a run's marts, test them, and publish the run if every test passes."""
    spark = landed.sparkSession
    results = check_marts(write_marts(spark, landed, marts_root, run_id)).collect()
    if all(r["passed"] for r in results):
        publish.publish_run(spark, marts_root, run_id)
    return spark.createDataFrame(
        [(r["test_name"], r["failures"], r["passed"]) for r in results], schemas.CHECK_RESULTS
    )


SCREENED = schemas.struct(*[(f.name, f.dataType) for f in schemas.LANDED.fields], ("reason", schemas.S))


def publish_clean_marts(landed: DataFrame, marts_root: str) -> tuple[DataFrame, DataFrame]:
    """Quarantine the trips the data tests reject, then build, test and publish the rest.

    The screened trips are written once, in a folder for each reason, and the
    marts are built from the stored rows without one. Returns the quarantined
    rows with their reason, and the test results. Earlier marts stay if a
    test still fails.
    """
    run_id = publish.new_run_id()
    path = publish.run_path(marts_root, run_id, "screened_trips")
    screening.screen_trips(landed).write.partitionBy("reason").option("compression", "zstd").parquet(path)
    screened = landed.sparkSession.read.schema(SCREENED).parquet(path)
    kept = screened.where("reason is null").select(*schemas.LANDED_COLUMNS)
    return screened.where("reason is not null"), _publish_if_passed(kept, marts_root, run_id)


def refresh_month(
    spark: SparkSession, records: DataFrame, landing_root: str, marts_root: str, month: str
) -> DataFrame:
    """Land a month, check its partition, then rebuild and test all marts.

    The first row reports the landing check; when it fails, nothing else
    runs and no mart changes. Otherwise the 39 test rows of the build follow.
    """
    m = parse_month(month)
    land_month(records, landing_root, m)
    check = quality.check_landed_partition(spark, landing_root, m).collect()[0]
    first = spark.createDataFrame(
        [("landed_partition", check["rows_outside_month"], bool(check["passed"]))],
        schemas.CHECK_RESULTS,
    )
    if not check["passed"]:
        return first
    return first.unionByName(build_marts(spark, landing_root, marts_root))


# Accepted spellings of a requested month.
MONTH_KEY_FORMS = (r"\A[0-9]{4}-[0-9]{2}-01\z", r"\A[0-9]{4}-[0-9]{2}\z", r"\A[0-9]{6}\z")


def requested_month(key: str = "partition_key"):
    """``YYYYMM`` of a valid month key, else null. No trimming is applied."""
    k = F.col(key)
    dashed = F.concat(F.substring(k, 1, 4), F.substring(k, 6, 2))
    month = (
        F.when(k.rlike(MONTH_KEY_FORMS[0]) | k.rlike(MONTH_KEY_FORMS[1]), dashed)
        .when(k.rlike(MONTH_KEY_FORMS[2]), k)
    )
    mm = F.substring(month, 5, 2)
    return F.when((mm >= "01") & (mm <= "12"), month)


def replay_refresh_requests(
    spark: SparkSession, requests: DataFrame, records: DataFrame, landing_root: str
) -> DataFrame:
    """Re-apply a log of refresh requests and report each request's outcome.

    A request logged twice counts once. Landing a month is idempotent and
    independent of other months, so applying the distinct valid months once,
    in one write job, leaves the same partitions as replaying the log in
    order of ``requested_at`` and ``request_id``, from any point or twice.
    """
    reqs = requests.dropDuplicates(["request_id"]).withColumn("month", requested_month())
    file_months = [r["file_month"] for r in records.select("file_month").distinct().collect()]
    files = spark.createDataFrame([(m, True) for m in file_months], "month string, _has_file boolean")
    wanted = [
        r["month"]
        for r in reqs.where(F.col("month").isin(file_months)).select("month").distinct().collect()
    ]
    rows = landing_ops.land_all_rows(records.where(F.col("file_month").isin(wanted)))
    landed_counts = rows.groupBy(F.col("partition_month").alias("month")).agg(F.count("*").alias("_landed"))
    if wanted:
        landed = {r["month"] for r in landed_counts.collect()}
        landing.write_months(rows, landing_root, [m for m in wanted if m not in landed])
    out = reqs.join(files, "month", "left").join(landed_counts, "month", "left")
    outcome = (
        F.when(F.col("month").isNull(), "invalid")
        .when(F.col("_has_file").isNull(), "no_file")
        .otherwise("landed")
    )
    return out.select(
        "request_id",
        "month",
        outcome.alias("outcome"),
        F.when(outcome == "landed", F.coalesce("_landed", F.lit(0)).cast("bigint")).alias(
            "rows_landed"
        ),
    )


FACT_SCHEMA = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.FCT_TRIPS.fields], ("partition_month", schemas.S)
)


def update_fact_months(landed: DataFrame, fact_root: str, months: Sequence[str]) -> DataFrame:
    """Replace exactly the named months' rows of a month-partitioned fact.

    ``landed`` holds landed rows with ``partition_month``. Repeats in
    ``months`` change nothing: a month's fact rows depend only on its landed
    rows. The months are written to a new run folder and then switched by one
    entry in the fact's log, so a stop at any point leaves the old months
    readable. A named month without landed rows is emptied. Returns the whole
    fact read back.
    """
    spark = landed.sparkSession
    named = list(dict.fromkeys(parse_month(m) for m in months))
    rows = landed.where(F.col("partition_month").isin(named))
    run_id = publish.new_run_id()
    path = publish.run_path(fact_root, run_id)
    fct = models.fct_trips(models.stg_trips(rows), keep=("partition_month",))
    fct.write.option("compression", "zstd").partitionBy("partition_month").parquet(path)
    present = spark.read.schema(FACT_SCHEMA).parquet(path).select("partition_month").distinct().collect()
    publish.publish_months(spark, fact_root, run_id, named, {r["partition_month"] for r in present})
    return read_fact(spark, fact_root)


def read_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    """The month-partitioned fact as last switched, with ``partition_month`` kept as text."""
    paths = [
        f"{publish.run_path(fact_root, run_id)}/partition_month={month}"
        for month, run_id in publish.published_months(spark, fact_root).items()
    ]
    if not paths:
        return spark.createDataFrame([], FACT_SCHEMA)
    df = spark.read.schema(FACT_SCHEMA).option("basePath", f"{fact_root.rstrip('/')}/runs").parquet(*paths)
    return df.select(*FACT_SCHEMA.fieldNames())


ARCHIVE_REPORT = "month string, status string, rows_read bigint, rows_landed bigint, rows_outside_month bigint"


def land_csv_months(lines: DataFrame, root: str) -> DataFrame:
    """Land every month whose archive's lines are in ``lines``; each line is parsed once.

    A month without a CSV member, with a wrong header or with a malformed line lands nothing, and
    its partition stays as it was; the others land all the same. Returns each
    month's status, and the rows read, landed and outside the month.
    """
    spark = lines.sparkSession
    lines = lines.where(F.col("archive").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])-trips\.zip\z"))
    path = new_work_dir(spark, "parsed-lines")
    csv_lines.parse_lines(lines).write.parquet(path)
    parsed = spark.read.parquet(path)
    audit = csv_lines.archive_audit(lines, parsed).collect()
    landed = {r["month"]: r["rows_landed"] for r in audit if r["status"] == "landed"}
    if landed:
        month = F.substring("archive", 1, 6)
        rows = parsed.where(month.isin(list(landed)) & in_own_month("started_at", month)).withColumn("partition_month", month)
        landing.write_months(rows, root, [m for m, n in landed.items() if not n])
    return spark.createDataFrame(
        [(r["month"], r["status"], r["rows_read"], r["rows_landed"], r["rows_outside_month"]) for r in audit], ARCHIVE_REPORT
    )


def land_zip_archives(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Land every ``YYYYMM-trips.zip`` of a folder and report on each month.

    The archives are inflated once, into a table of lines that all later
    steps read.
    """
    path = new_work_dir(spark, "archive-lines")
    archives.read_zip_archives(spark, folder).write.parquet(path)
    return land_csv_months(spark.read.schema(schemas.CSV_LINES).parquet(path), root)


def land_month_from_csv(lines: DataFrame, root: str, month: str) -> DataFrame:
    """Land one month from the lines of its zip archive.

    The whole month is rejected, and nothing is written, when the archive is
    missing, has no CSV member, a wrong header or a malformed line. Returns the month's
    row of :func:`land_csv_months`.
    """
    m = parse_month(month)
    report = land_csv_months(lines.where(F.col("archive") == csv_lines.archive_name(m)), root)
    if report.isEmpty():
        return lines.sparkSession.createDataFrame([(m, "no_csv_member", 0, None, None)], ARCHIVE_REPORT)
    return report


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other, as many times, with ``change``: ``removed`` or ``added``.

    Rows are compared as wholes, nulls as equal, in one aggregation.
    """
    columns = before.columns
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    counted = signed.groupBy(*columns).agg(F.sum("_n").cast("int").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return counted.withColumn("change", F.explode(F.array_repeat(change, F.abs("_n")))).select(*columns, "change")


def restate_months(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Replace landed months by their republished archives; returns each archive's report and the changed rows.

    All months switch at once when their new rows are complete, so readers see the old months or the new ones,
    never some of each. Months whose archive is rejected stay as they are, with the reason in the report.
    Only months that were replaced are compared. Restating them again changes nothing.
    """
    spark = lines.sparkSession
    before = landing.current_version(spark, root)
    report = land_csv_months(lines, root)
    after = landing.current_version(spark, root)
    months = [m for m in after if after[m] != before.get(m)]
    return report, changed_rows(*(landing.read_version(spark, root, version, months) for version in (before, after)))
