"""Data-quality checks. Each returns the violating rows; empty means pass.

``run_checks`` runs the 39 tests over the landed rows and the six models and
reports one row per test. Not-null tests of one relation are fused into a
single aggregate; the other tests are grouped counts. All of them run as one
Spark job whose branches share scans where their plans coincide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import timefns
from tripmart.operators import joins, sets, windows
from tripmart.sources import landing


def check_not_null(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Rows where ``col`` is null, within the optional row filter."""
    cond = F.col(col).isNull()
    if where is not None:
        cond = where & cond
    return df.where(cond)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values occurring more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct non-null values outside ``values``, with their counts."""
    c = F.col(col)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


#: Up to so many missing keys, their rows are found by a filter; beyond, by a join.
_KEYS_IN_FILTER = 1000


def check_relationships(
    child: DataFrame, col: str, parent: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Child rows whose non-null ``col`` has no equal ``key`` in the parent.

    The distinct keys are compared first, which runs at once. Only rows with a missing key are then looked
    for, so the many rows of a hub are never shuffled to be compared.
    """
    missing = joins.missing_keys(child, parent, col, key, "_missing")
    first = [r["_missing"] for r in missing.limit(_KEYS_IN_FILTER + 1).collect()]
    if len(first) <= _KEYS_IN_FILTER:
        rows = child.where(F.col(col).isin(first))
    else:
        rows = child.join(missing, child[col] == missing["_missing"], "left_semi")
    return rows.select(*keep, F.col(col).alias("station_key"))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` occurring more than once; nulls group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_row_reconciliation(source: DataFrame, fct: DataFrame) -> DataFrame:
    """(source_rows, fact_rows, fact - source) when the row counts differ."""
    return joins.compare_totals(
        source.agg(F.count(F.lit(1))),
        fct.agg(F.count(F.lit(1))),
        "source_rows",
        "fact_rows",
    )


def check_aggregate_totals(agg: DataFrame, fct: DataFrame) -> DataFrame:
    """(summed departures, fact rows, difference) when they differ.

    An empty daily table sums to 0 here, so it fails against a non-empty fact.
    """
    out = joins.compare_totals(
        fct.agg(F.count(F.lit(1))),
        agg.agg(F.sum("trips_started")),
        "fact_rows",
        "agg_trips_started",
        null_as_zero=True,
    )
    return out.select("agg_trips_started", "fact_rows", "difference")


def check_date_coverage(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trip dates missing from the calendar, then days before a calendar gap."""
    missing = joins.missing_keys(fct, dim_date, "trip_date", "date_day", "offending_date").select(
        "offending_date", F.lit("missing from dim_date").alias("reason")
    )
    gaps = windows.find_date_gaps(dim_date, "date_day")
    return sets.collect_violations([missing, gaps])


def _flag_rules() -> tuple:
    """(input, reason, flag, rule it must agree with)."""
    return (
        (
            "stg",
            "start flag disagrees with station id",
            F.col("is_missing_start_station"),
            F.col("start_station_id").isNull(),
        ),
        (
            "stg",
            "end flag disagrees with station id",
            F.col("is_missing_end_station"),
            F.col("end_station_id").isNull(),
        ),
        (
            "stg",
            "implausible flag disagrees with 24h rule",
            F.col("is_implausible_duration"),
            F.col("duration_seconds") > 86400,
        ),
        (
            "stg",
            "nonpositive flag disagrees with duration",
            F.col("is_nonpositive_duration"),
            F.col("duration_seconds") <= 0,
        ),
        (
            "fct",
            "fct is_valid_duration disagrees with stg flags",
            F.col("is_valid_duration"),
            ~F.col("is_implausible_duration") & (F.col("duration_seconds") > 0),
        ),
    )


def check_flag_consistency(stg: DataFrame, fct: DataFrame) -> DataFrame:
    """(reason, n) for each flag that disagrees with its rule on some rows.

    Rows where either side is null do not count. One aggregate per input
    counts all its rules in a single scan.
    """
    parts = []
    for source, df in (("stg", stg), ("fct", fct)):
        rules = [(reason, flag, rule) for s, reason, flag, rule in _flag_rules() if s == source]
        counts = df.agg(
            *[F.count_if(F.coalesce(flag != rule, F.lit(False))).alias(f"_{i}") for i, (_, flag, rule) in enumerate(rules)]
        )
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(reason).alias("reason"), F.col(f"_{i}").alias("n"))
                            for i, (reason, _, _) in enumerate(rules)
                        ]
                    )
                )
            )
        )
    return sets.collect_violations(parts).where(F.col("n") > 0)


def check_landed_partition(spark: SparkSession, root: str, month: str) -> DataFrame:
    """One row: month, present, rows, rows_outside_month, passed.

    A row whose start time falls in another month counts as outside; a null
    start time does not.
    """
    m = timefns.parse_month(month)
    part = landing.read_partition(spark, root, m)
    if part is None:
        return spark.createDataFrame(
            [(m, False, None, None, False)],
            "month string, present boolean, rows bigint, rows_outside_month bigint, passed boolean",
        )
    counts = part.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(timefns.month_of("started_at") != F.lit(m)).alias("rows_outside_month"),
    )
    return counts.select(
        F.lit(m).alias("month"),
        F.lit(True).alias("present"),
        "rows",
        "rows_outside_month",
        ((F.col("rows") > 0) & (F.col("rows_outside_month") == 0)).alias("passed"),
    )


def check_daily_flow_balance(agg: DataFrame) -> DataFrame:
    """Dates whose net flow over all stations is not zero."""
    return (
        agg.groupBy("trip_date")
        .agg(F.sum("net_flow").cast("bigint").alias("total_net_flow"))
        .where(F.col("total_net_flow") != 0)
    )


def check_station_name_collisions(obs: DataFrame) -> DataFrame:
    """Non-null station names used by two or more distinct station IDs."""
    pairs = obs.where(F.col("station_name").isNotNull()).select("station_name", "station_id").distinct()
    return (
        pairs.groupBy("station_name")
        .agg(F.count(F.lit(1)).alias("id_count"))
        .where(F.col("id_count") >= 2)
    )


# The suite -----------------------------------------------------------------

STG_NOT_NULL = (
    "ride_id",
    "started_at",
    "ended_at",
    "duration_seconds",
    "rider_type",
    "bike_type",
    "partition_month",
    "is_missing_start_station",
    "is_missing_end_station",
    "is_implausible_duration",
    "is_nonpositive_duration",
)
RIDER_TYPES = ("member", "casual")
BIKE_TYPES = ("electric_bike", "classic_bike")
STATION_GROUPS = ("nyc", "jersey_city", "system", "unknown")
ISO_DAYS = (1, 2, 3, 4, 5, 6, 7)

CROSS_CHECKS = (
    "check_row_reconciliation",
    "check_aggregate_totals",
    "check_date_coverage",
    "check_flag_consistency",
)


def _count(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("test_name"), "failures"
    )


def _null_counts(model: str, df: DataFrame, cols: Sequence[tuple[str, Column | None]]) -> DataFrame:
    """All not-null tests of one relation in a single aggregate, as rows."""
    aggs = []
    for i, (col, scope) in enumerate(cols):
        cond = F.col(col).isNull() if scope is None else (scope & F.col(col).isNull())
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}"))
    counts = df.agg(*aggs)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f"not_null:{model}:{col}").alias("test_name"),
                        F.col(f"_{i}").alias("failures"),
                    )
                    for i, (col, _) in enumerate(cols)
                ]
            )
        )
    )


def check_suite(
    landed: DataFrame,
    stg: DataFrame,
    obs: DataFrame,
    fct: DataFrame,
    dim_station: DataFrame,
    dim_date: DataFrame,
    agg: DataFrame,
) -> list[DataFrame]:
    """The 39 tests, as one-row-per-test (test_name, failures) frames."""
    not_sentinel = F.col("station_id") != F.lit("UNKNOWN")
    return [
        _count("unique:landing:ride_id", check_unique(landed, "ride_id")),
        _null_counts("landing", landed, [("ride_id", None)]),
        _count("unique:stg_trips:ride_id", check_unique(stg, "ride_id")),
        _null_counts("stg_trips", stg, [(c, None) for c in STG_NOT_NULL]),
        _count(
            "accepted_values:stg_trips:rider_type",
            check_accepted_values(stg, "rider_type", RIDER_TYPES),
        ),
        _count(
            "accepted_values:stg_trips:bike_type",
            check_accepted_values(stg, "bike_type", BIKE_TYPES),
        ),
        _null_counts("int_station_observations", obs, [("station_id", None)]),
        _count("unique:fct_trips:ride_id", check_unique(fct, "ride_id")),
        _null_counts(
            "fct_trips",
            fct,
            [
                ("ride_id", None),
                ("start_station_key", None),
                ("end_station_key", None),
                ("duration_seconds", None),
            ],
        ),
        _count(
            "relationships:fct_trips:start_station_key",
            check_relationships(fct, "start_station_key", dim_station, "station_id"),
        ),
        _count(
            "relationships:fct_trips:end_station_key",
            check_relationships(fct, "end_station_key", dim_station, "station_id"),
        ),
        _count(
            "accepted_values:fct_trips:rider_type",
            check_accepted_values(fct, "rider_type", RIDER_TYPES),
        ),
        _count(
            "accepted_values:fct_trips:bike_type",
            check_accepted_values(fct, "bike_type", BIKE_TYPES),
        ),
        _count("unique:dim_station:station_id", check_unique(dim_station, "station_id")),
        _null_counts(
            "dim_station",
            dim_station,
            [("station_id", None), ("latitude", not_sentinel), ("longitude", not_sentinel)],
        ),
        _count(
            "accepted_values:dim_station:station_group",
            check_accepted_values(dim_station, "station_group", STATION_GROUPS),
        ),
        _count("unique:dim_date:date_day", check_unique(dim_date, "date_day")),
        _null_counts("dim_date", dim_date, [("date_day", None)]),
        _count(
            "accepted_values:dim_date:iso_day_of_week",
            check_accepted_values(dim_date, "iso_day_of_week", ISO_DAYS),
        ),
        _count(
            "unique_combination:agg_daily_station:station_key+trip_date",
            check_unique_combination(agg, ["station_key", "trip_date"]),
        ),
        _count("check_row_reconciliation", check_row_reconciliation(landed, fct)),
        _count("check_aggregate_totals", check_aggregate_totals(agg, fct)),
        _count("check_date_coverage", check_date_coverage(fct, dim_date)),
        _count("check_flag_consistency", check_flag_consistency(stg, fct)),
    ]


def run_checks_per_test(
    landed: DataFrame,
    stg: DataFrame,
    obs: DataFrame,
    fct: DataFrame,
    dim_station: DataFrame,
    dim_date: DataFrame,
    agg: DataFrame,
) -> DataFrame:
    """The 39 tests, each computed from its own check query."""
    results = sets.collect_violations(
        check_suite(landed, stg, obs, fct, dim_station, dim_date, agg)
    )
    return results.select(
        "test_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


SUITE_ORDER = (
    "unique:landing:ride_id",
    "not_null:landing:ride_id",
    "unique:stg_trips:ride_id",
    *[f"not_null:stg_trips:{c}" for c in STG_NOT_NULL],
    "accepted_values:stg_trips:rider_type",
    "accepted_values:stg_trips:bike_type",
    "not_null:int_station_observations:station_id",
    "unique:fct_trips:ride_id",
    "not_null:fct_trips:ride_id",
    "not_null:fct_trips:start_station_key",
    "not_null:fct_trips:end_station_key",
    "not_null:fct_trips:duration_seconds",
    "relationships:fct_trips:start_station_key",
    "relationships:fct_trips:end_station_key",
    "accepted_values:fct_trips:rider_type",
    "accepted_values:fct_trips:bike_type",
    "unique:dim_station:station_id",
    "not_null:dim_station:station_id",
    "not_null:dim_station:latitude",
    "not_null:dim_station:longitude",
    "accepted_values:dim_station:station_group",
    "unique:dim_date:date_day",
    "not_null:dim_date:date_day",
    "accepted_values:dim_date:iso_day_of_week",
    "unique_combination:agg_daily_station:station_key+trip_date",
    *CROSS_CHECKS,
)


def _as_rows(counts: DataFrame, tests: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """(t, rows, values) for each test, from the one row that holds all their counts."""
    rows = [F.struct(F.lit(t).alias("t"), rows.cast("bigint").alias("rows"), values.cast("bigint").alias("values")) for t, rows, values in tests]
    return counts.select(F.inline(F.array(*rows)))


def _violations(df: DataFrame, tests: Sequence[tuple[str, Column, Column | None]]) -> DataFrame:
    """(t, rows, values) for every test: rows that violate it and, if it names a value, their different values.

    One scan counts all tests. Rows are grouped by the offending values, which nearly all
    lack, so the groups are few and are merged map-side.
    """
    fails = [F.coalesce(cond, F.lit(False)) for _, cond, _ in tests]
    valued = [i for i, (_, _, value) in enumerate(tests) if value is not None]
    groups = df.groupBy(*[F.when(fails[i], tests[i][2].cast("string")).alias(f"_v{i}") for i in valued])
    counts = groups.agg(*[F.count_if(c).alias(f"_c{i}") for i, c in enumerate(fails)])
    totals = [F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(tests))]
    totals = counts.agg(*totals, *[F.count_distinct(f"_v{i}").alias(f"_v{i}") for i in valued])
    return _as_rows(totals, [(t, F.col(f"_c{i}"), F.col(f"_v{i}") if i in valued else F.lit(None)) for i, (t, _, _) in enumerate(tests)])


def _repeated_rides(relations: dict[str, DataFrame]) -> DataFrame:
    """(t, rows, values) for the uniqueness of ride IDs in several relations, through one shuffle of the IDs."""
    names = list(relations)
    held = [
        df.where(F.col("ride_id").isNotNull()).select("ride_id", *[F.lit(int(n == name)).alias(n) for n in names])
        for name, df in relations.items()
    ]
    counts = sets.collect_violations(held).groupBy("ride_id").agg(*[F.sum(n).alias(n) for n in names])
    repeated = counts.agg(*[F.count_if(F.col(n) > 1).alias(n) for n in names])
    return _as_rows(repeated, [(f"unique:{n}:ride_id", F.col(n), F.lit(None)) for n in names])


def _not_null(model: str, cols: Sequence[str], scope: Column | None = None):
    return [
        (f"not_null:{model}:{c}", F.col(c).isNull() if scope is None else scope & F.col(c).isNull(), None)
        for c in cols
    ]


def _accepted(model: str, col: str, values: Sequence):
    c = F.col(col)
    return (f"accepted_values:{model}:{col}", c.isNotNull() & ~c.isin(list(values)), c)


def _unique_failures(name: str, df: DataFrame, cols: Sequence[str], skip_nulls: bool = True) -> DataFrame:
    rows = df
    if skip_nulls:
        for c in cols:
            rows = rows.where(F.col(c).isNotNull())
    dupes = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dupes.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("test_name"), "failures"
    )


def run_checks(
    landed: DataFrame,
    stg: DataFrame,
    obs: DataFrame,
    fct: DataFrame,
    dim_station: DataFrame,
    dim_date: DataFrame,
    agg: DataFrame,
    dim_rows: int | None = None,
) -> DataFrame:
    """One row per test of the 39: test_name, failures, passed.

    Row-level tests of each relation (not-null, accepted values, flag rules,
    relationships and the row count) share one scan and one aggregate of it; the ride IDs
    of all relations are shuffled once; the calendar checks work on distinct dates. The
    station keys of the fact meet the dimension's keys through joins that
    broadcast the dimension when its row count is known to be small. All
    counts come back in one job as at most one row per test, and the result
    is assembled from them.
    """
    spark = landed.sparkSession
    flag_rules = _flag_rules()
    stg_flags = [(f"flag:{r}", F.coalesce(f != rule, F.lit(False)), None) for src, r, f, rule in flag_rules if src == "stg"]
    fct_flags = [(f"flag:{r}", F.coalesce(f != rule, F.lit(False)), None) for src, r, f, rule in flag_rules if src == "fct"]

    keys = dim_station.select(F.col("station_id").alias("_k")).distinct()
    start_keys = keys.select(F.col("_k").alias("_start_k"))
    end_keys = keys.select(F.col("_k").alias("_end_k"))
    linked = joins.join_dimension(
        fct, start_keys, fct["start_station_key"] == start_keys["_start_k"], "left", dim_rows
    )
    linked = joins.join_dimension(
        linked, end_keys, linked["end_station_key"] == end_keys["_end_k"], "left", dim_rows
    )

    def orphan(col: str, key: str) -> Column:
        return F.col(col).isNotNull() & F.col(key).isNull()

    not_sentinel = F.col("station_id") != F.lit("UNKNOWN")
    violations = sets.collect_violations(
        [
            _violations(landed, [*_not_null("landing", ["ride_id"]), ("_rows:landing", F.lit(True), None)]),
            _violations(
                stg,
                [
                    *_not_null("stg_trips", STG_NOT_NULL),
                    _accepted("stg_trips", "rider_type", RIDER_TYPES),
                    _accepted("stg_trips", "bike_type", BIKE_TYPES),
                    *stg_flags,
                ],
            ),
            _violations(obs, _not_null("int_station_observations", ["station_id"])),
            _violations(
                linked,
                [
                    *_not_null("fct_trips", ["ride_id", "start_station_key", "end_station_key", "duration_seconds"]),
                    ("relationships:fct_trips:start_station_key", orphan("start_station_key", "_start_k"), None),
                    ("relationships:fct_trips:end_station_key", orphan("end_station_key", "_end_k"), None),
                    _accepted("fct_trips", "rider_type", RIDER_TYPES),
                    _accepted("fct_trips", "bike_type", BIKE_TYPES),
                    *fct_flags,
                    ("_rows:fct", F.lit(True), None),
                ],
            ),
            _violations(
                dim_station,
                [
                    *_not_null("dim_station", ["station_id"]),
                    *_not_null("dim_station", ["latitude", "longitude"], not_sentinel),
                    _accepted("dim_station", "station_group", STATION_GROUPS),
                ],
            ),
            _violations(
                dim_date,
                [*_not_null("dim_date", ["date_day"]), _accepted("dim_date", "iso_day_of_week", ISO_DAYS)],
            ),
            agg.agg(F.sum("trips_started").cast("bigint").alias("rows")).select(
                F.lit("_rows:agg_started").alias("t"), "rows", F.lit(1).cast("bigint").alias("values")
            ),
        ]
    )
    coverage = check_date_coverage(fct, dim_date).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    counted = [
        coverage.select(F.lit("check_date_coverage").alias("t"), "rows", F.lit(None).cast("bigint").alias("values"))
    ]
    counted.append(_repeated_rides({"landing": landed, "stg_trips": stg, "fct_trips": fct}))
    for name, df, cols, skip in (
        ("unique:dim_station:station_id", dim_station, ["station_id"], True),
        ("unique:dim_date:date_day", dim_date, ["date_day"], True),
        ("unique_combination:agg_daily_station:station_key+trip_date", agg, ["station_key", "trip_date"], False),
    ):
        counted.append(
            _unique_failures(name, df, cols, skip).select(
                F.col("test_name").alias("t"), F.col("failures").alias("rows"), F.lit(None).cast("bigint").alias("values")
            )
        )
    # One job computes every count; the result has at most one row per test.
    found = {r["t"]: (r["rows"], r["values"]) for r in sets.collect_violations([violations, *counted]).collect()}

    def rows(name: str) -> int:
        return int(found.get(name, (0, 0))[0] or 0)

    def failures(name: str) -> int:
        if name.startswith("accepted_values:"):
            return int(found.get(name, (0, 0))[1] or 0)
        if name == "check_row_reconciliation":
            return int(rows("_rows:landing") != rows("_rows:fct"))
        if name == "check_aggregate_totals":
            return int(rows("_rows:agg_started") != rows("_rows:fct"))
        if name == "check_flag_consistency":
            return sum(1 for t, (n, _) in found.items() if t.startswith("flag:") and n)
        return rows(name)

    out = [(name, failures(name)) for name in SUITE_ORDER]
    return spark.createDataFrame([(n, f, f == 0) for n, f in out], schemas.CHECK_RESULTS)


def all_passed(results: DataFrame) -> bool:
    """True when every test in a ``run_checks`` result passed."""
    return results.where(~F.col("passed")).limit(1).count() == 0

