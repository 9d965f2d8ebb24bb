"""DuckDB SQL stating what each query in ``queries`` returns.

The SQL runs over the raw tables registered as views under their own names
(``trip_records``, ``trip_csv_lines``, ``refresh_requests``) and is used by
the tests as an independent statement of each result. Shared steps are
written once as CTEs and composed into each statement.
"""

from __future__ import annotations

_LANDED = r"""
landed AS (
    SELECT ride_id, rideable_type, started_at, ended_at,
           start_station_name, start_station_id, end_station_name, end_station_id,
           start_lat, start_lng, end_lat, end_lng, member_casual,
           file_month AS partition_month
    FROM trip_records
    WHERE started_at >= strptime(file_month || '01', '%Y%m%d')
      AND started_at < strptime(file_month || '01', '%Y%m%d') + INTERVAL 1 MONTH
)"""

_TRIM = r"regexp_replace({c}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def _clean(c: str) -> str:
    return f"nullif({_TRIM.format(c=c)}, '')"


_STG = f"""
stg0 AS (
    SELECT ride_id, rideable_type AS bike_type, member_casual AS rider_type, partition_month,
           started_at, ended_at,
           CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT)
               AS duration_seconds,
           {_clean('start_station_name')} AS start_station_name,
           {_clean('start_station_id')} AS start_station_id,
           {_clean('end_station_name')} AS end_station_name,
           {_clean('end_station_id')} AS end_station_id,
           start_lat, start_lng, end_lat, end_lng
    FROM landed
),
stg AS (
    SELECT *,
           start_station_id IS NULL AS is_missing_start_station,
           end_station_id IS NULL AS is_missing_end_station,
           end_lat IS NULL OR end_lng IS NULL AS is_missing_end_coords,
           duration_seconds > 86400 AS is_implausible_duration,
           duration_seconds <= 0 AS is_nonpositive_duration
    FROM stg0
)"""

_FCT = """
fct AS (
    SELECT ride_id,
           coalesce(start_station_id, 'UNKNOWN') AS start_station_key,
           coalesce(end_station_id, 'UNKNOWN') AS end_station_key,
           CAST(started_at AS DATE) AS trip_date,
           started_at, ended_at, duration_seconds,
           round(CAST(duration_seconds AS DOUBLE) / 60, 2) AS duration_minutes,
           bike_type, rider_type,
           CAST(hour(started_at) AS BIGINT) AS start_hour,
           dayname(started_at) AS day_name,
           isodow(started_at) >= 6 AS is_weekend,
           start_station_id IS NOT NULL AND end_station_id IS NOT NULL
               AND start_station_id = end_station_id AS is_round_trip,
           NOT is_implausible_duration AND NOT is_nonpositive_duration AS is_valid_duration,
           is_missing_start_station, is_missing_end_station, is_implausible_duration,
           partition_month
    FROM stg
)"""

_OBS = """
obs AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name,
           start_lat AS lat, start_lng AS lng
    FROM stg WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng
    FROM stg WHERE end_station_id IS NOT NULL
)"""

_DIM_STATION = """
complete AS (SELECT * FROM obs WHERE lat IS NOT NULL AND lng IS NOT NULL),
name_counts AS (
    SELECT station_id, station_name, count(*) AS c
    FROM complete WHERE station_name IS NOT NULL GROUP BY station_id, station_name
),
modal AS (
    SELECT station_id, station_name FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY c DESC, station_name) AS rn
        FROM name_counts
    ) WHERE rn = 1
),
positions AS (
    SELECT station_id, median(lat) AS latitude, median(lng) AS longitude,
           count(*) AS observation_count
    FROM complete GROUP BY station_id
),
station_agg AS (
    SELECT p.station_id, m.station_name, p.latitude, p.longitude,
           CAST(p.observation_count AS BIGINT) AS observation_count,
           CASE WHEN p.station_id LIKE 'SYS%' THEN 'system'
                WHEN p.station_id LIKE 'JC%' THEN 'jersey_city'
                ELSE 'nyc' END AS station_group
    FROM positions p LEFT JOIN modal m USING (station_id)
),
dim_station AS (
    SELECT * FROM station_agg
    UNION ALL
    SELECT 'UNKNOWN', 'Unknown', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), 'unknown'
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = (_LANDED, _STG)
_WITH_STG = _with(*_BASE)
_WITH_FCT = _with(*_BASE, _FCT)
_WITH_OBS = _with(*_BASE, _OBS)
_WITH_DIM_STATION = _with(*_BASE, _OBS, _DIM_STATION)

_STG_COLS = """ride_id, bike_type, rider_type, partition_month, started_at, ended_at, duration_seconds,
    start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng, is_missing_start_station, is_missing_end_station,
    is_missing_end_coords, is_implausible_duration, is_nonpositive_duration"""

_FCT_COLS = """ride_id, start_station_key, end_station_key, trip_date, started_at, ended_at,
    duration_seconds, duration_minutes, bike_type, rider_type, start_hour, day_name, is_weekend,
    is_round_trip, is_valid_duration, is_missing_start_station, is_missing_end_station,
    is_implausible_duration"""

_LANDED_COLS = """ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
    end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
    partition_month"""

STG_TRIPS_SQL = f"{_WITH_STG} SELECT {_STG_COLS} FROM stg"
INT_STATION_OBSERVATIONS_SQL = f"{_WITH_OBS} SELECT * FROM obs"
DIM_STATION_SQL = f"{_WITH_DIM_STATION} SELECT * FROM dim_station"
FCT_TRIPS_SQL = f"{_WITH_FCT} SELECT {_FCT_COLS} FROM fct"

LANDED_ROWS_SQL = f"{_with(_LANDED)} SELECT {_LANDED_COLS} FROM landed"
LAND_MONTH_202403_SQL = f"{LANDED_ROWS_SQL} WHERE partition_month = '202403'"
WRITE_MONTH_202402_SQL = f"{LANDED_ROWS_SQL} WHERE partition_month = '202402'"

LANDING_COUNTS_SQL = """
SELECT file_month AS month, count(*) AS rows_read,
       count(*) FILTER (WHERE ok) AS rows_landed,
       count(*) - count(*) FILTER (WHERE ok) AS rows_outside_month
FROM (SELECT file_month,
             coalesce(started_at >= strptime(file_month || '01', '%Y%m%d')
                  AND started_at < strptime(file_month || '01', '%Y%m%d') + INTERVAL 1 MONTH, false) AS ok
      FROM trip_records)
GROUP BY file_month"""

INGEST_AUDIT_202403_SQL = """
SELECT '202403' AS month, count(*) AS rows_read,
       count(*) FILTER (WHERE started_at >= TIMESTAMP '2024-03-01' AND started_at < TIMESTAMP '2024-04-01')
           AS rows_landed,
       count(*) - count(*) FILTER (WHERE started_at >= TIMESTAMP '2024-03-01'
                                     AND started_at < TIMESTAMP '2024-04-01') AS rows_outside_month
FROM trip_records WHERE file_month = '202403'"""

TRIM_TO_MONTH_2024_02_SQL = """
SELECT * FROM trip_records
WHERE started_at >= TIMESTAMP '2024-02-01' AND started_at < TIMESTAMP '2024-03-01'"""

TAG_PARTITION_2024_05_SQL = """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       '202405' AS partition_month
FROM trip_records WHERE file_month = '202405'"""

CHECK_LANDED_PARTITION_202402_SQL = f"""{_with(_LANDED)}
SELECT '202402' AS month, true AS present, count(*) AS rows,
       count(*) FILTER (WHERE strftime(started_at, '%Y%m') <> '202402') AS rows_outside_month,
       count(*) > 0 AND count(*) FILTER (WHERE strftime(started_at, '%Y%m') <> '202402') = 0 AS passed
FROM landed WHERE partition_month = '202402'"""

RENAME_COLUMNS_SQL = f"""{_with(_LANDED)}
SELECT ride_id, rideable_type AS bike_type, member_casual AS rider_type, partition_month,
       started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
       start_lat, start_lng, end_lat, end_lng
FROM landed"""

BLANK_TO_NULL_SQL = f"""
SELECT ride_id, {_clean('start_station_name')} AS start_station_name,
       {_clean('start_station_id')} AS start_station_id,
       {_clean('end_station_name')} AS end_station_name,
       {_clean('end_station_id')} AS end_station_id
FROM trip_records"""

FLAG_MISSING_SQL = f"""{_WITH_STG}
SELECT ride_id, is_missing_start_station, is_missing_end_station, is_missing_end_coords FROM stg"""

FLAG_DURATION_SQL = f"""{_WITH_STG}
SELECT ride_id, duration_seconds, is_implausible_duration, is_nonpositive_duration,
       NOT is_implausible_duration AND NOT is_nonpositive_duration AS is_valid_duration
FROM stg"""

DROP_INCOMPLETE_SQL = f"{_WITH_OBS} SELECT * FROM obs WHERE lat IS NOT NULL AND lng IS NOT NULL"

SENTINEL_KEYS_SQL = f"""{_WITH_STG}
SELECT ride_id, coalesce(start_station_id, 'UNKNOWN') AS start_station_key,
       coalesce(end_station_id, 'UNKNOWN') AS end_station_key
FROM stg"""

FLAG_ROUND_TRIP_SQL = f"""{_WITH_STG}
SELECT ride_id, start_station_id IS NOT NULL AND end_station_id IS NOT NULL
       AND start_station_id = end_station_id AS is_round_trip
FROM stg"""

CLASSIFY_PREFIX_SQL = f"""{_WITH_OBS}
SELECT DISTINCT station_id,
       CASE WHEN station_id LIKE 'SYS%' THEN 'system'
            WHEN station_id LIKE 'JC%' THEN 'jersey_city' ELSE 'nyc' END AS station_group
FROM obs"""


COMPARE_TOTALS_SQL = f"""{_WITH_FCT}
SELECT l.n AS left_total, r.n AS right_total, r.n - l.n AS difference
FROM (SELECT count(*) AS n FROM landed) l, (SELECT count(*) AS n FROM fct) r
WHERE l.n <> r.n"""

MODAL_NAME_SQL = f"""{_WITH_DIM_STATION}
SELECT p.station_id, m.station_name FROM positions p LEFT JOIN modal m USING (station_id)"""

MEDIAN_POSITION_SQL = f"""{_WITH_DIM_STATION}
SELECT station_id, latitude, longitude, CAST(observation_count AS BIGINT) AS observation_count
FROM positions"""


DATE_BOUNDS_SQL = f"{_WITH_FCT} SELECT min(trip_date) AS min_date, max(trip_date) AS max_date FROM fct"


DISTINCT_DATES_SQL = f"{_WITH_FCT} SELECT DISTINCT trip_date FROM fct"


STACK_ENDPOINTS_SQL = f"""{_WITH_STG}
SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat, start_lng AS lng
FROM stg
UNION ALL
SELECT end_station_id, end_station_name, end_lat, end_lng FROM stg"""

ADD_SENTINEL_MEMBER_SQL = DIM_STATION_SQL


SCALAR_STRING_SQL = f"""
SELECT ride_id, {_TRIM.format(c='start_station_id')} AS id_trimmed,
       {_clean('start_station_id')} AS id_clean,
       coalesce({_clean('start_station_id')}, 'UNKNOWN') AS station_key,
       starts_with(coalesce({_clean('start_station_id')}, 'UNKNOWN'), 'SYS') AS is_system,
       CASE WHEN starts_with(coalesce({_clean('start_station_id')}, 'UNKNOWN'), 'SYS') THEN 'system'
            WHEN starts_with(coalesce({_clean('start_station_id')}, 'UNKNOWN'), 'JC') THEN 'jersey_city'
            ELSE 'nyc' END AS station_group
FROM trip_records"""

SCALAR_DATETIME_SQL = """
SELECT ride_id, CAST(started_at AS DATE) AS trip_date,
       CAST(hour(started_at) AS BIGINT) AS start_hour,
       CAST(isodow(started_at) AS BIGINT) AS iso_day_of_week,
       dayname(started_at) AS day_name, monthname(started_at) AS month_name,
       CAST(week(started_at) AS BIGINT) AS iso_week,
       strftime(started_at, '%Y-%m') AS year_month, strftime(started_at, '%Y%m') AS start_month,
       CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT)
           AS duration_seconds,
       CAST(date_diff('day', CAST(started_at AS DATE), CAST(ended_at AS DATE)) AS BIGINT) AS days_to_end
FROM trip_records WHERE started_at IS NOT NULL"""

SCALAR_MATH_SQL = f"""{_WITH_STG}
SELECT ride_id, CAST(duration_seconds AS DOUBLE) / 60 AS minutes,
       round(CAST(duration_seconds AS DOUBLE) / 60, 2) AS duration_minutes,
       NOT (duration_seconds > 86400) AND NOT (duration_seconds <= 0) AS is_valid
FROM stg"""

CHECK_NOT_NULL_SQL = f"{_WITH_STG} SELECT ride_id, partition_month FROM stg WHERE ended_at IS NULL"

CHECK_UNIQUE_SQL = f"""{_with(_LANDED)}
SELECT ride_id AS value, count(*) AS n FROM landed WHERE ride_id IS NOT NULL
GROUP BY ride_id HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = f"""{_WITH_STG}
SELECT bike_type AS value, count(*) AS n FROM stg
WHERE bike_type IS NOT NULL AND bike_type NOT IN ('electric_bike', 'classic_bike')
GROUP BY bike_type"""

CHECK_RELATIONSHIPS_SQL = f"""{_with(*_BASE, _FCT, _OBS, _DIM_STATION)}
SELECT ride_id, end_station_key AS station_key FROM fct
WHERE end_station_key IS NOT NULL AND end_station_key NOT IN (SELECT station_id FROM dim_station)"""


CHECK_ROW_RECONCILIATION_SQL = f"""{_WITH_FCT}
SELECT s.n AS source_rows, f.n AS fact_rows, f.n - s.n AS difference
FROM (SELECT count(*) AS n FROM landed) s, (SELECT count(*) AS n FROM fct) f
WHERE s.n <> f.n"""


CHECK_STATION_NAME_COLLISIONS_SQL = f"""{_WITH_OBS}
SELECT station_name, count(DISTINCT station_id) AS id_count FROM obs
WHERE station_name IS NOT NULL GROUP BY station_name HAVING count(DISTINCT station_id) >= 2"""


def _not_null(model: str, rel: str, col: str, where: str = "") -> str:
    cond = f"{col} IS NULL" + (f" AND {where}" if where else "")
    return f"SELECT 'not_null:{model}:{col}' AS test_name, (SELECT count(*) FROM {rel} WHERE {cond}) AS failures"


def _unique(model: str, rel: str, col: str) -> str:
    return (
        f"SELECT 'unique:{model}:{col}', (SELECT count(*) FROM (SELECT {col} FROM {rel} "
        f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
    )


def _accepted(model: str, rel: str, col: str, values: str) -> str:
    return (
        f"SELECT 'accepted_values:{model}:{col}', (SELECT count(*) FROM (SELECT {col} FROM {rel} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN ({values}) GROUP BY {col}))"
    )


def _relationship(col: str) -> str:
    return (
        f"SELECT 'relationships:fct_trips:{col}', (SELECT count(*) FROM fct WHERE {col} IS NOT NULL "
        f"AND {col} NOT IN (SELECT station_id FROM dim_station))"
    )


_MONTH_KEY = r"""
CASE WHEN regexp_full_match(partition_key, '\d{4}-\d{2}-01') OR regexp_full_match(partition_key, '\d{4}-\d{2}')
          THEN substr(partition_key, 1, 4) || substr(partition_key, 6, 2)
     WHEN regexp_full_match(partition_key, '\d{6}') THEN partition_key END"""

REPLAY_REFRESH_REQUESTS_SQL = f"""{_with(_LANDED)},
reqs AS (SELECT DISTINCT request_id, partition_key FROM refresh_requests),
keyed AS (
    SELECT request_id, CASE WHEN substr(m, 5, 2) BETWEEN '01' AND '12' THEN m END AS month
    FROM (SELECT request_id, {_MONTH_KEY.strip()} AS m FROM reqs)
),
files AS (SELECT DISTINCT file_month FROM trip_records),
counts AS (SELECT partition_month, count(*) AS n FROM landed GROUP BY 1)
SELECT k.request_id, k.month,
       CASE WHEN k.month IS NULL THEN 'invalid'
            WHEN f.file_month IS NULL THEN 'no_file' ELSE 'landed' END AS outcome,
       CASE WHEN k.month IS NOT NULL AND f.file_month IS NOT NULL THEN CAST(coalesce(c.n, 0) AS BIGINT) END
           AS rows_landed
FROM keyed k
LEFT JOIN files f ON f.file_month = k.month
LEFT JOIN counts c ON c.partition_month = k.month"""

INCREMENTAL_FCT_TRIPS_SQL = f"""{_WITH_FCT}
SELECT {_FCT_COLS}, partition_month FROM fct WHERE partition_month IN ('202401', '202402', '202403')"""

DEFECT_RATE_BY_MONTH_SQL = f"""{_WITH_STG},
ride_counts AS (SELECT ride_id, count(*) AS c FROM stg GROUP BY ride_id)
SELECT partition_month, count(*) AS trips,
       count(*) FILTER (WHERE is_missing_start_station) AS missing_start_station,
       count(*) FILTER (WHERE is_missing_end_station) AS missing_end_station,
       count(*) FILTER (WHERE is_missing_end_coords) AS missing_end_coords,
       count(*) FILTER (WHERE is_implausible_duration) AS implausible_duration,
       count(*) FILTER (WHERE is_nonpositive_duration) AS nonpositive_duration,
       count(*) FILTER (WHERE duration_seconds IS NULL) AS null_duration,
       count(*) FILTER (WHERE rc.c > 1) AS repeated_ride_ids
FROM stg LEFT JOIN ride_counts rc USING (ride_id)
GROUP BY partition_month"""

SOURCE_QUALITY_PROFILE_SQL = f"""
WITH r AS (
    SELECT file_month, started_at, ended_at,
           {_clean('start_station_id')} AS sid, {_clean('end_station_id')} AS eid,
           CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT) AS secs,
           coalesce(started_at >= strptime(file_month || '01', '%Y%m%d')
                AND started_at < strptime(file_month || '01', '%Y%m%d') + INTERVAL 1 MONTH, false) AS in_month
    FROM trip_records
)
SELECT file_month, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT in_month) AS rows_outside_month,
       count(*) FILTER (WHERE sid IS NULL) AS null_start_station,
       count(*) FILTER (WHERE eid IS NULL) AS null_end_station,
       count(*) FILTER (WHERE secs > 86400) AS over_24h,
       count(*) FILTER (WHERE secs <= 0) AS nonpositive,
       count(DISTINCT sid) FILTER (WHERE NOT regexp_full_match(sid, '[0-9.]*')) AS non_numeric_start_ids
FROM r GROUP BY file_month"""


_MONTHLY_OBS = """
mobs AS (
    SELECT start_station_id AS station_id, partition_month, start_station_name AS station_name,
           start_lat AS lat, start_lng AS lng
    FROM stg WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, partition_month, end_station_name, end_lat, end_lng
    FROM stg WHERE end_station_id IS NOT NULL
),
mcomplete AS (SELECT * FROM mobs WHERE lat IS NOT NULL AND lng IS NOT NULL),
mnames AS (
    SELECT station_id, partition_month, station_name FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, partition_month ORDER BY c DESC, station_name) AS rn
        FROM (SELECT station_id, partition_month, station_name, count(*) AS c FROM mcomplete
              WHERE station_name IS NOT NULL GROUP BY ALL)
    ) WHERE rn = 1
),
mpos AS (
    SELECT station_id, partition_month, median(lat) AS latitude, median(lng) AS longitude,
           count(*) AS observation_count
    FROM mcomplete GROUP BY ALL
)"""

STATION_MONTHLY_SNAPSHOT_SQL = f"""{_with(*_BASE, _MONTHLY_OBS)}
SELECT p.station_id, p.partition_month, n.station_name, p.latitude, p.longitude,
       CAST(p.observation_count AS BIGINT) AS observation_count,
       CASE WHEN p.station_id LIKE 'SYS%' THEN 'system'
            WHEN p.station_id LIKE 'JC%' THEN 'jersey_city' ELSE 'nyc' END AS station_group
FROM mpos p LEFT JOIN mnames n USING (station_id, partition_month)"""

HOURLY_DEMAND_SQL = f"""{_WITH_FCT}
SELECT day_name, start_hour, rider_type, count(*) AS trips,
       count(*) FILTER (WHERE is_valid_duration) AS valid_trips,
       count(*) FILTER (WHERE is_round_trip) AS round_trips
FROM fct WHERE started_at IS NOT NULL GROUP BY 1, 2, 3"""

# Streams end in the same tables as their batch counterparts.
STREAM_LAND_TRIPS_SQL = LANDED_ROWS_SQL


TRIP_DURATION_PROFILE_SQL = f"""{_WITH_FCT}
SELECT bike_type, rider_type,
       CASE WHEN duration_minutes <= 5 THEN 5 WHEN duration_minutes <= 10 THEN 10
            WHEN duration_minutes <= 20 THEN 20 WHEN duration_minutes <= 30 THEN 30
            WHEN duration_minutes <= 45 THEN 45 WHEN duration_minutes <= 60 THEN 60
            WHEN duration_minutes <= 120 THEN 120 END AS band,
       count(*) AS trips, CAST(sum(duration_seconds) AS BIGINT) AS total_seconds
FROM fct WHERE is_valid_duration GROUP BY 1, 2, 3"""

RESENT_RIDES_BY_MONTH_SQL = """
WITH per_file AS (
    SELECT ride_id, file_month, max(ended_at) AS e FROM trip_records WHERE ride_id IS NOT NULL GROUP BY 1, 2
),
tagged AS (
    SELECT file_month, e,
           count(*) OVER (PARTITION BY ride_id ORDER BY file_month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS before,
           count(*) OVER (PARTITION BY ride_id ORDER BY file_month
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) > 0 AS later,
           last(e) OVER (PARTITION BY ride_id ORDER BY file_month
                         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS last_end
    FROM per_file
)
SELECT file_month, count(*) AS rides,
       count(*) FILTER (WHERE later) AS resent_later,
       count(*) FILTER (WHERE before) AS seen_before,
       count(*) FILTER (WHERE later AND last_end IS DISTINCT FROM e) AS corrected_later
FROM tagged GROUP BY file_month"""

# CSV members of the archive lines, parsed: every field is preceded by a comma
# once the line is prefixed with one, so empty fields split correctly.
_CSV_FIELD = r""",("(?:[^"]|"")*"|[^,]*)"""
_UNQUOTE = (
    "CASE WHEN f = '' THEN NULL WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END"
)
_TS_TEXT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"
_NUM_TEXT = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_TEXT_COLS = ("ride_id", "rideable_type", "start_station_name", "start_station_id",
                  "end_station_name", "end_station_id", "member_casual")
_CSV_TS_COLS = ("started_at", "ended_at")
_CSV_NUM_COLS = ("start_lat", "start_lng", "end_lat", "end_lng")
_CSV_ORDER = ("ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
              "start_station_id", "end_station_name", "end_station_id", "start_lat", "start_lng",
              "end_lat", "end_lng", "member_casual")


def _csv_bad(c: str) -> str:
    return f"(coalesce(t_{c}, '') <> '' AND {c} IS NULL)"


_CSV_PARSED = f"""
csv_members AS (
    SELECT archive, member, line_no, regexp_replace(line, '\\r$', '') AS line
    FROM trip_csv_lines
    WHERE lower(member) LIKE '%.csv' AND NOT starts_with(regexp_extract(member, '[^/]*$'), '._')
),
csv_headers AS (
    SELECT archive, member,
           list_transform(regexp_extract_all(',' || line, '{_CSV_FIELD}', 1), lambda f: {_UNQUOTE}) AS names
    FROM csv_members WHERE line_no = 1
),
csv_data AS (
    SELECT m.archive, m.member, m.line_no, h.names,
           list_transform(regexp_extract_all(',' || m.line, '{_CSV_FIELD}', 1), lambda f: {_UNQUOTE}) AS t
    FROM csv_members m JOIN csv_headers h USING (archive, member)
    WHERE m.line_no > 1 AND m.line <> ''
),
csv_texts AS (
    SELECT archive, member, line_no, len(t) <> len(names) AS bad_count,
           {", ".join(f"t[list_position(names, '{c}')] AS t_{c}" for c in _CSV_ORDER)}
    FROM csv_data
),
csv_typed AS (
    SELECT *,
           {", ".join(f"CASE WHEN regexp_full_match(t_{c}, '{_TS_TEXT}') THEN TRY_CAST(t_{c} AS TIMESTAMP) END AS {c}" for c in _CSV_TS_COLS)},
           {", ".join(f"CASE WHEN regexp_full_match(t_{c}, '{_NUM_TEXT}') THEN TRY_CAST(t_{c} AS DOUBLE) END AS {c}" for c in _CSV_NUM_COLS)},
           {", ".join(f"t_{c} AS {c}" for c in _CSV_TEXT_COLS)}
    FROM csv_texts
),
csv_parsed AS (
    SELECT archive, member, line_no, {", ".join(_CSV_ORDER)},
           CASE WHEN bad_count THEN 'field_count'
                WHEN {" OR ".join(_csv_bad(c) for c in _CSV_TS_COLS)} THEN 'timestamp'
                WHEN {" OR ".join(_csv_bad(c) for c in _CSV_NUM_COLS)} THEN 'number' END AS reason
    FROM csv_typed
),
csv_archive_state AS (
    SELECT a.archive,
           (SELECT count(DISTINCT member) FROM csv_members c WHERE c.archive = a.archive) AS csv_members,
           (SELECT count(*) FROM csv_parsed p WHERE p.archive = a.archive AND p.reason IS NOT NULL) AS bad
    FROM (SELECT DISTINCT archive FROM trip_csv_lines) a
)"""

VALIDATE_CSV_LINES_SQL = f"""WITH {_CSV_PARSED.strip()}
SELECT archive, member, line_no, reason FROM csv_parsed WHERE reason IS NOT NULL"""

READ_ZIP_CSV_202404_SQL = f"""WITH {_CSV_PARSED.strip()}
SELECT member, line_no, line FROM csv_members
WHERE archive = '202404-trips.zip' AND line_no > 1 AND line <> ''"""

READ_CSV_PINNED_202403_SQL = f"""WITH {_CSV_PARSED.strip()}
SELECT {", ".join(_CSV_ORDER)} FROM csv_parsed
WHERE archive = '202403-trips.zip'
  AND (SELECT csv_members > 0 AND bad = 0 FROM csv_archive_state WHERE archive = '202403-trips.zip')"""

LAND_MONTH_FROM_CSV_202402_SQL = f"""WITH {_CSV_PARSED.strip()}
SELECT {", ".join(_CSV_ORDER)}, '202402' AS partition_month FROM csv_parsed
WHERE archive = '202402-trips.zip'
  AND started_at >= TIMESTAMP '2024-02-01' AND started_at < TIMESTAMP '2024-03-01'
  AND (SELECT csv_members > 0 AND bad = 0 FROM csv_archive_state WHERE archive = '202402-trips.zip')"""

CSV_ARCHIVE_AUDIT_SQL = f"""WITH {_CSV_PARSED.strip()},
counts AS (
    SELECT archive, count(*) AS rows_read,
           count(*) FILTER (WHERE reason IS NULL AND strftime(started_at, '%Y%m') = substr(archive, 1, 6)) AS kept
    FROM csv_parsed GROUP BY archive
)
SELECT substr(s.archive, 1, 6) AS month, CAST(s.csv_members AS BIGINT) AS csv_members,
       CAST(coalesce(c.rows_read, 0) AS BIGINT) AS rows_read,
       CASE WHEN s.csv_members = 0 THEN 'no_csv_member' WHEN s.bad > 0 THEN 'malformed' ELSE 'landed' END AS status,
       CASE WHEN s.csv_members > 0 AND s.bad = 0 THEN CAST(coalesce(c.kept, 0) AS BIGINT) END AS rows_landed,
       CASE WHEN s.csv_members > 0 AND s.bad = 0 THEN CAST(coalesce(c.rows_read, 0) - coalesce(c.kept, 0) AS BIGINT) END
           AS rows_outside_month
FROM csv_archive_state s LEFT JOIN counts c USING (archive)"""

# A published table reads back as the model it published.
MATERIALIZE_SQL = DIM_STATION_SQL
