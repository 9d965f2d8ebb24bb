"""A hand-worked month of eight trips, and ways to spoil it.

The rows are made up for the tests. r2 and r5 carry padded and blank
station IDs, r7 and r8 start outside the month.
"""

from __future__ import annotations

import datetime as dt

from tripmart import schemas

MONTH = "202401"


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")


# ride, type, start, end, start name, start id, end name, end id, coords, rider
ROWS = [
    ("r1", "classic_bike", "2024-01-05 08:00:00.900", "2024-01-05 08:10:00.100", "Alpha", "5980.10", "Beta", "JC009", (40.70, -74.0, 40.60, -74.0), "member"),
    ("r2", "electric_bike", "2024-01-05 23:55:00.000", "2024-01-06 00:05:30.000", "Alpha Old", " 5980.10 ", "Alpha", "5980.10", (40.72, -74.0, 40.71, -74.0), "casual"),
    ("r3", "classic_bike", "2024-01-07 10:00:00.000", "2024-01-08 10:00:00.000", "Beta East", "JC009", "Alpha", "5980.10", (40.62, -74.0, 40.73, -74.0), "member"),
    ("r4", "electric_bike", "2024-01-07 11:00:00.000", "2024-01-08 11:00:01.000", "Beta East", "JC009", None, None, (None, None, None, None), "casual"),
    ("r5", "electric_bike", "2024-01-07 12:00:00.100", "2024-01-07 12:00:00.900", None, "  ", "Depot", "SYS033", (None, None, 40.50, -74.0), "member"),
    ("r6", "classic_bike", "2024-01-31 23:59:59.999", "2024-02-01 00:01:39.000", "Pillar", "6173.08_Pillar", "Alpha", "5980.10", (40.80, -74.0, 40.90, -74.0), "member"),
    ("r7", "classic_bike", "2023-12-31 23:59:59.999", "2024-01-01 00:10:00.000", "Alpha", "5980.10", "Beta", "JC009", (40.70, -74.0, 40.60, -74.0), "member"),
    ("r8", "classic_bike", "2024-02-01 00:00:00.000", "2024-02-01 00:10:00.000", "Alpha", "5980.10", "Beta", "JC009", (40.70, -74.0, 40.60, -74.0), "member"),
]


def record_tuples(rows=ROWS, month: str = MONTH) -> list[tuple]:
    out = []
    for ride, bike, start, end, sname, sid, ename, eid, (slat, slng, elat, elng), rider in rows:
        out.append(
            (ride, bike, _ts(start), _ts(end), sname, sid, ename, eid, slat, slng, elat, elng, rider, month)
        )
    return out


def records(spark, rows=ROWS):
    return spark.createDataFrame(record_tuples(rows), schemas.TRIP_RECORDS)
