"""Stacking and appending rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas

# Start and end column groups of a staged trip, stacked as one observation.
ENDPOINT_GROUPS: tuple[tuple[str, str, str, str], ...] = (
    ("start_station_id", "start_station_name", "start_lat", "start_lng"),
    ("end_station_id", "end_station_name", "end_lat", "end_lng"),
)
ENDPOINT_NAMES = ("station_id", "station_name", "lat", "lng")

# The member that stands in for trips with no station recorded.
SENTINEL_STATION = ("UNKNOWN", "Unknown", None, None, 0, "unknown")


def stack_endpoints(
    df: DataFrame,
    groups: Sequence[Sequence[str]] = ENDPOINT_GROUPS,
    names: Sequence[str] = ENDPOINT_NAMES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """UNION ALL of column groups under shared names, in a single scan.

    Every input row gives one output row per group, duplicates kept, so a
    round trip gives two rows. ``keep`` columns are carried on every row.
    """
    structs = [
        F.struct(*[F.col(src).alias(dst) for src, dst in zip(group, names)]) for group in groups
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def add_sentinel_member(dim: DataFrame, row: tuple = SENTINEL_STATION) -> DataFrame:
    """Append the sentinel row, even when a real row already has its key.

    ``dim`` has the columns of the station dimension, or some of them.
    """
    sentinel = dim.sparkSession.createDataFrame([row], schemas.DIM_STATION)
    columns = [c for c in schemas.DIM_STATION.fieldNames() if c in dim.columns]
    return dim.select(*columns).unionByName(sentinel.select(*columns))


def collect_violations(labelled: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of check results that share a column layout."""
    frames = list(labelled)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
