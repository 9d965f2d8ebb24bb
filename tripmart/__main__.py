"""Run the jobs from the command line, e.g. through ``spark-submit``.

    spark-submit -m tripmart land     --source RAW --landing LANDING --month 2024-03
    spark-submit -m tripmart backfill --source RAW --landing LANDING
    spark-submit -m tripmart build    --landing LANDING --marts MARTS
    spark-submit -m tripmart refresh  --source RAW --landing LANDING --marts MARTS --month 2024-03
    spark-submit -m tripmart replay   --source RAW --landing LANDING
    spark-submit -m tripmart land-csv --source RAW --landing LANDING --month 2024-03
    spark-submit -m tripmart audit-csv --source RAW

RAW is a folder holding ``trip_records``, ``trip_csv_lines`` and
``refresh_requests`` as Parquet. Each command prints its report and exits
non-zero when a blocking check or a data test fails.
"""

from __future__ import annotations

import argparse
import sys

from tripmart.plans import jobs
from tripmart.session import build_session
from tripmart.sources import csv_lines, tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripmart", description="Bike-share trip marts on Spark")
    p.add_argument("command", choices=["land", "backfill", "build", "refresh", "replay", "land-csv", "land-zip", "audit-csv"])
    p.add_argument("--source", help="folder of raw Parquet tables, or of zip archives for land-zip")
    p.add_argument("--landing", help="landing root")
    p.add_argument("--marts", help="marts root")
    p.add_argument("--month", help="month as YYYYMM or YYYY-MM")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"tripmart-{args.command}")
    ok = True
    if args.command == "land":
        report = jobs.land_month(tables.read_trip_records(spark, args.source), args.landing, args.month)
    elif args.command == "backfill":
        report = jobs.land_all_months(tables.read_trip_records(spark, args.source), args.landing)
    elif args.command == "build":
        report = jobs.build_marts(spark, args.landing, args.marts)
        ok = all(r["passed"] for r in report.collect())
    elif args.command == "refresh":
        records = tables.read_trip_records(spark, args.source)
        report = jobs.refresh_month(spark, records, args.landing, args.marts, args.month)
        ok = all(r["passed"] for r in report.collect())
    elif args.command == "replay":
        requests = tables.read_refresh_requests(spark, args.source)
        report = jobs.replay_refresh_requests(
            spark, requests, tables.read_trip_records(spark, args.source), args.landing
        )
    elif args.command == "land-csv":
        report = jobs.land_month_from_csv(tables.read_csv_lines(spark, args.source), args.landing, args.month)
        ok = report.collect()[0]["status"] == "landed"
    elif args.command == "land-zip":
        report = jobs.land_zip_archives(spark, args.source, args.landing)
    else:
        report = csv_lines.archive_audit(tables.read_csv_lines(spark, args.source))
    report.show(100, truncate=False)
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())
