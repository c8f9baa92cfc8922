"""Command line: run a daywatch job against a folder of tables.

    python -m daywatch report   --base /data/daywatch --out /data/dq [--as-of 2024-03-01] [--regions UK,DE | catalog]
    python -m daywatch backfill --base /data/daywatch --out /data/dq --start 2024-02-01 --end 2024-03-06
    python -m daywatch query void_spike_by_store --base /data/daywatch [--as-of 2024-03-01] [--show 50]
    python -m daywatch ingest   --table product_hist --target /data/daywatch/product_hist.parquet FILE [FILE ...]

On a cluster the same module runs under ``spark-submit``; the session then
comes from the platform and keeps its own settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from daywatch import jobs
from daywatch.session import build_session
from daywatch.sources import ingest


def _regions(text: str | None) -> list[str] | str | None:
    if text == "catalog":
        return text
    return [r for r in text.split(",") if r] if text else None


def show_all(df: DataFrame) -> None:
    """Print every row of a summary: one per region and check, or one per date."""
    df.show(max(1, df.count()), truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daywatch", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run and write the daily quality report")
    rep.add_argument("--base", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--as-of")
    rep.add_argument("--regions")

    back = sub.add_parser("backfill", help="run the daily report for a date range, resumably")
    back.add_argument("--base", required=True)
    back.add_argument("--out", required=True)
    back.add_argument("--start", required=True)
    back.add_argument("--end", required=True)
    back.add_argument("--regions")

    query = sub.add_parser("query", help="run one query and print its rows")
    query.add_argument("name")
    query.add_argument("--base", required=True)
    query.add_argument("--as-of")
    query.add_argument("--show", type=int, default=50)

    load = sub.add_parser("ingest", help="load snapshot files into a date-partitioned history table")
    load.add_argument("--table", required=True, choices=["product_hist", "search_hist"])
    load.add_argument("--target", required=True)
    load.add_argument("files", nargs="+")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "report":
        status = jobs.daily_quality_report(spark, args.base, args.as_of, _regions(args.regions), args.out)
        show_all(status.orderBy("region", "section_order"))
    elif args.command == "backfill":
        exceptions = jobs.daily_quality_backfill(spark, args.base, args.start, args.end, _regions(args.regions), args.out)
        show_all(exceptions.groupBy("report_date").count().orderBy("report_date"))
    elif args.command == "query":
        job = getattr(jobs, args.name, None)
        if job is None or not callable(job):
            parser.error(f"unknown query {args.name}")
        kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(job).parameters else {}
        job(spark, args.base, **kwargs).show(args.show, truncate=False)
    elif args.command == "ingest":
        loaded = ingest.ingest(spark, args.files, args.table, args.target)
        show_all(loaded.groupBy("report_date").count().orderBy("report_date"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
