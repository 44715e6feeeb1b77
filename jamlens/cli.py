"""Command-line jobs for ``spark-submit``: the weekly load, summary rebuild, report
requests and the incremental ingest.

    spark-submit jamlens/cli.py weekly-load --landing <dir> --labels <dir> --warehouse <dir>
    spark-submit jamlens/cli.py refresh --warehouse <dir>
    spark-submit jamlens/cli.py requests --tables <dir> --run-date 2024-03-13 --out <dir>
    spark-submit jamlens/cli.py requests --tables <dir> --start 2024-03-01 --end 2024-05-31 --as-of 2024-06-11 \\
        --out <dir>
    spark-submit jamlens/cli.py ingest --landing <dir> --labels <dir> --warehouse <dir> --checkpoint <dir>

Review labels are read from a folder of review CSV files, or from a Parquet
table when the path ends in ``.parquet``. Tables go under ``--warehouse``:
``bottlenecks_wide`` (the fact), ``hourly_counts``, ``hourly_impact`` and
``skipped_archives``.
"""

from __future__ import annotations

import argparse
import os
import sys


def _labels(spark, path: str):
    from jamlens.schemas import LABEL_SCHEMA
    from jamlens.sources.files import read_label_csvs

    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(*LABEL_SCHEMA.names)
    return read_label_csvs(spark, path)


def _tables(warehouse: str) -> dict[str, str]:
    w = warehouse.rstrip("/")
    return {"fact": f"{w}/bottlenecks_wide", "counts": f"{w}/hourly_counts", "impact": f"{w}/hourly_impact",
            "skipped": f"{w}/skipped_archives"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jamlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("weekly-load", help="load landed report archives and rebuild both summaries")
    load.add_argument("--landing", required=True)
    load.add_argument("--labels", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--on-error", choices=["skip", "fail"], default="skip")
    refresh = sub.add_parser("refresh", help="rebuild both summaries from the whole fact")
    refresh.add_argument("--warehouse", required=True)
    req = sub.add_parser("requests", help="build one vendor report request per corridor")
    req.add_argument("--tables", required=True, help="folder with segments.parquet and corridors.parquet")
    req.add_argument("--run-date", help="build the weekly window, nine to three days before this date")
    req.add_argument("--start", help="first local date of a manual window")
    req.add_argument("--end")
    req.add_argument("--as-of")
    req.add_argument("--out", required=True, help="folder for the requests as JSON lines")
    ingest = sub.add_parser("ingest", help="load archives as they land, each file once")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--labels", required=True)
    ingest.add_argument("--warehouse", required=True)
    ingest.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)
    if args.command == "requests" and not args.run_date and not (args.start and args.end and args.as_of):
        parser.error("requests needs --run-date, or --start, --end and --as-of")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"jamlens-{args.command}").getOrCreate()
    if args.command == "weekly-load":
        from jamlens.plans.loading import load_reports

        t = _tables(args.warehouse)
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(args.landing)
        appended = load_reports(files, _labels(spark, args.labels), t["fact"], t["counts"], t["impact"],
                                t["skipped"], on_error=args.on_error)
        print(f"appended {appended.count()} rows")
    elif args.command == "refresh":
        from jamlens.plans.summaries import refresh_summaries
        from jamlens.sinks.fact import read_fact

        t = _tables(args.warehouse)
        refresh_summaries(read_fact(spark, t["fact"]), t["counts"], t["impact"])
    elif args.command == "requests":
        from jamlens.operators.quality import weekly_window
        from jamlens.operators.segments import report_requests
        from jamlens.plans import tables

        start, end = weekly_window(args.run_date) if args.run_date else (args.start, args.end)
        out = report_requests(tables.segments(spark, args.tables), tables.corridors(spark, args.tables),
                              start, end, args.run_date or args.as_of)
        out.write.mode("overwrite").json(args.out)
    elif args.command == "ingest":
        from jamlens.streaming.jobs import ingest_new_reports

        t = _tables(args.warehouse)
        ingest_new_reports(spark, args.landing, _labels(spark, args.labels), t["fact"], t["counts"], t["impact"],
                           args.checkpoint, t["skipped"])
    return 0


if __name__ == "__main__":
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
