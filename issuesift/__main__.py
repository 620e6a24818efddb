"""Command line: run a job over stored tables, load archive hours, or follow a landing folder.

    python -m issuesift list
    python -m issuesift run top_actors --tables /data/activity --output /data/reports/top_actors
    spark-submit --py-files issuesift.zip issuesift/__main__.py run activity_report_suite --tables ...
    python -m issuesift load --archives /data/archives --start 2015-01-02-0 --end 2015-01-03-0 --output /data/raw_events
    python -m issuesift stream archives --landing /data/archives --checkpoint /data/progress --output /data/raw_events

A job is any public function of `issuesift.plans` that runs from
`(spark, tables_dir)` alone (further parameters keep their defaults).
Without `--output` the first rows are printed.

`load` replaces the hours it covers, so an hour can be loaded again at any time.
`stream` processes what has landed since its last run and stops.  Malformed lines of
both go to a table beside the output, named with the ending `_quarantine`.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from issuesift.plans import approx, events, ingest, issues, reports, training, triage
from issuesift.sources.archives import read_archive_files
from issuesift.streaming import jobs as streams
from issuesift.streaming.sinks import KeyedUpsertLog

PLAN_MODULES = (events, reports, ingest, training, approx, issues, triage)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "tables_dir"] and rest_optional:
                found[name] = fn
    return dict(sorted(found.items()))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the archive hours [start, end) of a folder, replacing those hours."""
    lines = read_archive_files(spark, f"{args.archives.rstrip('/')}/*.json.gz")
    output = args.output.rstrip("/")
    ingest.load_archive_hours(lines, output, f"{output}_quarantine", args.start, args.end, args.skip_missing)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files that landed since the stream's last run."""
    output = args.output.rstrip("/")
    if args.stream == "archives":
        bad = f"{output}_quarantine"
        query = streams.ingest_stream(spark, args.landing, args.checkpoint, output, bad, landed_as="archives")
    elif args.stream == "class_counts":
        query = streams.class_count_stream(spark, args.landing, args.checkpoint, KeyedUpsertLog(output, ["label"]))
    else:
        sink = KeyedUpsertLog(output, ["window_start", "Event_Type"])
        query = streams.hourly_type_count_stream(spark, args.landing, args.checkpoint, sink)
    streams.run(query)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="issuesift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    run.add_argument("--output", help="folder to write the result to (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    hours = sub.add_parser("load", help="load archive hours into a raw events table, replacing those hours")
    hours.add_argument("--archives", required=True, help="folder holding the hourly .json.gz archives")
    hours.add_argument("--start", required=True, help="first hour, as yyyy-MM-dd-H")
    hours.add_argument("--end", required=True, help="hour after the last one")
    hours.add_argument("--output", required=True, help="folder of the raw events table")
    hours.add_argument("--skip-missing", action="store_true", help="go on when an hour has no archive")
    follow = sub.add_parser("stream", help="process what has landed in a folder since the last run")
    follow.add_argument("stream", choices=["archives", "class_counts", "hourly_type_counts"])
    follow.add_argument("--landing", required=True, help="folder where archives, or Parquet files of events, land")
    follow.add_argument("--checkpoint", required=True, help="folder for the stream's progress")
    follow.add_argument("--output", required=True, help="folder of the raw events table or of the running counts")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0]
            print(f"{name:45s} {summary}")
        return 0
    if args.command in ("load", "stream"):
        spark = SparkSession.builder.appName(f"issuesift {args.command}").getOrCreate()
        (load if args.command == "load" else stream)(spark, args)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `issuesift list`")
    spark = SparkSession.builder.appName(f"issuesift {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
