"""Jobs that land hourly archives: ingest, quarantine, audit, compaction, union.

They read `archive_lines`, the lines of landed archive files with their file
name and line number, and only ever take files named `yyyy-MM-dd-H.json.gz`.
"""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuesift.functions.hours import (
    ARCHIVE_NAME,
    archive_hour_start,
    archive_name,
    as_hour,
    hour_range,
)
from issuesift.schema import ARCHIVE_EVENT
from issuesift.session import run_path, work_path
from issuesift.functions.values import iso_instant
from issuesift.plans.sqlparts import iso_instant_sql
from issuesift.sources import archives as ar
from issuesift.sources.tables import read_archive_lines, read_repo_events

log = logging.getLogger(__name__)

SPAN_START = "2015-01-01-0"
SPAN_END = "2015-01-08-0"


class MissingHoursError(RuntimeError):
    """Hours of a requested range that have no archive."""

    def __init__(self, hours: Sequence[str]):
        self.hours = list(hours)
        super().__init__("no archive for hours: " + ", ".join(self.hours))


def present_files(lines: DataFrame, names: Sequence[str]) -> set[str]:
    """Which of the named files hold at least one row (one small distinct)."""
    found = ar.select_files(lines, names).select("source_file").distinct().collect()
    return {r["source_file"] for r in found}


def check_hours(lines: DataFrame, start, end, skip_missing: bool) -> tuple[list[str], list[str]]:
    """Archive names of the range, and those missing; fails on a gap unless skipping."""
    names = [archive_name(h) for h in hour_range(start, end)]
    present = present_files(lines, names)
    missing = [n for n in names if n not in present]
    if missing and not skip_missing:
        raise MissingHoursError(missing)
    if missing:
        log.warning("skipping hours without an archive: %s", ", ".join(missing))
    return names, missing


def record_missing(spark: SparkSession, folder: str, names: Sequence[str], missing: Sequence[str]) -> None:
    """Store which requested hours of a load had no archive, one file per range.

    One row per requested hour with a `missing` flag, under a folder named
    for the range, replacing that range's earlier record.
    """
    if not names:
        return
    rows = [(n, n in set(missing)) for n in names]
    table = spark.createDataFrame(rows, "source_file string, missing boolean")
    first, last = names[0].removesuffix(".json.gz"), names[-1].removesuffix(".json.gz")
    table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{first}--{last}")


def load_archive_hours(
    lines: DataFrame,
    events_path: str,
    quarantine_path: str,
    start,
    end,
    skip_missing: bool = False,
) -> list[str]:
    """Load the archive hours [start, end) into the raw events table.

    Valid event lines are written with every nested field, partitioned by
    archive hour; loading an hour replaces that hour's partition and leaves
    the others untouched, so reruns never duplicate events.  Malformed lines
    go to the quarantine table beside it, with file and line number, and the
    requested hours with a flag for those without an archive to a third.  The
    lines are read once per table instead of being held in between.
    Returns the names of missing hours (empty when none).
    """
    names, missing = check_hours(lines, start, end, skip_missing)
    record_missing(lines.sparkSession, f"{events_path.rstrip('/')}_missing_hours", names, missing)
    selected = ar.select_files(lines, names)
    events = ar.parse_events(ar.gathered_by_hour(selected), ARCHIVE_EVENT, "archive_hour")
    ar.write_hours(events, events_path, names)
    ar.write_hours(ar.gathered_by_hour(ar.malformed_lines(selected)), quarantine_path, names)
    return missing


def read_loaded_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The events that `load_archive_hours` has written to a table."""
    position = T.StructType.fromDDL("source_file string, line_no long")
    return ar.read_hours(spark, events_path, T.StructType([*ARCHIVE_EVENT.fields, *position.fields]))


def ingest_columns() -> list:
    """The typed columns an ingest run reports for each loaded event."""
    return [
        "source_file",
        "line_no",
        "id",
        "type",
        "created_at",
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
        F.col("org.login").alias("org_login"),
        F.col("payload.issue.id").alias("issue_id"),
    ]


def ingest_hourly_archives(
    spark: SparkSession,
    tables_dir: str,
    start=SPAN_START,
    end=SPAN_END,
    skip_missing: bool = True,
) -> DataFrame:
    """Load every archive line of an hour range into the typed raw events table.

    Missing hours are named in the log, or fail the job without
    `skip_missing`; malformed lines are quarantined beside the table.
    """
    base = run_path(spark, "raw_events")
    lines = read_archive_lines(spark, tables_dir)
    load_archive_hours(lines, f"{base}/events", f"{base}/quarantine", start, end, skip_missing)
    loaded = read_loaded_events(spark, f"{base}/events")
    # Filter on the partition column, so only the range's hour folders are listed and read.
    hours = [h.strftime("%Y-%m-%d-%H") for h in hour_range(start, end)]
    return loaded.filter(F.col("archive_hour").isin(hours)).select(*ingest_columns())


def _valid_event_sql() -> str:
    return "coalesce(regexp_matches(line, '^\\s*\\{') AND json_valid(line), false)"


INGEST_HOURLY_ARCHIVES_SQL = f"""
SELECT source_file, line_no,
       CAST(j->>'id' AS VARCHAR) AS id, j->>'type' AS type, j->>'created_at' AS created_at,
       TRY_CAST(j->'actor'->>'id' AS BIGINT) AS actor_id, j->'actor'->>'login' AS actor_login,
       j->'repo'->>'name' AS repo_name, j->'org'->>'login' AS org_login,
       TRY_CAST(j->'payload'->'issue'->>'id' AS BIGINT) AS issue_id
FROM (SELECT source_file, line_no, CAST(line AS JSON) AS j FROM archive_lines
      WHERE regexp_matches(source_file, '{ARCHIVE_NAME}')
        AND NOT regexp_matches(line, '^\\s*$') AND {_valid_event_sql()})
"""


def scan_hour_range(
    spark: SparkSession,
    tables_dir: str,
    start="2015-01-01-15",
    end="2015-01-01-17",
    skip_missing: bool = False,
) -> DataFrame:
    """Parsed events of the archive hours [start, end), by the file that holds them.

    An hour counts by its file name, not by event time, so late rows belong
    to the file that delivered them.  The file names become an `IN` filter
    pushed into the scan.  An hour with no rows is named, and fails the job
    unless skipping is asked.
    """
    events = read_repo_events(spark, tables_dir)
    names, _ = check_hours(events, start, end, skip_missing)
    return ar.select_files(events, names).select("id", "type", "created_at", "source_file")


SCAN_HOUR_RANGE_SQL = """
SELECT id, type, created_at, source_file FROM repo_events
WHERE source_file IN ('2015-01-01-15.json.gz', '2015-01-01-16.json.gz')
"""


def hour_grid(spark: SparkSession, start, end) -> DataFrame:
    """(hour_file, hour_start) for every hour of [start, end), generated by Spark."""
    lo, hi = as_hour(start), as_hour(end)
    n = max(int((hi - lo).total_seconds() // 3600), 0)
    first = F.lit(lo.strftime("%Y-%m-%d %H:00:00")).cast("timestamp")
    hours = spark.range(n).select(F.timestamp_add("HOUR", F.col("id"), first).alias("hour_start"))
    name = F.concat(
        F.date_format("hour_start", "yyyy-MM-dd"),
        F.lit("-"),
        F.hour("hour_start").cast("string"),
        F.lit(".json.gz"),
    )
    return hours.select(name.alias("hour_file"), "hour_start")


def missing_hours(lines: DataFrame, grid: DataFrame) -> DataFrame:
    """Hours of the grid without any line in a file of exactly their name."""
    present = lines.select(F.col("source_file").alias("hour_file")).distinct()
    return grid.join(present, "hour_file", "left_anti")


def missing_hours_report(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The hours of a range that have no archive file."""
    return missing_hours(read_archive_lines(spark, tables_dir), hour_grid(spark, start, end))


MISSING_HOURS_REPORT_SQL = """
SELECT strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) || '.json.gz' AS hour_file,
       h AS hour_start
FROM (SELECT unnest(generate_series(TIMESTAMP '2015-01-01 00:00:00',
                                    TIMESTAMP '2015-01-07 23:00:00', INTERVAL 1 HOUR)) AS h)
WHERE strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) || '.json.gz'
      NOT IN (SELECT DISTINCT source_file FROM archive_lines)
"""


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that are not one valid JSON event object, stored for review.

    The quarantine table is written beside the raw events table.
    """
    lines = ar.archive_files_only(read_archive_lines(spark, tables_dir))
    path = run_path(spark, "raw_events") + "/quarantine_all"
    ar.malformed_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT source_file, line_no, line FROM archive_lines
WHERE regexp_matches(source_file, '{ARCHIVE_NAME}')
  AND NOT regexp_matches(line, '^\\s*$') AND NOT ({_valid_event_sql()})
"""


def archive_hour_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: lines, blanks, malformed lines, events, late and bad times."""
    return ar.line_audit(read_archive_lines(spark, tables_dir))


ARCHIVE_HOUR_AUDIT_SQL = f"""
WITH l AS (
  SELECT source_file,
         strptime(regexp_extract(source_file, '{ARCHIVE_NAME}', 1), '%Y-%m-%d')
           + to_hours(CAST(regexp_extract(source_file, '{ARCHIVE_NAME}', 2) AS INTEGER)) AS hour_start,
         CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
              WHEN {_valid_event_sql()} THEN 'event' ELSE 'malformed' END AS kind,
         line
  FROM archive_lines WHERE regexp_matches(source_file, '{ARCHIVE_NAME}')),
t AS (
  SELECT *, CASE WHEN kind = 'event' THEN
           {iso_instant_sql("(CAST(line AS JSON)->>'created_at')")} END AS created
  FROM l)
SELECT source_file, hour_start, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'blank') AS n_blank,
       count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE kind = 'event') AS n_events,
       count(*) FILTER (WHERE kind = 'event' AND created < hour_start) AS n_late,
       count(*) FILTER (WHERE kind = 'event' AND created IS NULL) AS n_bad_time
FROM t GROUP BY source_file, hour_start
"""


def infer_event_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged type of every top-level event field over all valid archive events.

    Each valid line is parsed once to a VARIANT; its top-level fields are
    exploded and `schema_of_variant_agg` merges their types across the
    cluster.  A field whose type drifts between events merges to VARIANT.
    One row per field: its name, merged type and the events carrying it.
    """
    lines = ar.archive_files_only(read_archive_lines(spark, tables_dir))
    events = ar.classify_lines(lines, None, keep_variant=True).filter(F.col("kind") == "event")
    return spark.sql(
        "SELECT e.key AS field, schema_of_variant_agg(e.value) AS data_type, "
        "count(*) AS n_events FROM {events}, LATERAL variant_explode({events}.v) e GROUP BY e.key",
        events=events.select(F.col("_v").alias("v")),
    )


def ensure_outside(output: str, source: str) -> None:
    """Refuse an output folder inside the input folder, so a rerun never reads it."""
    out = os.path.abspath(output.removeprefix("file:")).rstrip("/") + "/"
    src = os.path.abspath(source.removeprefix("file:")).rstrip("/") + "/"
    if out.startswith(src):
        raise ValueError(f"output {output} lies inside the input folder {source}")


def compact_lines(lines: DataFrame, output: str, file_bytes: int = 2**28) -> None:
    """Write valid archive events as UTF-8 NDJSON, in file and line order.

    Non-ASCII text is written unescaped; everything else (numbers, key order,
    repeated keys) stays as it was.  The raw lines are range partitioned on
    (file, line) into files of about `file_bytes` and parsed after that, so each is
    parsed once and no task reads much more than one file's share.  A row number of
    their own lets copies of one line go to several files.
    """
    archives = ar.archive_files_only(lines)
    size = archives.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    n_files = max(1, math.ceil(size / file_bytes))
    numbered = archives.withColumn("_row", F.monotonically_increasing_id())
    placed = numbered.repartitionByRange(n_files, "source_file", "line_no", "_row").sortWithinPartitions("source_file", "line_no")
    valid = ar.classify_lines(placed, None).filter(F.col("kind") == "event")
    # A line break in valid JSON can only be white space between values.
    in_one_line = lambda text: F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
    value = in_one_line(ar.unescaped(F.col("line"))).alias("value")
    valid.select(value).write.mode("overwrite").option("compression", "none").text(output)


def compact_hourly_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine all hourly archive files into compact NDJSON and read it back."""
    output = work_path(spark, "compacted_archives", tables_dir)
    ensure_outside(output, tables_dir)
    compact_lines(read_archive_lines(spark, tables_dir), output)
    back = spark.read.schema(
        "id string, type string, created_at string, actor struct<login:string>, repo struct<name:string>"
    ).json(output)
    return back.select(
        "id",
        "type",
        "created_at",
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
    )


COMPACT_HOURLY_ARCHIVES_SQL = f"""
SELECT CAST(j->>'id' AS VARCHAR) AS id, j->>'type' AS type, j->>'created_at' AS created_at,
       j->'actor'->>'login' AS actor_login, j->'repo'->>'name' AS repo_name
FROM (SELECT CAST(line AS JSON) AS j FROM archive_lines
      WHERE regexp_matches(source_file, '{ARCHIVE_NAME}')
        AND NOT regexp_matches(line, '^\\s*$') AND {_valid_event_sql()})
"""


def union_event_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the parsed archive events to the event table by column name.

    Columns and nested fields one side lacks are null on that side; nothing
    is removed, so the row count is the sum of both inputs.
    """
    stored = read_repo_events(spark, tables_dir).withColumn("origin", F.lit("repo_events"))
    parsed = ar.parse_events(
        ar.archive_files_only(read_archive_lines(spark, tables_dir)), ARCHIVE_EVENT
    ).withColumn("origin", F.lit("archive_lines"))
    both = stored.unionByName(parsed.drop("line_no"), allowMissingColumns=True)
    return both.select(
        "origin",
        "id",
        "type",
        "created_at",
        F.col("repo.name").alias("repo_name"),
        "source_file",
        F.col("payload.issue.id").alias("issue_id"),
    )


UNION_EVENT_SOURCES_SQL = f"""
SELECT 'repo_events' AS origin, id, type, created_at, repo.name AS repo_name, source_file,
       payload.issue.id AS issue_id
FROM repo_events
UNION ALL
SELECT 'archive_lines', CAST(j->>'id' AS VARCHAR), j->>'type', j->>'created_at',
       j->'repo'->>'name', source_file, TRY_CAST(j->'payload'->'issue'->>'id' AS BIGINT)
FROM (SELECT source_file, CAST(line AS JSON) AS j FROM archive_lines
      WHERE regexp_matches(source_file, '{ARCHIVE_NAME}')
        AND NOT regexp_matches(line, '^\\s*$') AND {_valid_event_sql()})
"""


def watermark_late_audit(spark: SparkSession, tables_dir: str, delay_hours: int = 12) -> DataFrame:
    """Per archive file: events a stream with a `delay_hours` watermark would drop.

    Files are taken in archive-hour order, as a stream receives them.  The
    watermark when a file arrives is the latest event time of all earlier
    files minus the delay; an event is beyond it when its hourly window ended
    before that watermark.  Per-file maxima are one row per file, so the
    running maximum is a window over that small table, which is joined back to
    the events.
    """
    events = read_repo_events(spark, tables_dir).select(
        "source_file", iso_instant("created_at").alias("t")
    )
    per_file = events.groupBy("source_file").agg(
        F.max("t").alias("_file_max"),
        F.count(F.lit(1)).alias("n_events"),
        F.count("t").alias("n_timed"),
    ).withColumn("hour_start", archive_hour_start("source_file"))
    earlier = Window.orderBy(F.col("hour_start").asc_nulls_last(), "source_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marks = per_file.withColumn(
        "_watermark", F.max("_file_max").over(earlier) - F.expr(f"INTERVAL {int(delay_hours)} HOURS")
    ).checkpoint(eager=True)
    side = marks.select("source_file", "_watermark")
    window_end = F.date_trunc("hour", "t") + F.expr("INTERVAL 1 HOUR")
    late = events.join(side, "source_file").groupBy("source_file").agg(
        F.count_if(window_end < F.col("_watermark")).alias("n_beyond_watermark")
    )
    return marks.join(late, "source_file", "left").select(
        "source_file",
        "hour_start",
        "n_events",
        "n_timed",
        F.coalesce("n_beyond_watermark", F.lit(0)).alias("n_beyond_watermark"),
    )


WATERMARK_LATE_AUDIT_SQL = f"""
WITH e AS (SELECT source_file, {iso_instant_sql('created_at')} AS t FROM repo_events),
f AS (
  SELECT source_file, max(t) AS file_max, count(*) AS n_events, count(t) AS n_timed,
         CASE WHEN regexp_matches(source_file, '{ARCHIVE_NAME}')
              THEN strptime(regexp_extract(source_file, '{ARCHIVE_NAME}', 1), '%Y-%m-%d')
                   + to_hours(CAST(regexp_extract(source_file, '{ARCHIVE_NAME}', 2) AS INTEGER)) END
           AS hour_start
  FROM e GROUP BY source_file),
m AS (
  SELECT *, max(file_max) OVER (ORDER BY hour_start ASC NULLS LAST, source_file
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 12 HOUR AS watermark
  FROM f)
SELECT m.source_file, m.hour_start, m.n_events, m.n_timed,
       count(*) FILTER (WHERE date_trunc('hour', e.t) + INTERVAL 1 HOUR < m.watermark) AS n_beyond_watermark
FROM m JOIN e USING (source_file)
GROUP BY m.source_file, m.hour_start, m.n_events, m.n_timed
"""
