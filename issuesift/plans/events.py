"""Jobs over the parsed events: clean table, quarantine, profiles, label rows.

Each job reads `repo_events` from a tables folder.  SQL statements in
DuckDB SQL sit beside the jobs they describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuesift.operators import events as ev
from issuesift.operators import labels as lb
from issuesift.operators import profiling as pr
from issuesift.plans.sqlparts import (
    classify_sql,
    decimal_long_sql,
    iso_instant_sql,
    label_code_sql,
)
from issuesift.functions.hours import ARCHIVE_NAME, archive_hour_start
from issuesift.schema import CLEAN_COLUMNS, RAW_COLUMNS, TRAINING, TRAINING_COLUMNS
from issuesift.session import run_path, work_path
from issuesift.sources.tables import read_repo_events, read_training_export
from issuesift.sources.training import export_times_to_timestamps, read_training_table, write_training_table


def build_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten and type the raw events; store the clean table as Parquet.

    The stored table is what the report suite reads, so flattening and
    typing run once however many reports follow.
    """
    clean = ev.clean_events(read_repo_events(spark, tables_dir))
    path = run_path(spark, "clean_events")
    clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BUILD_CLEAN_EVENTS_SQL = f"""
SELECT actor.login AS Actor_Login, actor.id AS Actor_ID,
       {iso_instant_sql('created_at')} AS Event_CreatedAt,
       {decimal_long_sql('id')} AS Event_ID,
       payload.issue.body AS body,
       {iso_instant_sql('payload.issue.created_at')} AS Issue_CreatedAt,
       payload.issue.id AS Issue_ID,
       list_transform(payload.issue.labels, lambda x: x.color) AS Label_Color,
       list_transform(payload.issue.labels, lambda x: x.name) AS Label_Name,
       list_transform(payload.issue.labels, lambda x: x.url) AS Label_URL,
       payload.issue.state AS Issue_State, payload.issue.title AS title,
       {iso_instant_sql('payload.issue.updated_at')} AS Issue_UpdatedAt,
       repo.name AS Repo_Name, type AS Event_Type,
       payload.release.author.login AS Release_Author_Login,
       payload.release.tag_name AS Release_Tag_Version,
       payload.forkee.owner.login AS Forkee_Owner_Login,
       payload.forkee.owner.repos_url AS Forkee_Owner_repo_URL,
       list_transform(payload.commits, lambda x: x.author.name) AS Commits_Author_Name
FROM repo_events
"""


def quarantine_uncastable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose id or times cannot be typed, flagged per value."""
    return ev.uncastable_events(read_repo_events(spark, tables_dir))


def _bad_time_sql(expr: str) -> str:
    return f"({expr} IS NOT NULL AND ({iso_instant_sql(expr)}) IS NULL)"


QUARANTINE_UNCASTABLE_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT source_file, id, created_at,
         (id IS NOT NULL AND ({decimal_long_sql('id')}) IS NULL) AS bad_id,
         {_bad_time_sql('created_at')} AS bad_created_at,
         (coalesce({_bad_time_sql('payload.issue.created_at')}, false)
          OR coalesce({_bad_time_sql('payload.issue.updated_at')}, false)) AS bad_issue_time
  FROM repo_events)
WHERE bad_id OR bad_created_at OR bad_issue_time
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and top-level columns of the raw and the clean event tables.

    Both figures come from one count: flattening keeps every row.
    """
    raw = read_repo_events(spark, tables_dir)
    shape = pr.table_shape(raw, "raw")
    both = F.array(
        F.struct(F.col("stage"), F.col("n_rows"), F.col("n_columns")),
        F.struct(
            F.lit("clean").alias("stage"),
            F.col("n_rows"),
            F.lit(len(CLEAN_COLUMNS)).cast("int").alias("n_columns"),
        ),
    )
    return shape.select(F.inline(both))


TABLE_SHAPE_SQL = """
SELECT 'raw' AS stage, count(*) AS n_rows, CAST(8 AS INTEGER) AS n_columns FROM repo_events
UNION ALL
SELECT 'clean', count(*), CAST(20 AS INTEGER) FROM repo_events
"""


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every top-level raw column, from one scan."""
    raw = read_repo_events(spark, tables_dir)
    return pr.null_counts(raw, [c for c in RAW_COLUMNS if c in raw.columns])


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM repo_events"
    for c in RAW_COLUMNS
)


def null_fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of nulls in each of the twenty clean columns, from one scan."""
    clean = ev.clean_events(read_repo_events(spark, tables_dir))
    return pr.null_fractions(clean, CLEAN_COLUMNS)


NULL_FRACTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_fraction "
    f"FROM ({BUILD_CLEAN_EVENTS_SQL})"
    for c in CLEAN_COLUMNS
)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of raw rows identical in every column, nested fields included."""
    raw = read_repo_events(spark, tables_dir)
    return pr.duplicate_rows(raw, ["id", "type", "created_at", "source_file"])


DUPLICATE_ROWS_SQL = """
SELECT id, type, created_at, source_file, count(*) AS count
FROM repo_events
GROUP BY id, type, created_at, actor, repo, org, payload, source_file
HAVING count(*) > 1
"""


def explode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per label element of every issue event."""
    return lb.explode_labels(read_repo_events(spark, tables_dir))


EXPLODE_LABELS_SQL = f"""
SELECT {decimal_long_sql('id')} AS Event_ID,
       CAST(pos - 1 AS INTEGER) AS label_pos,
       payload.issue.id AS Issue_ID, type AS Event_Type,
       payload.issue.labels[pos].name AS issues
FROM (SELECT *, generate_subscripts(payload.issue.labels, 1) AS pos FROM repo_events)
"""


def label_name_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct label name with its frequency, class and class code."""
    return lb.label_name_classes(read_repo_events(spark, tables_dir))


LABEL_NAME_CLASSES_SQL = f"""
SELECT issues, n_rows, label, {label_code_sql('label')} AS label_code
FROM (
  SELECT issues, count(*) AS n_rows, {classify_sql('issues')} AS label
  FROM (SELECT unnest(list_transform(payload.issue.labels, lambda x: x.name)) AS issues FROM repo_events)
  GROUP BY issues)
"""


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric class code of every stored training row."""
    return lb.encode_labels(read_training_export(spark, tables_dir))


ENCODE_LABEL_SQL = f"""
SELECT Issue_ID, issues, label, {label_code_sql('label')} AS label_code FROM training_export
"""


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the labelled training table and store it, replacing any earlier one."""
    rows = lb.training_rows(read_repo_events(spark, tables_dir))
    path = work_path(spark, "training_table", tables_dir)
    write_training_table(rows, path)
    return read_training_table(spark, path)


BUILD_TRAINING_TABLE_SQL = f"""
SELECT * FROM (
  SELECT actor.login AS Actor_Login, payload.issue.body AS body,
         {iso_instant_sql('payload.issue.created_at')} AS Issue_CreatedAt,
         payload.issue.id AS Issue_ID, payload.issue.state AS Issue_State,
         payload.issue.title AS title,
         {iso_instant_sql('payload.issue.updated_at')} AS Issue_UpdatedAt,
         type AS Event_Type,
         payload.issue.labels[pos].name AS issues,
         {classify_sql('payload.issue.labels[pos].name')} AS label,
         {decimal_long_sql('id')} AS Event_ID,
         CAST(pos - 1 AS INTEGER) AS label_pos
  FROM (SELECT *, generate_subscripts(payload.issue.labels, 1) AS pos FROM repo_events))
WHERE label IS NOT NULL
"""


def write_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the derived training table and read it back with its declared schema.

    Writing replaces the earlier copy, so a rerun leaves one copy.
    """
    rows = lb.training_rows(read_repo_events(spark, tables_dir))
    path = work_path(spark, "training_set", tables_dir)
    write_training_table(rows, path)
    return read_training_table(spark, path)


WRITE_TRAINING_SET_SQL = BUILD_TRAINING_TABLE_SQL


def deduplicated(raw: DataFrame) -> DataFrame:
    """Every event once, with the archive file that delivered it first and `n_deliveries`.

    Deliveries are equal in every column but `source_file`, nested fields included.
    """
    columns = [c for c in raw.columns if c != "source_file"]
    whole = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    hour = archive_hour_start("source_file")
    first = F.min(F.struct(hour.isNull().alias("other"), hour.alias("hour"), "source_file"))
    events = raw.groupBy(F.sha2(whole, 256).alias("_row")).agg(
        F.any_value(F.struct(*columns)).alias("_event"), first.alias("_first"), F.count(F.lit(1)).alias("n_deliveries")
    )
    return events.select("_event.*", "_first.source_file", "n_deliveries")


def deduplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the events with repeated deliveries dropped, so that reports count each event once."""
    path = run_path(spark, "deduplicated_events")
    deduplicated(read_repo_events(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path).select(
        "id",
        "type",
        "created_at",
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
        "source_file",
        "n_deliveries",
    )


DEDUPLICATE_EVENTS_SQL = f"""
SELECT id, type, created_at, actor.login AS actor_login, repo.name AS repo_name,
       first(source_file ORDER BY hour NULLS LAST, source_file) AS source_file, count(*) AS n_deliveries
FROM (SELECT *, CASE WHEN regexp_matches(source_file, '{ARCHIVE_NAME}')
                THEN strptime(regexp_extract(source_file, '{ARCHIVE_NAME}', 1), '%Y-%m-%d')
                     + to_hours(CAST(regexp_extract(source_file, '{ARCHIVE_NAME}', 2) AS INTEGER)) END AS hour
      FROM repo_events)
GROUP BY id, type, created_at, actor, repo, org, payload
"""


def extend_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the training export together with the labelled rows of the events, each row once."""
    export = export_times_to_timestamps(read_training_export(spark, tables_dir))
    derived = lb.training_rows(read_repo_events(spark, tables_dir)).select(*TRAINING_COLUMNS)
    path = run_path(spark, "extended_training_set")
    write_training_table(export.union(derived).distinct(), path)
    return read_training_table(spark, path, T.StructType([TRAINING[c] for c in TRAINING_COLUMNS]))


EXTEND_TRAINING_SET_SQL = f"""
SELECT Actor_Login, body, epoch_ms(Issue_CreatedAt) AS Issue_CreatedAt, Issue_ID, Issue_State, title,
       epoch_ms(Issue_UpdatedAt) AS Issue_UpdatedAt, Event_Type, issues, label
FROM training_export
UNION
SELECT Actor_Login, body, Issue_CreatedAt, Issue_ID, Issue_State, title, Issue_UpdatedAt, Event_Type, issues, label
FROM ({BUILD_TRAINING_TABLE_SQL})
"""
