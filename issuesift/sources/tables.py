"""Readers of the stored Parquet tables a job starts from.

Each reader declares nothing beyond the table path: Parquet carries its schema,
and Spark prunes nested columns and pushes filters into the scan, so a report
reading `payload.release.author.login` reads only that leaf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuesift.session import pin_utc, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table from a tables folder, in a UTC session."""
    pin_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_repo_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events with their archive file name (`repo_events`)."""
    return read_table(spark, tables_dir, "repo_events")


def read_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw archive lines with file name and line number (`archive_lines`)."""
    return read_table(spark, tables_dir, "archive_lines")


def read_training_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored training export with epoch-millisecond times (`training_export`)."""
    return read_table(spark, tables_dir, "training_export")


def read_new_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unseen issues to classify (`new_issues`)."""
    return read_table(spark, tables_dir, "new_issues")
