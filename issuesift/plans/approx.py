"""Approximate jobs: distinct actors and issues, and the heaviest repositories.

Their answers are estimates within stated error bounds, so they carry no
SQL statement; the tests compare them with exact counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuesift.operators import labels as lb
from issuesift.operators import sketches as sk
from issuesift.sources.tables import read_repo_events


def approx_distinct_actors_per_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct actor logins per event type, in a few kilobytes per type."""
    events = read_repo_events(spark, tables_dir).select(
        F.col("type").alias("Event_Type"), F.col("actor.login").alias("login")
    )
    return sk.approx_distinct(events, ["Event_Type"], "login", "approx_actors")


def approx_top_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories holding at least one percent of all events, with estimated counts.

    One pass over the events: each task keeps a bounded sketch of its most
    frequent repositories, and the sketches are merged.
    """
    events = read_repo_events(spark, tables_dir).select(F.col("repo.name").alias("Repo_Name"))
    hot = sk.heavy_hitters(events, "Repo_Name", min_share=0.01, max_share_missed=0.005, rel_error=0.05)
    return hot.select(F.col("key").alias("Repo_Name"), "approx_count")


def approx_distinct_issues_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct issues carrying a bug, feature or question label."""
    rows = lb.training_rows(read_repo_events(spark, tables_dir)).select("label", "Issue_ID")
    return sk.approx_distinct(rows, ["label"], "Issue_ID", "approx_issues")
