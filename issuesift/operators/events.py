"""Flattening and typing of raw events into the clean events table.

The clean table has one row per raw event, repeats kept, and twenty flat
columns.  Paths into arrays of structs (`payload.issue.labels.name`) yield an
array of that field in element order, null when the array is null.  Ids and
times are typed with `try`-style functions, so dirty text becomes null and
never fails a job; `uncastable_events` reports those values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuesift.functions.values import decimal_long, is_bad_id, is_bad_instant, iso_instant
from issuesift.operators.once import with_columns_once

# Clean column name and the raw path it comes from.
CLEAN_PATHS: tuple[tuple[str, str], ...] = (
    ("Actor_Login", "actor.login"),
    ("Actor_ID", "actor.id"),
    ("Event_CreatedAt", "created_at"),
    ("Event_ID", "id"),
    ("body", "payload.issue.body"),
    ("Issue_CreatedAt", "payload.issue.created_at"),
    ("Issue_ID", "payload.issue.id"),
    ("Label_Color", "payload.issue.labels.color"),
    ("Label_Name", "payload.issue.labels.name"),
    ("Label_URL", "payload.issue.labels.url"),
    ("Issue_State", "payload.issue.state"),
    ("title", "payload.issue.title"),
    ("Issue_UpdatedAt", "payload.issue.updated_at"),
    ("Repo_Name", "repo.name"),
    ("Event_Type", "type"),
    ("Release_Author_Login", "payload.release.author.login"),
    ("Release_Tag_Version", "payload.release.tag_name"),
    ("Forkee_Owner_Login", "payload.forkee.owner.login"),
    ("Forkee_Owner_repo_URL", "payload.forkee.owner.repos_url"),
    ("Commits_Author_Name", "payload.commits.author.name"),
)

TIME_COLUMNS = ("Event_CreatedAt", "Issue_CreatedAt", "Issue_UpdatedAt")


def drop_sparse_columns(raw: DataFrame, cols=("org",)) -> DataFrame:
    """Drop columns judged too sparse to keep, `org` by default."""
    return raw.drop(*cols)


def flatten_events(raw: DataFrame) -> DataFrame:
    """Select and rename the twenty clean paths; the row count is unchanged."""
    return raw.select(*[F.col(path).alias(name) for name, path in CLEAN_PATHS])


def cast_event_types(flat: DataFrame) -> DataFrame:
    """Type the event id as a long and the three times as UTC timestamps."""
    typed = {"Event_ID": decimal_long("Event_ID")}
    typed.update({c: iso_instant(c) for c in TIME_COLUMNS})
    return flat.withColumns(typed)


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw events to the twenty-column clean events table."""
    return cast_event_types(flatten_events(raw))


def clean_column(name: str) -> Column:
    """One clean column computed straight from the raw event columns."""
    path = dict(CLEAN_PATHS)[name]
    if name == "Event_ID":
        return decimal_long(path).alias(name)
    if name in TIME_COLUMNS:
        return iso_instant(path).alias(name)
    return F.col(path).alias(name)


def uncastable_events(raw: DataFrame) -> DataFrame:
    """Events whose id or times cannot be typed, with a flag per value.

    A null value is missing, not bad; an empty string is bad.
    """
    flags = with_columns_once(
        raw.select("source_file", "id", "created_at", "payload"),
        {
            "bad_id": is_bad_id("id"),
            "bad_created_at": is_bad_instant("created_at"),
            "bad_issue_time": F.coalesce(is_bad_instant("payload.issue.created_at"), F.lit(False))
            | F.coalesce(is_bad_instant("payload.issue.updated_at"), F.lit(False)),
        },
    )
    bad = flags.filter(F.col("bad_id") | F.col("bad_created_at") | F.col("bad_issue_time"))
    return bad.select("source_file", "id", "created_at", "bad_id", "bad_created_at", "bad_issue_time")
