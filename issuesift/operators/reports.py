"""The thirteen activity reports: grouped counts, sorts and top-k rankings.

Each report groups events (or label and commit elements) by its keys and
counts rows, repeats included.  Counting uses a partial aggregate before the
shuffle, so a hot key such as one repository holding a tenth of all events is
mostly summed where it is read.  A ranking sorts by count descending and
breaks ties on the keys ascending, nulls first, then keeps `k` groups; the
adjacent sort and limit plan as one top-k (`TakeOrderedAndProject`) that keeps
only `k` rows per task before merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per distinct key tuple, with a `count` column."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def rank_order(keys: Sequence[str]) -> list:
    """Count descending, then every key ascending with nulls first."""
    return [F.col("count").desc()] + [F.col(k).asc_nulls_first() for k in keys]


def top_counts(df: DataFrame, keys: Sequence[str], k: int | None = 10) -> DataFrame:
    """Count by `keys` and keep the `k` largest groups; `k=None` sorts them all."""
    ranked = count_by(df, keys).orderBy(*rank_order(keys))
    return ranked if k is None else ranked.limit(k)


def top_counts_non_null(df: DataFrame, key: str, k: int) -> DataFrame:
    """Top `k` non-null groups of one computed key.

    Filtering null keys before counting would be pushed into the scan and
    evaluate the key's expression twice per row; ranking `k + 1` groups, the
    null group included, then dropping it gives the same rows with one
    evaluation (a filter is never pushed below a limit).
    """
    ranked = top_counts(df, [key], k + 1)
    return ranked.filter(F.col(key).isNotNull()).limit(k)


def class_counts(training: DataFrame) -> DataFrame:
    """Classified label rows per class."""
    return count_by(training.select("label"), ["label"])


def issue_state_counts(clean: DataFrame) -> DataFrame:
    """Issue-bearing events per non-null issue state."""
    rows = clean.select("Issue_State").filter(F.col("Issue_State").isNotNull())
    return count_by(rows, ["Issue_State"])


def top_issue_created_times(clean: DataFrame, k: int = 10) -> DataFrame:
    """The exact issue creation instants carried by the most events."""
    return top_counts_non_null(clean.select("Issue_CreatedAt"), "Issue_CreatedAt", k)


def top_issue_update_minutes(clean: DataFrame, k: int = 10) -> DataFrame:
    """Minutes of the hour (UTC) at which issues are most often updated."""
    rows = clean.select(F.minute("Issue_UpdatedAt").cast("int").alias("Minute"))
    return top_counts_non_null(rows, "Minute", k)


def top_label_urls(clean: DataFrame, k: int = 10) -> DataFrame:
    """Label URLs used most often on issue events, classified or not."""
    rows = clean.select(F.explode("Label_URL").alias("Label_URL"))
    return top_counts(rows, ["Label_URL"], k)


def event_type_counts(clean: DataFrame) -> DataFrame:
    """Events per type, every type, sorted by count then type."""
    return top_counts(clean.select("Event_Type"), ["Event_Type"], None)


def top_repo_event_types(clean: DataFrame, k: int = 10) -> DataFrame:
    """Repository and event type pairs with the most events."""
    return top_counts(clean.select("Repo_Name", "Event_Type"), ["Repo_Name", "Event_Type"], k)


def top_actors(clean: DataFrame, k: int = 10) -> DataFrame:
    """The most active actors by event count."""
    return top_counts(clean.select("Actor_Login"), ["Actor_Login"], k)


def top_actor_event_types(clean: DataFrame, k: int = 10) -> DataFrame:
    """Actor and event type pairs with the most events."""
    return top_counts(clean.select("Actor_Login", "Event_Type"), ["Actor_Login", "Event_Type"], k)


def top_org_actor_event_types(raw: DataFrame, k: int = 10) -> DataFrame:
    """Actor, organisation and type triples in organisation repositories.

    Reads raw events, as the clean table has no organisation column.
    """
    rows = raw.select(
        F.col("actor.login").alias("Actor_Login"),
        F.col("org.login").alias("Organisation_Login"),
        F.col("type").alias("Event_Type"),
    ).filter(F.col("Organisation_Login").isNotNull())
    return top_counts(rows, ["Actor_Login", "Organisation_Login", "Event_Type"], k)


def top_release_tags(clean: DataFrame, k: int = 10) -> DataFrame:
    """Release author and tag pairs with the most release events."""
    keys = ["Release_Author_Login", "Release_Tag_Version"]
    rows = clean.select(*keys).filter(F.col("Release_Author_Login").isNotNull())
    return top_counts(rows, keys, k)


def top_fork_owners(clean: DataFrame, k: int = 10) -> DataFrame:
    """Owners of new forks, with their repositories URL, by fork events."""
    keys = ["Forkee_Owner_Login", "Forkee_Owner_repo_URL"]
    rows = clean.select(*keys).filter(F.col("Forkee_Owner_Login").isNotNull())
    return top_counts(rows, keys, k)


def top_commit_authors(clean: DataFrame, k: int = 10) -> DataFrame:
    """Commit author names and repositories with the most pushed commits."""
    rows = clean.filter(F.col("Commits_Author_Name").isNotNull()).select(
        F.explode("Commits_Author_Name").alias("Commits_Author_Name"), "Repo_Name"
    )
    return top_counts(rows, ["Commits_Author_Name", "Repo_Name"], k)
