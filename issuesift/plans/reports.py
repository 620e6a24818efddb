"""The activity report jobs, one per report, and the suite that runs all of them.

Single reports read `repo_events` and let Catalyst prune the scan to the
columns the report groups on.  The suite stores the clean events once and
computes all thirteen reports from one scan with one shuffle: every event
emits one small row per report it counts in, a single aggregate counts them
all, and the rankings keep their top rows per report before a second, tiny
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuesift.functions.keywords import classify_label
from issuesift.operators import events as ev
from issuesift.operators import labels as lb
from issuesift.operators import reports as rp
from issuesift.plans.sqlparts import classify_sql, iso_instant_sql
from issuesift.session import checkpoint_root, run_path
from issuesift.sources.tables import read_repo_events


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.clean_events(read_repo_events(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified label rows per class: how many bug, feature and question labels."""
    return rp.class_counts(lb.training_rows(read_repo_events(spark, tables_dir)))


CLASS_COUNTS_SQL = f"""
SELECT label, count(*) AS count FROM (
  SELECT {classify_sql('l.name')} AS label
  FROM (SELECT unnest(payload.issue.labels) AS l FROM repo_events))
WHERE label IS NOT NULL GROUP BY label
"""


def issue_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue-bearing events per issue state."""
    return rp.issue_state_counts(_clean(spark, tables_dir))


ISSUE_STATE_COUNTS_SQL = """
SELECT payload.issue.state AS Issue_State, count(*) AS count
FROM repo_events WHERE payload.issue.state IS NOT NULL GROUP BY 1
"""


def top_issue_created_times(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The issue creation instants carried by the most events."""
    return rp.top_issue_created_times(_clean(spark, tables_dir), k)


TOP_ISSUE_CREATED_TIMES_SQL = f"""
SELECT Issue_CreatedAt, count(*) AS count FROM (
  SELECT {iso_instant_sql('payload.issue.created_at')} AS Issue_CreatedAt FROM repo_events)
WHERE Issue_CreatedAt IS NOT NULL GROUP BY 1
ORDER BY count DESC, Issue_CreatedAt ASC NULLS FIRST LIMIT 10
"""


def top_issue_update_minutes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Minutes of the hour at which issues are most often updated."""
    return rp.top_issue_update_minutes(_clean(spark, tables_dir), k)


TOP_ISSUE_UPDATE_MINUTES_SQL = f"""
SELECT CAST(minute(u) AS INTEGER) AS Minute, count(*) AS count FROM (
  SELECT {iso_instant_sql('payload.issue.updated_at')} AS u FROM repo_events)
WHERE u IS NOT NULL GROUP BY 1
ORDER BY count DESC, Minute ASC NULLS FIRST LIMIT 10
"""


def top_label_urls(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Label URLs used most often on issue events."""
    return rp.top_label_urls(_clean(spark, tables_dir), k)


TOP_LABEL_URLS_SQL = """
SELECT Label_URL, count(*) AS count FROM (
  SELECT unnest(payload.issue.labels).url AS Label_URL FROM repo_events)
GROUP BY 1 ORDER BY count DESC, Label_URL ASC NULLS FIRST LIMIT 10
"""


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per type, all types, sorted by count."""
    return rp.event_type_counts(_clean(spark, tables_dir))


EVENT_TYPE_COUNTS_SQL = """
SELECT type AS Event_Type, count(*) AS count FROM repo_events
GROUP BY 1 ORDER BY count DESC, Event_Type ASC NULLS FIRST
"""


def top_repo_event_types(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Repository and event type pairs with the most events."""
    return rp.top_repo_event_types(_clean(spark, tables_dir), k)


TOP_REPO_EVENT_TYPES_SQL = """
SELECT repo.name AS Repo_Name, type AS Event_Type, count(*) AS count FROM repo_events
GROUP BY 1, 2 ORDER BY count DESC, Repo_Name ASC NULLS FIRST, Event_Type ASC NULLS FIRST LIMIT 10
"""


def top_actors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most active actors by event count."""
    return rp.top_actors(_clean(spark, tables_dir), k)


TOP_ACTORS_SQL = """
SELECT actor.login AS Actor_Login, count(*) AS count FROM repo_events
GROUP BY 1 ORDER BY count DESC, Actor_Login ASC NULLS FIRST LIMIT 10
"""


def top_actor_event_types(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Actor and event type pairs with the most events."""
    return rp.top_actor_event_types(_clean(spark, tables_dir), k)


TOP_ACTOR_EVENT_TYPES_SQL = """
SELECT actor.login AS Actor_Login, type AS Event_Type, count(*) AS count FROM repo_events
GROUP BY 1, 2 ORDER BY count DESC, Actor_Login ASC NULLS FIRST, Event_Type ASC NULLS FIRST LIMIT 10
"""


def top_org_actor_event_types(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Actor, organisation and type triples in organisation repositories."""
    return rp.top_org_actor_event_types(read_repo_events(spark, tables_dir), k)


TOP_ORG_ACTOR_EVENT_TYPES_SQL = """
SELECT actor.login AS Actor_Login, org.login AS Organisation_Login, type AS Event_Type,
       count(*) AS count
FROM repo_events WHERE org.login IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY count DESC, Actor_Login ASC NULLS FIRST, Organisation_Login ASC NULLS FIRST,
         Event_Type ASC NULLS FIRST
LIMIT 10
"""


def top_release_tags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Release author and tag pairs with the most release events."""
    return rp.top_release_tags(_clean(spark, tables_dir), k)


TOP_RELEASE_TAGS_SQL = """
SELECT payload.release.author.login AS Release_Author_Login,
       payload.release.tag_name AS Release_Tag_Version, count(*) AS count
FROM repo_events WHERE payload.release.author.login IS NOT NULL
GROUP BY 1, 2
ORDER BY count DESC, Release_Author_Login ASC NULLS FIRST, Release_Tag_Version ASC NULLS FIRST
LIMIT 10
"""


def top_fork_owners(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Owners of new forks by fork events."""
    return rp.top_fork_owners(_clean(spark, tables_dir), k)


TOP_FORK_OWNERS_SQL = """
SELECT payload.forkee.owner.login AS Forkee_Owner_Login,
       payload.forkee.owner.repos_url AS Forkee_Owner_repo_URL, count(*) AS count
FROM repo_events WHERE payload.forkee.owner.login IS NOT NULL
GROUP BY 1, 2
ORDER BY count DESC, Forkee_Owner_Login ASC NULLS FIRST, Forkee_Owner_repo_URL ASC NULLS FIRST
LIMIT 10
"""


def top_commit_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Commit author names and repositories with the most pushed commits."""
    return rp.top_commit_authors(_clean(spark, tables_dir), k)


TOP_COMMIT_AUTHORS_SQL = """
SELECT Commits_Author_Name, Repo_Name, count(*) AS count FROM (
  SELECT unnest(payload.commits).author.name AS Commits_Author_Name, repo.name AS Repo_Name
  FROM repo_events WHERE payload.commits IS NOT NULL)
GROUP BY 1, 2
ORDER BY count DESC, Commits_Author_Name ASC NULLS FIRST, Repo_Name ASC NULLS FIRST
LIMIT 10
"""


# Reports of the suite.  Ranked reports keep their top k groups; the others
# keep every group (their keys are few: classes, states, event types).
RANKED_REPORTS = (
    "top_issue_created_times",
    "top_issue_update_minutes",
    "top_label_urls",
    "top_repo_event_types",
    "top_actors",
    "top_actor_event_types",
    "top_org_actor_event_types",
    "top_release_tags",
    "top_fork_owners",
    "top_commit_authors",
)
FULL_REPORTS = ("class_counts", "issue_state_counts", "event_type_counts")


# Clean columns the reports group on; bodies, titles and ids are never read.
REPORT_COLUMNS = (
    "Actor_Login",
    "Issue_CreatedAt",
    "Label_Name",
    "Label_URL",
    "Issue_State",
    "Issue_UpdatedAt",
    "Repo_Name",
    "Event_Type",
    "Release_Author_Login",
    "Release_Tag_Version",
    "Forkee_Owner_Login",
    "Forkee_Owner_repo_URL",
    "Commits_Author_Name",
)


def report_events(raw: DataFrame) -> DataFrame:
    """The shared table of the suite: the clean columns the reports read, and
    the organisation.  Issue bodies, the bulk of the events, are not stored."""
    return raw.select(
        *[ev.clean_column(c) for c in REPORT_COLUMNS],
        F.col("org.login").alias("Organisation_Login"),
    )


_FACTS_TYPE = "array<struct<report:string,key1:string,key2:string,key3:string>>"


def _fact(report: str, *keys: Column) -> Column:
    padded = list(keys) + [F.lit(None).cast("string")] * (3 - len(keys))
    return F.struct(
        F.lit(report).alias("report"),
        *[k.cast("string").alias(f"key{i + 1}") for i, k in enumerate(padded)],
    )


def _when(cond: Column, fact: Column) -> Column:
    return F.when(cond, fact)


def report_facts(events: DataFrame) -> DataFrame:
    """One row per (event or element, report) it counts in: (report, key1..key3).

    Keys are text that sorts like the typed value: instants are rendered with
    a fixed width and minutes are zero-padded.
    """
    c = F.col
    instant = F.date_format("Issue_CreatedAt", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    minute = F.lpad(F.minute("Issue_UpdatedAt").cast("string"), 2, "0")
    per_event = F.array(
        _when(c("Issue_State").isNotNull(), _fact("issue_state_counts", c("Issue_State"))),
        _when(c("Issue_CreatedAt").isNotNull(), _fact("top_issue_created_times", instant)),
        _when(c("Issue_UpdatedAt").isNotNull(), _fact("top_issue_update_minutes", minute)),
        _fact("event_type_counts", c("Event_Type")),
        _fact("top_repo_event_types", c("Repo_Name"), c("Event_Type")),
        _fact("top_actors", c("Actor_Login")),
        _fact("top_actor_event_types", c("Actor_Login"), c("Event_Type")),
        _when(
            c("Organisation_Login").isNotNull(),
            _fact("top_org_actor_event_types", c("Actor_Login"), c("Organisation_Login"), c("Event_Type")),
        ),
        _when(
            c("Release_Author_Login").isNotNull(),
            _fact("top_release_tags", c("Release_Author_Login"), c("Release_Tag_Version")),
        ),
        _when(
            c("Forkee_Owner_Login").isNotNull(),
            _fact("top_fork_owners", c("Forkee_Owner_Login"), c("Forkee_Owner_repo_URL")),
        ),
    )
    empty = F.array().cast(_FACTS_TYPE)
    urls = F.coalesce(F.transform("Label_URL", lambda u: _fact("top_label_urls", u)), empty)
    commits = F.coalesce(
        F.transform("Commits_Author_Name", lambda a: _fact("top_commit_authors", a, c("Repo_Name"))),
        empty,
    )
    named = F.transform("Label_Name", lambda n: classify_label(n))
    classes = F.coalesce(
        F.transform(F.filter(named, lambda x: x.isNotNull()), lambda x: _fact("class_counts", x)),
        empty,
    )
    facts = events.select(F.explode(F.concat(per_event, urls, commits, classes)).alias("f"))
    return facts.filter(F.col("f").isNotNull()).select("f.*")


def report_suite(events: DataFrame, k: int = 10) -> DataFrame:
    """All thirteen reports in long form: (report, key1, key2, key3, count, rank).

    One aggregate counts every report, and its result is checkpointed so the
    ranked and the full reports both read it instead of each re-running the
    scan and shuffle.  Ranked reports then keep rows with `rank <= k`; Spark
    applies that limit inside each task before the window's shuffle, so only
    `k` rows per report and task move.
    """
    counted = (
        report_facts(events)
        .groupBy("report", "key1", "key2", "key3")
        .agg(F.count(F.lit(1)).alias("count"))
        .checkpoint(eager=True)
    )
    order = Window.partitionBy("report").orderBy(
        F.col("count").desc(),
        F.col("key1").asc_nulls_first(),
        F.col("key2").asc_nulls_first(),
        F.col("key3").asc_nulls_first(),
    )
    ranked = (
        counted.filter(F.col("report").isin(*RANKED_REPORTS))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
    )
    full = counted.filter(F.col("report").isin(*FULL_REPORTS)).withColumn(
        "rank", F.row_number().over(order)
    )
    return ranked.unionByName(full)


def activity_report_suite(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Store the shared clean events once, then compute all thirteen reports from it."""
    checkpoint_root(spark)
    path = run_path(spark, "report_events")
    report_events(read_repo_events(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return report_suite(spark.read.parquet(path), k)
