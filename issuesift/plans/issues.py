"""Issue-level jobs: the latest state of every issue, and keyword-rule coverage.

One issue appears in many events (opened, commented, relabelled, closed), so
event-grain reports count it many times.  These jobs reduce events to issues
and repositories with aggregates that combine partially before the shuffle,
so an issue or repository carried by a large share of the events is mostly
reduced where it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuesift.functions.keywords import DEFAULT_RULES, classify_label, code_to_label
from issuesift.functions.text import ISSUE_TEXT, assemble_text, tokenize
from issuesift.functions.values import iso_instant
from issuesift.models import features as ft
from issuesift.models import naive_bayes as nb
from issuesift.models.evaluation import confusion_matrix
from issuesift.operators.union import union_all
from issuesift.plans.sqlparts import NB_FIT_SQL, classify_sql, iso_instant_sql, text_sql, tokens_sql
from issuesift.session import spread_to_cores
from issuesift.sources.tables import read_new_issues, read_repo_events, read_training_export
from issuesift.sources.training import export_times_to_timestamps


def first_class(names, rules=DEFAULT_RULES):
    """Class of the first label name, in array order, that the rules classify."""
    classes = F.filter(F.transform(names, lambda n: classify_label(n, rules)), lambda c: c.isNotNull())
    return F.try_element_at(classes, F.lit(1))


def latest_issue_state(raw: DataFrame, with_body: bool = False) -> DataFrame:
    """One row per issue: its state, title, labels and class at its latest event.

    The latest event has the greatest issue update time, then event time,
    event id and archive file (nulls lowest); `max_by` keeps that event's
    values in a partial aggregate, so no issue's events are ever gathered in
    one place.  `n_events` counts every event carrying the issue.
    """
    issues = raw.filter(F.col("payload.issue.id").isNotNull()).select(
        F.col("payload.issue.id").alias("Issue_ID"),
        F.struct(
            iso_instant("payload.issue.updated_at").alias("u"),
            iso_instant("created_at").alias("c"),
            F.col("id").alias("i"),
            F.col("source_file").alias("f"),
        ).alias("order"),
        F.struct(
            F.col("repo.name").alias("Repo_Name"),
            F.col("payload.issue.state").alias("Issue_State"),
            F.col("payload.issue.title").alias("title"),
            F.col("payload.issue.labels.name").alias("labels"),
            iso_instant("payload.issue.updated_at").alias("Issue_UpdatedAt"),
            *([F.col("payload.issue.body").alias("body")] if with_body else []),
        ).alias("v"),
    )
    latest = issues.groupBy("Issue_ID").agg(
        F.max_by("v", "order").alias("v"), F.count(F.lit(1)).alias("n_events")
    )
    return latest.select(
        "Issue_ID",
        "v.Repo_Name",
        "v.Issue_State",
        "v.title",
        "v.labels",
        first_class(F.col("v.labels")).alias("label"),
        "v.Issue_UpdatedAt",
        "n_events",
        *(["v.body"] if with_body else []),
    )


def issue_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated issue table: every issue once, as of its latest event."""
    return latest_issue_state(read_repo_events(spark, tables_dir))


_LATEST_ISSUES_CTE = f"""
e AS (
  SELECT payload.issue.id AS Issue_ID, repo.name AS Repo_Name, payload.issue.state AS Issue_State,
         payload.issue.title AS title, payload.issue.body AS body,
         list_transform(payload.issue.labels, lambda x: x.name) AS labels,
         {iso_instant_sql('payload.issue.updated_at')} AS Issue_UpdatedAt,
         {iso_instant_sql('created_at')} AS c, id, source_file
  FROM repo_events WHERE payload.issue.id IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Issue_ID ORDER BY Issue_UpdatedAt DESC NULLS LAST,
           c DESC NULLS LAST, id DESC NULLS LAST, source_file DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY Issue_ID) AS n_events
  FROM e)
"""

ISSUE_LATEST_STATE_SQL = f"""
WITH {_LATEST_ISSUES_CTE}
SELECT Issue_ID, Repo_Name, Issue_State, title, labels,
       list_filter(list_transform(labels, lambda n: {classify_sql('n')}), lambda x: x IS NOT NULL)[1]
         AS label,
       Issue_UpdatedAt, n_events
FROM r WHERE rn = 1
"""


def rule_coverage(raw: DataFrame) -> DataFrame:
    """Per repository: issue events, those with labels, those the rules classify."""
    issue_events = raw.filter(F.col("payload.issue").isNotNull()).select(
        F.col("repo.name").alias("Repo_Name"),
        F.col("payload.issue.labels.name").alias("names"),
    )
    labelled = F.coalesce(F.size("names") > 0, F.lit(False))
    classified = first_class(F.col("names")).isNotNull()
    counts = issue_events.groupBy("Repo_Name").agg(
        F.count(F.lit(1)).alias("n_issue_events"),
        F.count_if(labelled).alias("n_labelled"),
        F.count_if(F.coalesce(classified, F.lit(False))).alias("n_classified"),
    )
    return counts.withColumn(
        "coverage", F.try_divide(F.col("n_classified"), F.col("n_issue_events")).cast("double")
    )


def label_rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of issue events per repository whose labels the keyword rules classify.

    Repositories with low coverage but many labelled events point at label
    vocabularies (other languages, project conventions) the rules miss.
    """
    return rule_coverage(read_repo_events(spark, tables_dir))


LABEL_RULE_COVERAGE_SQL = f"""
SELECT Repo_Name, count(*) AS n_issue_events,
       count(*) FILTER (WHERE coalesce(len(names) > 0, false)) AS n_labelled,
       count(*) FILTER (WHERE list_filter(list_transform(names, lambda n: {classify_sql('n')}),
                                          lambda x: x IS NOT NULL)[1] IS NOT NULL) AS n_classified,
       CAST(n_classified AS DOUBLE) / count(*) AS coverage
FROM (SELECT repo.name AS Repo_Name, list_transform(payload.issue.labels, lambda x: x.name) AS names
      FROM repo_events WHERE payload.issue IS NOT NULL)
GROUP BY Repo_Name
"""


def keyword_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the keyword class of each issue compares with a text model's class.

    Naive Bayes is fitted on the stored training export using title and body
    only, so the label name cannot leak into the text; it then classifies
    every issue whose latest labels the keyword rules classify, from that
    issue's latest title and body.  Nine rows, one per (keyword class,
    predicted class) with zeros filled: the diagonal is agreement, and the
    rest points at issues whose labels and text disagree.
    """
    export = spread_to_cores(export_times_to_timestamps(read_training_export(spark, tables_dir)))
    model = nb.fit_naive_bayes(ft.prepare_documents(export, ISSUE_TEXT, split_key=None))
    latest = latest_issue_state(read_repo_events(spark, tables_dir), with_body=True)
    docs = latest.filter(F.col("label").isNotNull()).select(
        "Issue_ID", "label", tokenize(assemble_text(ISSUE_TEXT)).alias("tokens")
    )
    predicted = nb.predict(model, docs, "Issue_ID", ("label",)).withColumn(
        "predicted", code_to_label("predicted_code")
    )
    matrix = confusion_matrix(predicted)
    return matrix.select(F.col("actual").alias("keyword_label"), "predicted", "count")


KEYWORD_MODEL_AGREEMENT_SQL = f"""
WITH train AS (
  SELECT label, {tokens_sql(text_sql(ISSUE_TEXT))} AS tokens FROM training_export),
{NB_FIT_SQL},
{_LATEST_ISSUES_CTE},
docs AS (
  SELECT Issue_ID, label, {tokens_sql(text_sql(ISSUE_TEXT))} AS tokens FROM (
    SELECT Issue_ID, title, body,
           list_filter(list_transform(labels, lambda n: {classify_sql('n')}),
                       lambda x: x IS NOT NULL)[1] AS label
    FROM r WHERE rn = 1)
  WHERE label IS NOT NULL),
occ_new AS (SELECT Issue_ID, unnest(tokens) AS term FROM docs),
sums AS (SELECT o.Issue_ID, p.label, sum(ln(p.prob)) AS s FROM occ_new o JOIN params p USING (term)
         GROUP BY o.Issue_ID, p.label),
scores AS (
  SELECT d.Issue_ID, d.label AS actual, c.label AS cls,
         ln(c.n_docs * 1.0 / (SELECT count(*) FROM train)) + coalesce(s.s, 0) AS score
  FROM docs d CROSS JOIN cls c LEFT JOIN sums s ON s.Issue_ID = d.Issue_ID AND s.label = c.label),
pred AS (
  SELECT Issue_ID, any_value(actual) AS actual,
         first(cls ORDER BY score DESC, CASE cls WHEN 'bug' THEN 0 WHEN 'feature' THEN 1 ELSE 2 END)
           AS predicted
  FROM scores GROUP BY Issue_ID)
SELECT a.actual AS keyword_label, p.predicted, coalesce(c.n, 0) AS count
FROM (SELECT unnest(['bug', 'feature', 'question']) AS actual) a
CROSS JOIN (SELECT unnest(['bug', 'feature', 'question']) AS predicted) p
LEFT JOIN (SELECT actual, predicted, count(*) AS n FROM pred GROUP BY ALL) c
  ON c.actual = a.actual AND c.predicted = p.predicted
"""


ISSUE_TEXT_COLUMNS = ("issue_id", "title", "body")


def append_issue_tables(spark: SparkSession, tables_dir: str, tables: Sequence[DataFrame] | None = None) -> DataFrame:
    """Every row of any number of issue tables: `issue_id`, `title` and `body`, matched by position.

    By default the issues of all events, of the training export and the unseen ones.
    """
    if tables is None:
        issue = F.col("payload.issue")
        tables = [
            read_repo_events(spark, tables_dir).filter(issue["id"].isNotNull()).select(issue["id"], issue["title"], issue["body"]),
            read_training_export(spark, tables_dir).select("Issue_ID", "title", "body"),
            read_new_issues(spark, tables_dir).select("issue_id", "title", "body"),
        ]
    return union_all(tables).toDF(*ISSUE_TEXT_COLUMNS)


APPEND_ISSUE_TABLES_SQL = """
SELECT payload.issue.id AS issue_id, payload.issue.title AS title, payload.issue.body AS body
FROM repo_events WHERE payload.issue.id IS NOT NULL
UNION ALL SELECT Issue_ID, title, body FROM training_export
UNION ALL SELECT issue_id, title, body FROM new_issues
"""
