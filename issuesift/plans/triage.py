"""Issue triage: labelling archived issues, proposing labels, and measuring both against what people did."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuesift.functions.hours import ARCHIVE_NAME, archive_hour_start
from issuesift.functions.keywords import classify_label, code_to_label, label_code
from issuesift.functions.text import ISSUE_TEXT, TRAINING_TEXT, assemble_text, tokenize
from issuesift.functions.values import iso_instant
from issuesift.models import evaluation as ev
from issuesift.models import features as ft
from issuesift.models import naive_bayes as nb
from issuesift.operators import labels as lb
from issuesift.plans import training
from issuesift.plans.sqlparts import classify_sql, iso_instant_sql
from issuesift.schema import EVENT
from issuesift.session import run_path
from issuesift.sources import archives as ar
from issuesift.sources.tables import read_archive_lines, read_new_issues, read_repo_events, read_table
from issuesift.sources.training import read_training_table, write_training_table

log = logging.getLogger(__name__)

CLOSING = (
    "type string, created_at string, payload struct<action: string, "
    "issue: struct<id: bigint, created_at: string, labels: array<struct<name: string>>>>"
)


def triaged_classes(labels: DataFrame) -> DataFrame:
    """(issue_id, label): the class of each issue's latest label that has one; at equal times bug, then feature."""
    classed = labels.select("issue_id", "labelled_at", classify_label("label_name").alias("label")).filter("label is not null")
    latest = F.max_by("label", F.struct("labelled_at", -label_code("label")))
    return classed.groupBy("issue_id").agg(latest.alias("label"))


def evaluate_on_triaged_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the three classifiers on unseen issues that people labelled later.

    The confusion matrix of each model is stored and logged.
    """
    truth = triaged_classes(read_table(spark, tables_dir, "triage_labels"))
    truth = truth.join(read_new_issues(spark, tables_dir), "issue_id", "left_semi").checkpoint()
    models = {
        "naive_bayes": training.label_new_issues_naive_bayes,
        "linear_svm": training.label_new_issues_linear_svm,
        "random_forest": training.label_new_issues_random_forest,
    }
    docs = training.stored_documents(spark, tables_dir)
    folder, rows = run_path(spark, "triage_evaluation"), []
    for name, label_issues in models.items():
        judged = truth.join(label_issues(spark, tables_dir, docs), "issue_id", "left").checkpoint()
        ev.confusion_matrix(judged).write.parquet(f"{folder}/{name}")
        cells = spark.read.parquet(f"{folder}/{name}").orderBy("actual", "predicted").collect()
        log.info("%s: %s", name, ", ".join(f"{c.actual} as {c.predicted} {c['count']}" for c in cells))
        rows.append(ev.accuracy(judged, name).withColumnRenamed("n_test", "n_issues"))
    return rows[0].union(rows[1]).union(rows[2])


def repository_label_names(raw: DataFrame) -> DataFrame:
    """(repo_name, predicted, suggested_label, n_uses): each repository's most used label name per class."""
    names = raw.select(F.col("repo.name").alias("repo_name"), F.explode("payload.issue.labels.name").alias("name"))
    uses = names.groupBy("repo_name", "name").agg(F.count(F.lit(1)).alias("n"))
    classed = uses.withColumn("predicted", classify_label("name")).filter("predicted is not null")
    best = classed.groupBy("repo_name", "predicted").agg(F.min(F.struct((-F.col("n")).alias("n"), "name")).alias("best"))
    return best.select("repo_name", "predicted", F.col("best.name").alias("suggested_label"), (-F.col("best.n")).alias("n_uses"))


def suggest_repository_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every unseen issue, the label name its repository uses most for the predicted class."""
    predicted = training.label_new_issues_naive_bayes(spark, tables_dir)
    issues = read_new_issues(spark, tables_dir).select("issue_id", "repo_name").join(predicted, "issue_id", "left")
    names = repository_label_names(read_repo_events(spark, tables_dir))
    return issues.join(names, ["repo_name", "predicted"], "left").select(
        "issue_id", "repo_name", "predicted", "suggested_label", F.coalesce("n_uses", F.lit(0)).alias("n_uses")
    )


SUGGEST_REPOSITORY_LABELS_SQL = f"""
WITH predictions AS ({training.LABEL_NEW_ISSUES_NAIVE_BAYES_SQL}),
names AS (SELECT repo.name AS repo_name, unnest(list_transform(payload.issue.labels, lambda x: x.name)) AS name FROM repo_events),
uses AS (SELECT repo_name, name, {classify_sql('name')} AS predicted, count(*) AS n FROM names GROUP BY ALL),
best AS (SELECT repo_name, predicted, first(name ORDER BY n DESC, name) AS suggested_label, max(n) AS n_uses
         FROM uses WHERE predicted IS NOT NULL GROUP BY ALL)
SELECT i.issue_id, i.repo_name, p.predicted, b.suggested_label, coalesce(b.n_uses, 0) AS n_uses
FROM new_issues i JOIN predictions p USING (issue_id)
LEFT JOIN best b ON b.repo_name = i.repo_name AND b.predicted = p.predicted
"""


def label_archive_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every archived issue without a telling label, learning from those that have one.

    Malformed lines, the parsed events and the derived training table are stored.
    """
    folder = run_path(spark, "archive_labelling")
    lines = ar.archive_files_only(read_archive_lines(spark, tables_dir))
    ar.malformed_lines(lines).write.parquet(f"{folder}/quarantine")
    ar.parse_events(lines, EVENT).write.parquet(f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")
    write_training_table(lb.training_rows(events), f"{folder}/training")
    model = nb.fit_naive_bayes(ft.prepare_documents(read_training_table(spark, f"{folder}/training"), TRAINING_TEXT, split_key=None))

    telling = F.exists("payload.issue.labels", lambda x: classify_label(x["name"]).isNotNull())
    last = F.max_by(
        F.struct(F.col("repo.name").alias("repo_name"), "payload.issue.title", "payload.issue.body"),
        F.struct(archive_hour_start("source_file").alias("hour"), "line_no"),
    )
    issues = events.filter("payload.issue.id is not null").groupBy(F.col("payload.issue.id").alias("issue_id"))
    unlabelled = issues.agg(last.alias("last"), F.max(F.coalesce(telling, F.lit(False))).alias("labelled")).filter("not labelled")
    docs = unlabelled.select("issue_id", "last.*").select("issue_id", "repo_name", tokenize(assemble_text(ISSUE_TEXT)).alias("tokens"))
    predicted = code_to_label("predicted_code") if model.priors else F.lit(None).cast("string")
    return nb.predict(model, docs, "issue_id", ("repo_name",)).select("issue_id", "repo_name", predicted.alias("predicted"))


def medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n, median): exact medians of groups of any size.

    Equal values are counted first.  Counts per whole value tell which of these bins hold
    the middle, and only those bins are put in order.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n")).withColumn("bin", F.floor(value)).checkpoint()
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda *keys: F.coalesce(F.sum("n").over(earlier(*keys)), F.lit(0))
    bins = counts.groupBy(group, "bin").agg(F.sum("n").alias("n"))
    bins = bins.select(group, "bin", "n", before(group, "bin").alias("start"), F.sum("n").over(Window.partitionBy(group)).alias("total"))
    holds_middle = (F.col("start") <= F.floor(F.col("total") / 2)) & (F.col("start") + F.col("n") > F.floor((F.col("total") - 1) / 2))
    middle = bins.filter(holds_middle).select(F.col(group).alias("of"), F.col("bin").alias("at"), "start", "total")
    near = counts.join(middle, F.col(group).eqNullSafe(F.col("of")) & (F.col("bin") == F.col("at")))
    placed = near.withColumn("first", F.col("start") + before(group, "bin", value))
    holds = lambda place: (F.col("first") <= place) & (place < F.col("first") + F.col("n"))
    low, high = (F.max(F.when(holds(F.floor((F.col("total") - odd) / 2)), F.col(value))) for odd in (1, 0))
    return placed.groupBy(group).agg(F.max("total").alias("n"), ((low + high) / 2).alias("median"))


def issue_closing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, how many issues were closed and the median hours they had been open.

    An issue counts by its latest closing, once in each class its labels then had, or
    under a null label.
    """
    events = ar.parse_events(ar.archive_files_only(read_archive_lines(spark, tables_dir)), T.StructType.fromDDL(CLOSING))
    closed, opened = iso_instant("created_at"), iso_instant("payload.issue.created_at")
    closings = events.filter("type = 'IssuesEvent' and payload.action = 'closed' and payload.issue.id is not null").select(
        F.col("payload.issue.id").alias("issue_id"),
        F.struct(closed.alias("closed"), archive_hour_start("source_file").alias("hour"), "line_no").alias("order"),
        ((F.unix_micros(closed) - F.unix_micros(opened)) / 3.6e9).alias("hours"),
        F.col("payload.issue.labels.name").alias("names"),
    )
    latest = closings.filter("hours is not null").groupBy("issue_id").agg(F.max_by(F.struct("hours", "names"), "order").alias("last"))
    classes = F.array_distinct(F.array_compact(F.transform("last.names", lambda name: classify_label(name))))
    return medians(latest.select("last.hours", F.explode_outer(classes).alias("label")), "label", "hours").select(
        "label", F.col("n").alias("n_closed"), F.col("median").alias("median_hours")
    )


ISSUE_CLOSING_TIMES_SQL = f"""
WITH e AS (
  SELECT source_file, line_no, CAST(line AS JSON) AS j FROM archive_lines
  WHERE regexp_matches(source_file, '{ARCHIVE_NAME}') AND regexp_matches(line, '^\\s*\\{{') AND json_valid(line)),
c AS (
  SELECT TRY_CAST(j->'payload'->'issue'->>'id' AS BIGINT) AS issue_id, line_no, j->'payload'->'issue'->'labels' AS labels,
         {iso_instant_sql("(j->>'created_at')")} AS closed, {iso_instant_sql("(j->'payload'->'issue'->>'created_at')")} AS opened,
         strptime(regexp_extract(source_file, '{ARCHIVE_NAME}', 1), '%Y-%m-%d')
           + to_hours(CAST(regexp_extract(source_file, '{ARCHIVE_NAME}', 2) AS INTEGER)) AS hour
  FROM e WHERE (j->>'type') = 'IssuesEvent' AND (j->'payload'->>'action') = 'closed'),
l AS (
  SELECT issue_id, epoch_us(closed - opened) / 3.6e9 AS hours,
         list_distinct(list_transform(labels->>'$[*].name', lambda n: {classify_sql('n')})) AS classes
  FROM c WHERE issue_id IS NOT NULL AND closed IS NOT NULL AND opened IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY closed DESC, hour DESC, line_no DESC) = 1)
SELECT label, count(*) AS n_closed, median(hours) AS median_hours
FROM (SELECT hours, unnest(CASE WHEN len(classes) > 0 THEN classes ELSE [NULL] END) AS label FROM l) GROUP BY label
"""
