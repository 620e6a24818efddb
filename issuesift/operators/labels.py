"""Label rows: one row per label element of an issue event, and their classes.

An issue counts once per event that carries it and once per label, the grain
of the training table.  `(Event_ID, label_pos)` identifies a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuesift.functions.keywords import DEFAULT_RULES, classify_label, label_code
from issuesift.functions.values import decimal_long, iso_instant
from issuesift.schema import TRAINING


def explode_label_elements(raw: DataFrame, *keep) -> DataFrame:
    """One row per element of `payload.issue.labels`, with `label_pos` and `label`.

    Events whose label array is null or empty give no rows.  `keep` names
    further columns (expressions over the raw event) carried to every row.
    """
    return raw.select(
        *keep,
        F.posexplode("payload.issue.labels").alias("label_pos", "label_elem"),
    )


def explode_labels(raw: DataFrame) -> DataFrame:
    """(Event_ID, label_pos, Issue_ID, Event_Type, issues) per label element."""
    rows = explode_label_elements(
        raw,
        decimal_long("id").alias("Event_ID"),
        F.col("payload.issue.id").alias("Issue_ID"),
        F.col("type").alias("Event_Type"),
    )
    return rows.select(
        "Event_ID",
        F.col("label_pos").cast("int").alias("label_pos"),
        "Issue_ID",
        "Event_Type",
        F.col("label_elem.name").alias("issues"),
    )


def label_name_classes(raw: DataFrame, rules: Sequence = DEFAULT_RULES) -> DataFrame:
    """Every distinct label name with its frequency, class and class code.

    Names are counted first, with a partial aggregate before the shuffle, and
    only the distinct names are classified.
    """
    names = raw.select(F.explode("payload.issue.labels.name").alias("issues"))
    counted = names.groupBy("issues").agg(F.count(F.lit(1)).alias("n_rows"))
    with_class = counted.withColumn("label", classify_label("issues", rules))
    return with_class.withColumn("label_code", label_code("label"))


def label_rows(raw: DataFrame, rules: Sequence = DEFAULT_RULES) -> DataFrame:
    """Every label element of every issue event with its class (null if none).

    Carries the training columns, typed as in the clean events, and the row
    key `(Event_ID, label_pos)`.  Each name is classified inside the array
    before it is exploded, so the class is a generated column: a later
    `label IS NOT NULL` filter stays above the generator instead of copying
    the keyword matching into a second, pushed-down evaluation.
    """
    classified = F.transform(
        "payload.issue.labels",
        lambda elem: F.struct(
            elem["name"].alias("issues"), classify_label(elem["name"], rules).alias("label")
        ),
    )
    rows = raw.select(
        F.col("actor.login").alias("Actor_Login"),
        F.col("payload.issue.body").alias("body"),
        iso_instant("payload.issue.created_at").alias("Issue_CreatedAt"),
        F.col("payload.issue.id").alias("Issue_ID"),
        F.col("payload.issue.state").alias("Issue_State"),
        F.col("payload.issue.title").alias("title"),
        iso_instant("payload.issue.updated_at").alias("Issue_UpdatedAt"),
        F.col("type").alias("Event_Type"),
        decimal_long("id").alias("Event_ID"),
        F.posexplode(classified).alias("label_pos", "label_elem"),
    )
    return rows.select(
        *[c for c in rows.columns if c not in ("label_pos", "label_elem")],
        "label_elem.issues",
        "label_elem.label",
        F.col("label_pos").cast("int").alias("label_pos"),
    )


def keep_categorized(rows: DataFrame) -> DataFrame:
    """Label rows the keyword rules gave a class."""
    return rows.filter(F.col("label").isNotNull())


def training_set(rows: DataFrame) -> DataFrame:
    """The training columns, class stored by name, then the row key."""
    return rows.select(*[f.name for f in TRAINING.fields])


def training_rows(raw: DataFrame, rules: Sequence = DEFAULT_RULES) -> DataFrame:
    """The labelled training table: classified label rows of issue events.

    Unclassified and null label names are dropped.  Times are typed as UTC
    instants, the class is stored by name, and `(Event_ID, label_pos)` keys
    each row.
    """
    return training_set(keep_categorized(label_rows(raw, rules)))


def encode_labels(training: DataFrame) -> DataFrame:
    """Attach the numeric class code: bug 0, feature 1, question 2, else null."""
    return training.select("Issue_ID", "issues", "label", label_code("label").alias("label_code"))
