"""Jobs over the stored training export: text, split, vocabulary and classifiers.

The export keeps its times as epoch milliseconds; jobs read it through
`export_times_to_timestamps` so those become timestamps of the same instant.
Model jobs tokenize and split once, store the prepared documents, and fit
and score from that stored table, so every model reads the same features and
a lost executor recomputes from Parquet rather than from the raw text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuesift.functions.keywords import code_to_label
from issuesift.functions.text import ISSUE_TEXT, TRAINING_TEXT, assemble_text, tokenize
from issuesift.models import evaluation as ev
from issuesift.models import features as ft
from issuesift.models import forest
from issuesift.models import naive_bayes as nb
from issuesift.models import svm
from issuesift.plans.sqlparts import NB_FIT_SQL as _NB_FIT_SQL
from issuesift.plans.sqlparts import text_sql as _text_sql
from issuesift.plans.sqlparts import tokens_sql as _tokens_sql
from issuesift.session import run_path, spread_to_cores
from issuesift.sources.tables import read_new_issues, read_training_export
from issuesift.sources.training import export_times_to_timestamps

SEED = 42
TEST_SHARE = 0.2
# Labelled rows, at most about this many, that the SVM and the random forest are
# fitted on; drawn by a hash of the row.  Their vocabulary and all of their passes
# grow with these rows.  Naive Bayes has no such bound.
MAX_FITTING_ROWS = 1_000_000


def read_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored training export with its epoch-millisecond times as timestamps."""
    return export_times_to_timestamps(read_training_export(spark, tables_dir))


READ_TRAINING_SET_SQL = """
SELECT Actor_Login, body, epoch_ms(Issue_CreatedAt) AS Issue_CreatedAt, Issue_ID, Issue_State,
       title, epoch_ms(Issue_UpdatedAt) AS Issue_UpdatedAt, Event_Type, issues, label
FROM training_export
"""


def row_key() -> list[Column]:
    """Split key of a training row: issue, update time in epoch ms, actor, label name."""
    return [F.col("Issue_ID"), F.unix_millis("Issue_UpdatedAt"), F.col("Actor_Login"), F.col("issues")]


def issue_key() -> list[Column]:
    """Split key that keeps every row of an issue on one side."""
    return [F.col("Issue_ID")]


def assemble_training_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's text: label name, title and body joined by spaces."""
    rows = read_training_set(spark, tables_dir)
    return rows.select("Issue_ID", assemble_text(TRAINING_TEXT).alias("text"), "label")


ASSEMBLE_TRAINING_TEXT_SQL = f"""
SELECT Issue_ID, {_text_sql(TRAINING_TEXT)} AS text, label FROM training_export
"""


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An 80/20 split with seed 42, a fixed function of each row's key."""
    rows = read_training_export(spark, tables_dir)
    return rows.select(
        "Issue_ID",
        "Issue_UpdatedAt",
        "Actor_Login",
        "issues",
        "label",
        ft.split_is_test(ft.ROW_KEY, SEED, TEST_SHARE).alias("is_test"),
    )


def _is_test_sql(key: Sequence[str]) -> str:
    return (
        f"substr(md5(concat_ws(':', '{SEED}', " + ", ".join(f"CAST({k} AS VARCHAR)" for k in key)
        + ")), 1, 8) < '33333333'"
    )


SPLIT_TRAIN_TEST_SQL = f"""
SELECT Issue_ID, Issue_UpdatedAt, Actor_Login, issues, label,
       {_is_test_sql(ft.ROW_KEY)} AS is_test
FROM training_export
"""


def split_train_test_by_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An 80/20 split of issues with seed 42: all rows of an issue on one side."""
    rows = read_training_export(spark, tables_dir)
    return rows.select(
        "Issue_ID", "label", ft.split_is_test(["Issue_ID"], SEED, TEST_SHARE).alias("is_test")
    )


SPLIT_TRAIN_TEST_BY_ISSUE_SQL = f"""
SELECT Issue_ID, label, {_is_test_sql(['Issue_ID'])} AS is_test FROM training_export
"""


def tokenize_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training text with its lower-case word tokens, repeats kept."""
    rows = read_training_set(spark, tables_dir)
    text = assemble_text(TRAINING_TEXT)
    return rows.select(text.alias("text"), tokenize(text).alias("tokens"))


TOKENIZE_TEXTS_SQL = f"""
SELECT text, {_tokens_sql('text')} AS tokens
FROM (SELECT {_text_sql(TRAINING_TEXT)} AS text FROM training_export)
"""


def _all_documents(spark: SparkSession, tables_dir: str, text_cols=TRAINING_TEXT) -> DataFrame:
    rows = spread_to_cores(read_training_set(spark, tables_dir))
    return ft.prepare_documents(rows, text_cols, split_key=None)


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct training token, numbered in code-point order, with document counts."""
    return ft.fit_vocabulary(_all_documents(spark, tables_dir))


_DOC_TERMS_SQL = f"""
SELECT DISTINCT rid, unnest(tokens) AS term FROM (
  SELECT row_number() OVER () AS rid, {_tokens_sql(_text_sql(TRAINING_TEXT))} AS tokens
  FROM training_export)
"""

FIT_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
       count(*) AS doc_count
FROM ({_DOC_TERMS_SQL}) GROUP BY term
"""


def fit_capped_vocabulary(spark: SparkSession, tables_dir: str, min_df: int = 2, max_terms: int = 50_000) -> DataFrame:
    """The frequent training tokens only: a vocabulary bounded for the driver."""
    return ft.fit_capped_vocabulary(_all_documents(spark, tables_dir), min_df, max_terms)


FIT_CAPPED_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, doc_count
FROM (SELECT term, count(*) AS doc_count FROM ({_DOC_TERMS_SQL}) GROUP BY term
      HAVING count(*) >= 2 ORDER BY doc_count DESC, term LIMIT 50000)
"""


def _new_issue_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    issues = spread_to_cores(read_new_issues(spark, tables_dir))
    return issues.select("issue_id", tokenize(assemble_text(ISSUE_TEXT)).alias("tokens"))


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw counts of each new issue's terms that occur in the training vocabulary.

    Terms outside the vocabulary are dropped by a semi join with the distinct
    training terms; adaptive execution broadcasts that side when it is small.
    """
    vocabulary = ft.document_frequencies(_all_documents(spark, tables_dir)).select("term")
    counts = ft.term_counts(_new_issue_documents(spark, tables_dir), "issue_id")
    return counts.join(vocabulary, "term", "left_semi").select("issue_id", "term", "n")


COUNT_VECTORIZE_SQL = f"""
SELECT issue_id, term, count(*) AS n FROM (
  SELECT issue_id, unnest({_tokens_sql(_text_sql(ISSUE_TEXT))}) AS term FROM new_issues)
WHERE term IN (SELECT term FROM ({_DOC_TERMS_SQL}))
GROUP BY issue_id, term
"""


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class priors and smoothed term probabilities fitted on all training rows."""
    return nb.parameters(nb.fit_naive_bayes(_all_documents(spark, tables_dir)))


NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH train AS (
  SELECT label, {_tokens_sql(_text_sql(TRAINING_TEXT))} AS tokens FROM training_export),
{_NB_FIT_SQL}
SELECT label, term, CAST(prior AS DOUBLE) AS prior, CAST(prob AS DOUBLE) AS prob FROM params
"""


def _nb_eval_sql(text_cols: Sequence[str], key: Sequence[str], model: str, confusion: bool) -> str:
    head = f"""
WITH docs AS (
  SELECT row_number() OVER () AS rid, label, {_tokens_sql(_text_sql(text_cols))} AS tokens,
         {_is_test_sql(key)} AS is_test
  FROM training_export),
train AS (SELECT * FROM docs WHERE NOT is_test),
{_NB_FIT_SQL},
test_occ AS (SELECT rid, unnest(tokens) AS term FROM docs WHERE is_test),
sums AS (SELECT t.rid, p.label, sum(ln(p.prob)) AS s FROM test_occ t JOIN params p USING (term)
         GROUP BY t.rid, p.label),
scores AS (
  SELECT d.rid, d.label AS actual, c.label AS cls,
         ln(c.n_docs * 1.0 / (SELECT count(*) FROM train)) + coalesce(s.s, 0) AS score
  FROM docs d CROSS JOIN cls c LEFT JOIN sums s ON s.rid = d.rid AND s.label = c.label
  WHERE d.is_test),
pred AS (SELECT rid, any_value(actual) AS actual,
                first(cls ORDER BY score DESC, CASE cls WHEN 'bug' THEN 0 WHEN 'feature' THEN 1 ELSE 2 END)
                  AS predicted
         FROM scores GROUP BY rid)
"""
    if confusion:
        return head + """
SELECT a.actual, p.predicted, coalesce(c.n, 0) AS count
FROM (SELECT unnest(['bug', 'feature', 'question']) AS actual) a
CROSS JOIN (SELECT unnest(['bug', 'feature', 'question']) AS predicted) p
LEFT JOIN (SELECT actual, predicted, count(*) AS n FROM pred GROUP BY ALL) c
  ON c.actual = a.actual AND c.predicted = p.predicted
"""
    return head + f"""
SELECT '{model}' AS model, (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE actual = predicted) AS n_correct,
       CAST(count(*) FILTER (WHERE actual = predicted) AS DOUBLE) / count(*) AS accuracy
FROM pred
"""


def prepared_documents(
    spark: SparkSession, tables_dir: str, text_cols: Sequence[str], by_issue: bool
) -> DataFrame:
    """Tokenize and split the export once and store it; returns the stored table.

    The stored copy gives every model the same rows and stable row ids.
    """
    rows = spread_to_cores(read_training_set(spark, tables_dir))
    key = issue_key() if by_issue else row_key()
    docs = ft.prepare_documents(rows, text_cols, key, SEED, TEST_SHARE)
    name = "documents_" + "_".join(text_cols) + ("_by_issue" if by_issue else "_by_row")
    path = run_path(spark, name)
    docs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _labelled(pred: DataFrame) -> DataFrame:
    return pred.withColumn("predicted", code_to_label("predicted_code"))


def naive_bayes_predictions(docs: DataFrame) -> DataFrame:
    """Fit on the training side, predict the test side: (row_id, label, predicted)."""
    model = nb.fit_naive_bayes(docs.filter(~F.col("is_test")))
    test = docs.filter(F.col("is_test"))
    return _labelled(nb.predict(model, test, "row_id", ("label",)))


def fitting_rows(train: DataFrame, most: int = MAX_FITTING_ROWS) -> DataFrame:
    """The rows that a vector model is fitted on: all, or a repeatable draw of about `most`."""
    share = most / max(train.count(), 1)
    return train if share >= 1 else train.filter(F.pmod(F.xxhash64("tokens", "label_code"), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_svm(docs: DataFrame) -> svm.OneVsOneSVM:
    """A one-vs-one linear SVM over the vocabulary of labelled documents."""
    train = fitting_rows(docs)
    return svm.fit_linear_svm(train, ft.count_vectorizer(ft.vocabulary_terms(train)))


def linear_svm_predictions(docs: DataFrame) -> DataFrame:
    """One-vs-one linear SVM over the training side's vocabulary."""
    model = fit_svm(docs.filter(~F.col("is_test")))
    return _labelled(svm.predict(model, docs.filter(F.col("is_test")), ("row_id", "label")))


def fit_forest(docs: DataFrame) -> forest.TextForest:
    """A random forest over the vocabulary of labelled documents."""
    train = fitting_rows(docs)
    return forest.fit_text_forest(train, ft.count_vectorizer(ft.vocabulary_terms(train)))


def random_forest_predictions(docs: DataFrame) -> DataFrame:
    """Random forest over the training side's vocabulary."""
    model = fit_forest(docs.filter(~F.col("is_test")))
    return _labelled(forest.predict(model, docs.filter(F.col("is_test")), ("row_id", "label")))


PREDICTORS = {
    "naive_bayes": naive_bayes_predictions,
    "linear_svm": linear_svm_predictions,
    "random_forest": random_forest_predictions,
}


def evaluate(
    spark: SparkSession,
    tables_dir: str,
    model: str,
    text_cols: Sequence[str] = TRAINING_TEXT,
    by_issue: bool = False,
    name: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Accuracy and confusion matrix of one model on the held-out rows.

    Both are stored side by side under the job's folder and returned read back.
    """
    docs = prepared_documents(spark, tables_dir, text_cols, by_issue)
    n_train = docs.filter(~F.col("is_test")).count()
    predictions = PREDICTORS[model](docs).cache()
    try:
        name = name or model
        base = run_path(spark, f"evaluation_{name}")
        ev.accuracy(predictions, name, n_train).write.mode("overwrite").parquet(f"{base}/accuracy")
        ev.confusion_matrix(predictions).write.mode("overwrite").parquet(f"{base}/confusion")
    finally:
        predictions.unpersist()
    return spark.read.parquet(f"{base}/accuracy"), spark.read.parquet(f"{base}/confusion")


def evaluate_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes held-out accuracy on label name, title and body, split by row."""
    return evaluate(spark, tables_dir, "naive_bayes")[0]


EVALUATE_NAIVE_BAYES_SQL = _nb_eval_sql(TRAINING_TEXT, ft.ROW_KEY, "naive_bayes", False)


def confusion_matrix_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes confusion matrix on the held-out rows."""
    return evaluate(spark, tables_dir, "naive_bayes")[1]


CONFUSION_MATRIX_NAIVE_BAYES_SQL = _nb_eval_sql(TRAINING_TEXT, ft.ROW_KEY, "naive_bayes", True)


def evaluate_naive_bayes_without_label_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes accuracy on title and body only, with issues kept on one side."""
    return evaluate(
        spark, tables_dir, "naive_bayes", ISSUE_TEXT, by_issue=True, name="naive_bayes_title_body"
    )[0]


EVALUATE_NAIVE_BAYES_WITHOUT_LABEL_TEXT_SQL = _nb_eval_sql(
    ISSUE_TEXT, ["Issue_ID"], "naive_bayes_title_body", False
)


def evaluate_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-one linear SVM held-out accuracy."""
    return evaluate(spark, tables_dir, "linear_svm")[0]


def confusion_matrix_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-one linear SVM confusion matrix on the held-out rows."""
    return evaluate(spark, tables_dir, "linear_svm")[1]


def evaluate_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest held-out accuracy."""
    return evaluate(spark, tables_dir, "random_forest")[0]


def confusion_matrix_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest confusion matrix on the held-out rows."""
    return evaluate(spark, tables_dir, "random_forest")[1]


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three classifiers on one leak-free, issue-grouped split.

    Text is title and body only; the prepared documents are stored once and
    every model reads them.
    """
    docs = prepared_documents(spark, tables_dir, ISSUE_TEXT, by_issue=True)
    results = []
    for model, predictor in PREDICTORS.items():
        predictions = predictor(docs).cache()
        try:
            results.append(ev.accuracy(predictions, model).collect()[0])
        finally:
            predictions.unpersist()
    return spark.createDataFrame(
        [(r["model"], r["n_test"], r["n_correct"], r["accuracy"]) for r in results],
        "model string, n_test bigint, n_correct bigint, accuracy double",
    )


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row as a training document, tokenized once and stored."""
    return prepared_documents(spark, tables_dir, TRAINING_TEXT, by_issue=False)


def _issues_to_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _new_issue_documents(spark, tables_dir)


def label_new_issues_naive_bayes(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Classify every unseen issue with Naive Bayes fitted on the whole export.

    The fitted model (its term table is the vocabulary) is saved for reuse.  `docs` are the
    export's documents, if `stored_documents` has prepared them already.
    """
    model = nb.fit_naive_bayes(docs or stored_documents(spark, tables_dir))
    path = run_path(spark, "models/naive_bayes")
    model.save(path)
    model = nb.load_naive_bayes(spark, path)
    pred = nb.predict(model, _issues_to_label(spark, tables_dir), "issue_id")
    return pred.select("issue_id", code_to_label("predicted_code").alias("predicted"))


LABEL_NEW_ISSUES_NAIVE_BAYES_SQL = f"""
WITH train AS (
  SELECT label, {_tokens_sql(_text_sql(TRAINING_TEXT))} AS tokens FROM training_export),
{_NB_FIT_SQL},
docs AS (SELECT issue_id, {_tokens_sql(_text_sql(ISSUE_TEXT))} AS tokens FROM new_issues),
occ_new AS (SELECT issue_id, unnest(tokens) AS term FROM docs),
sums AS (SELECT o.issue_id, p.label, sum(ln(p.prob)) AS s FROM occ_new o JOIN params p USING (term)
         GROUP BY o.issue_id, p.label),
scores AS (
  SELECT d.issue_id, c.label AS cls,
         ln(c.n_docs * 1.0 / (SELECT count(*) FROM train)) + coalesce(s.s, 0) AS score
  FROM docs d CROSS JOIN cls c LEFT JOIN sums s ON s.issue_id = d.issue_id AND s.label = c.label)
SELECT issue_id,
       first(cls ORDER BY score DESC, CASE cls WHEN 'bug' THEN 0 WHEN 'feature' THEN 1 ELSE 2 END)
         AS predicted
FROM scores GROUP BY issue_id
"""


def label_new_issues_linear_svm(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Classify every unseen issue with the one-vs-one SVM fitted on the whole export.

    The vectorizer (vocabulary) and the pairwise models are saved for reuse.
    """
    model = fit_svm(docs or stored_documents(spark, tables_dir))
    model.save(run_path(spark, "models/linear_svm"))
    pred = svm.predict(model, _issues_to_label(spark, tables_dir), ("issue_id",))
    return pred.select("issue_id", code_to_label("predicted_code").alias("predicted"))


def label_new_issues_random_forest(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Classify every unseen issue with the random forest fitted on the whole export.

    The vectorizer (vocabulary) and the forest are saved for reuse.
    """
    model = fit_forest(docs or stored_documents(spark, tables_dir))
    model.save(run_path(spark, "models/random_forest"))
    pred = forest.predict(model, _issues_to_label(spark, tables_dir), ("issue_id",))
    return pred.select("issue_id", code_to_label("predicted_code").alias("predicted"))


def save_issue_models(spark: SparkSession, tables_dir: str) -> str:
    """Fit all three classifiers on the whole export, save them and return their folder."""
    docs, folder = stored_documents(spark, tables_dir), run_path(spark, "models/issues")
    nb.fit_naive_bayes(docs).save(f"{folder}/naive_bayes")
    fit_svm(docs).save(f"{folder}/linear_svm")
    fit_forest(docs).save(f"{folder}/random_forest")
    return folder


@dataclass
class IssueModels:
    """The three saved classifiers, ready to label issues."""

    naive_bayes: nb.NaiveBayesModel
    linear_svm: svm.OneVsOneSVM
    random_forest: forest.TextForest

    def label(self, issues: DataFrame) -> DataFrame:
        """`issue_id`, `repo_name` and each model's class for issues with `title` and `body`; ids are unique."""
        kept = ("issue_id", "repo_name", "tokens")
        docs = issues.select("issue_id", "repo_name", tokenize(assemble_text(ISSUE_TEXT)).alias("tokens"))
        docs = svm.predict(self.linear_svm, docs, kept).withColumnRenamed("predicted_code", "linear_svm")
        docs = forest.predict(self.random_forest, docs, (*kept, "linear_svm")).withColumnRenamed("predicted_code", "random_forest")
        found = nb.predict(self.naive_bayes, docs, "issue_id", ("repo_name", "linear_svm", "random_forest"))
        found = found.withColumnRenamed("predicted_code", "naive_bayes")
        return found.select("issue_id", "repo_name", *(code_to_label(m).alias(m) for m in ("naive_bayes", "linear_svm", "random_forest")))


def load_issue_models(spark: SparkSession, folder: str) -> IssueModels:
    """The classifiers that `save_issue_models` stored."""
    return IssueModels(
        nb.load_naive_bayes(spark, f"{folder}/naive_bayes"),
        svm.load_linear_svm(spark, f"{folder}/linear_svm"),
        forest.load_text_forest(f"{folder}/random_forest"),
    )
