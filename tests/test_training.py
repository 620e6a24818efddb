"""Training-export jobs against their SQL statements, plus model properties."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from issuesift.functions.text import tokenize
from issuesift.models import features as ft
from issuesift.plans import training as jobs
from sqlcheck import assert_same

CASES = [
    "read_training_set",
    "assemble_training_text",
    "split_train_test",
    "split_train_test_by_issue",
    "tokenize_texts",
    "fit_vocabulary",
    "fit_capped_vocabulary",
    "count_vectorize",
    "naive_bayes_parameters",
    "evaluate_naive_bayes",
    "evaluate_naive_bayes_without_label_text",
    "confusion_matrix_naive_bayes",
    "label_new_issues_naive_bayes",
]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, getattr(jobs, name.upper() + "_SQL"))


def test_tokenizer_example(spark):
    df = spark.createDataFrame([("Can't a x_y v2.0 Über 中文 foo-bar",)], "t string")
    assert df.select(tokenize("t")).first()[0] == ["can", "x_y", "v2", "über", "中文", "foo", "bar"]


def test_split_is_stable_under_repartitioning(spark, sf01):
    a = jobs.split_train_test(spark, sf01)
    b = a.repartition(7)
    key = ["Issue_ID", "Issue_UpdatedAt", "Actor_Login", "issues", "label", "is_test"]
    assert sorted(map(tuple, a.select(key).collect()), key=repr) == sorted(
        map(tuple, b.select(key).collect()), key=repr
    )


def test_split_by_issue_keeps_issues_whole(spark, sf01):
    split = jobs.split_train_test_by_issue(spark, sf01)
    sides = split.groupBy("Issue_ID").agg(F.countDistinct("is_test").alias("n"))
    assert sides.filter("n > 1").count() == 0


def test_dense_index_matches_row_number(spark):
    df = spark.createDataFrame([(f"t{i:05d}",) for i in range(997)], "term string").repartition(5)
    got = ft.dense_index(df, "term", "idx").collect()
    assert sorted((r["term"], r["idx"]) for r in got) == [(f"t{i:05d}", i) for i in range(997)]


@pytest.mark.parametrize("model", ["linear_svm", "random_forest"])
def test_model_beats_majority_class(spark, sf01, model):
    acc = getattr(jobs, f"evaluate_{model}")(spark, sf01).first()
    labels = jobs.split_train_test(spark, sf01).filter("is_test").groupBy("label").count().collect()
    majority = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    assert acc["accuracy"] > majority
    cm = getattr(jobs, f"confusion_matrix_{model}")(spark, sf01).collect()
    assert len(cm) == 9 and sum(r["count"] for r in cm) == acc["n_test"]
    assert sum(r["count"] for r in cm if r["actual"] == r["predicted"]) == acc["n_correct"]


def test_label_new_issues_gives_every_issue_a_class(spark, sf01):
    issues = spark.read.parquet(f"{sf01}/new_issues.parquet").count()
    for fn in (jobs.label_new_issues_linear_svm, jobs.label_new_issues_random_forest):
        got = fn(spark, sf01)
        rows = got.collect()
        assert len(rows) == issues == len({r["issue_id"] for r in rows})
        assert {r["predicted"] for r in rows} <= {"bug", "feature", "question"}


def test_compare_classifiers(spark, sf01):
    rows = jobs.compare_classifiers(spark, sf01).collect()
    assert [r["model"] for r in rows] == ["naive_bayes", "linear_svm", "random_forest"]
    assert len({r["n_test"] for r in rows}) == 1
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in rows)


def test_capped_vocabulary_against_brute_force(spark):
    # Made-up token lists with many ties in document frequency.
    import random

    rng = random.Random(7)
    words = [f"w{i:02d}" for i in range(40)]
    docs = [[rng.choice(words) for _ in range(rng.randint(0, 8))] for _ in range(300)]
    df = spark.createDataFrame([(d,) for d in docs], "tokens array<string>").repartition(6)
    for min_df, max_terms in [(2, 5), (1, 17), (30, 1000)]:
        got = [tuple(r) for r in ft.fit_capped_vocabulary(df, min_df, max_terms).orderBy("term_index").collect()]
        freq = {}
        for d in docs:
            for w in set(d):
                freq[w] = freq.get(w, 0) + 1
        kept = sorted((w for w in freq if freq[w] >= min_df), key=lambda w: (-freq[w], w))[:max_terms]
        want = [(w, i, freq[w]) for i, w in enumerate(sorted(kept))]
        assert got == want
