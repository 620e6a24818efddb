"""Activity reports against their SQL statements, and the one-pass suite."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from issuesift.plans import reports as jobs
from sqlcheck import assert_same, rows_of_spark

NAMES = [
    "class_counts",
    "issue_state_counts",
    "top_issue_created_times",
    "top_issue_update_minutes",
    "top_label_urls",
    "event_type_counts",
    "top_repo_event_types",
    "top_actors",
    "top_actor_event_types",
    "top_org_actor_event_types",
    "top_release_tags",
    "top_fork_owners",
    "top_commit_authors",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["top_actors", "top_label_urls", "top_commit_authors"])
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), odd, getattr(jobs, name.upper() + "_SQL"))


def as_text(df, column: str):
    """A key as the suite shows it: instants in ISO-8601, minutes with two digits, names as they are."""
    kind = dict(df.dtypes)[column]
    if kind == "timestamp":
        return F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if kind == "int":
        return F.format_string("%02d", column)
    return F.col(column).cast("string")


def test_suite_agrees_with_single_reports(spark, sf01):
    suite = jobs.activity_report_suite(spark, sf01).collect()
    by_report = {}
    for r in suite:
        by_report.setdefault(r["report"], []).append(r)
    assert set(by_report) == set(jobs.RANKED_REPORTS) | set(jobs.FULL_REPORTS)
    for name in NAMES:
        single = jobs.__dict__[name](spark, sf01)
        keys = [c for c in single.columns if c != "count"]
        expected = single.select(*(as_text(single, c) for c in keys), "count").collect()
        found = [(*(r[f"key{i}"] for i in range(1, len(keys) + 1)), r["count"]) for r in by_report[name]]
        assert sorted(map(repr, found)) == sorted(repr(tuple(r)) for r in expected), name


def test_topk_plans_as_take_ordered(spark, sf01):
    plan = jobs.top_actors(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation_in_reports(spark, sf01):
    for name in NAMES:
        plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_suite_rows_are_whole(spark, sf01):
    rows = rows_of_spark(jobs.activity_report_suite(spark, sf01).select("report", "rank"))
    assert all(n == 1 for n in rows.values())


def test_suite_plan_limits_before_the_window_shuffle(spark, sf01):
    df = jobs.activity_report_suite(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "FileScan" not in plan
