"""Triage jobs against their SQL statements and hand-written rows."""

from __future__ import annotations

import json

import pytest

from issuesift.plans import triage as jobs
from sqlcheck import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["suggest_repository_labels", "issue_closing_times"])
def test_job_matches_sql(spark, data_root, tables, name):
    d = f"{data_root}/{tables}"
    assert_same(getattr(jobs, name)(spark, d), d, getattr(jobs, name.upper() + "_SQL"))


def test_latest_label_with_a_class_decides(spark):
    rows = [(1, "bug", "2015-01-10"), (1, "feature", "2015-01-11"), (1, "wip", "2015-01-12"), (2, "help", "2015-01-10"), (2, "Edit", "2015-01-10"), (3, None, "2015-01-10")]
    labels = spark.createDataFrame(rows, "issue_id long, label_name string, day string").selectExpr("*", "cast(day as timestamp) labelled_at")
    assert sorted(map(tuple, jobs.triaged_classes(labels).collect())) == [(1, "feature"), (2, "feature")]


def test_medians_equal_sorting(spark):
    from statistics import median

    groups = {"a": [0.5, 0.5, 3.25, 9.0], None: [1.0], "b": [-2.5, 7.0, 7.5], "c": [1.0, 5.0], "d": [2.0] * 5 + [2.5] * 5}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r.g: (r.n, r["median"]) for r in jobs.medians(rows, "g", "v").collect()}
    assert got == {g: (len(vs), median(vs)) for g, vs in groups.items()}


def test_archive_issues_are_labelled_by_their_last_text(spark, scratch_dir):
    # Made-up archive lines.
    def event(issue, title, *labels):
        return json.dumps({"id": "1", "repo": {"name": "a/b"}, "payload": {"issue": {"id": issue, "title": title, "labels": [{"name": x} for x in labels]}}})

    lines = [
        ("2015-01-01-9.json.gz", 1, event(1, "crash crash", "bug")),
        ("2015-01-01-9.json.gz", 2, event(2, "add colours", "feature")),
        ("2015-01-01-9.json.gz", 3, event(3, "add colours")),
        ("2015-01-01-10.json.gz", 1, event(3, "crash", "wip")),
        ("2015-01-01-10.json.gz", 2, event(1, "crash")),
        ("2015-01-01-10.json.gz", 3, '{"id":'),
    ]
    table = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    table.write.parquet(f"{scratch_dir}/archive_lines.parquet")
    assert [tuple(r) for r in jobs.label_archive_issues(spark, scratch_dir).collect()] == [(3, "a/b", "bug")]
    table.limit(0).write.parquet(f"{scratch_dir}/none/archive_lines.parquet")
    assert jobs.label_archive_issues(spark, f"{scratch_dir}/none").count() == 0
