"""Issue-level jobs against their SQL statements."""

from __future__ import annotations

import pytest

from issuesift.plans import issues as jobs
from sqlcheck import assert_same


@pytest.mark.parametrize("name", ["issue_latest_state", "label_rule_coverage", "keyword_model_agreement", "append_issue_tables"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, tables, name):
    d = f"{data_root}/{tables}"
    assert_same(getattr(jobs, name)(spark, d), d, getattr(jobs, name.upper() + "_SQL"))


def test_latest_state_is_one_row_per_issue(spark, sf01):
    rows = jobs.issue_latest_state(spark, sf01).collect()
    assert len(rows) == len({r["Issue_ID"] for r in rows})
    assert all(r["n_events"] >= 1 for r in rows)


def test_agreement_covers_every_classified_issue(spark, sf01):
    cells = jobs.keyword_model_agreement(spark, sf01).collect()
    assert len(cells) == 9
    latest = jobs.issue_latest_state(spark, sf01).filter("label IS NOT NULL").count()
    assert sum(r["count"] for r in cells) == latest


def test_any_number_of_issue_tables(spark, sf01):
    one, two = (spark.createDataFrame([(i, None, "b")], f"{c} long, t string, x string") for i, c in ((1, "a"), (2, "id")))
    for tables in ([one], [one, two], [two, one, two]):
        got = jobs.append_issue_tables(spark, sf01, tables)
        assert got.columns == ["issue_id", "title", "body"]
        assert sorted(r.issue_id for r in got.collect()) == sorted(t.first()[0] for t in tables)
