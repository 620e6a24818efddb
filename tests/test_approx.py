"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest

from issuesift.operators import sketches as sk
from issuesift.plans import approx as jobs
from issuesift.plans import events as ev
from sqlcheck import rows_of_sql


def test_distinct_actors_within_five_percent(spark, sf01):
    got = {r[0]: r[1] for r in jobs.approx_distinct_actors_per_event_type(spark, sf01).collect()}
    exact = rows_of_sql(sf01, "SELECT type, count(DISTINCT actor.login) FROM repo_events GROUP BY 1")
    assert set(got) == {k for k, _ in exact}
    for key, n in exact:
        assert abs(got[key] - n) <= 0.05 * n


def test_distinct_issues_within_five_percent(spark, sf01):
    got = {r[0]: r[1] for r in jobs.approx_distinct_issues_per_class(spark, sf01).collect()}
    exact = rows_of_sql(
        sf01, f"SELECT label, count(DISTINCT Issue_ID) FROM ({ev.BUILD_TRAINING_TABLE_SQL}) GROUP BY 1"
    )
    assert set(got) == {k for k, _ in exact}
    for key, n in exact:
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_top_repositories_bounds(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    got = {r[0]: r[1] for r in jobs.approx_top_repositories(spark, d).collect()}
    exact = {k: n for k, n in rows_of_sql(d, "SELECT repo.name, count(*) FROM repo_events GROUP BY 1")}
    total = sum(exact.values())
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.05 * exact[name]
    assert "vortalabs/gridline" in got


def test_heavy_hitters_bound_with_many_partitions(spark):
    # Made-up keys: one hot key, a few warm ones and a long tail, spread thin.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(400)] + [
        (f"tail{i}",) for i in range(20000)
    ]
    df = spark.createDataFrame(rows, "k string").repartition(16)
    total = len(rows)
    got = {r[0]: r[1] for r in sk.heavy_hitters(df, "k", 0.01, 0.005, 0.05).collect()}
    assert set(got) == {"hot", "warm0", "warm1", "warm2", "warm3", "warm4"}
    assert abs(got["hot"] - 3000) <= 0.05 * 3000
    assert all(est <= 400 for k, est in got.items() if k != "hot")
    assert total == 25000


def test_null_keys_count(spark):
    df = spark.createDataFrame([(None,)] * 50 + [("a",)] * 50, "k string")
    got = sk.heavy_hitters(df, "k").collect()
    assert {r[0] for r in got} == {None, "a"}
