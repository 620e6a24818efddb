"""The command line lists every job and runs one into an output folder."""

from __future__ import annotations

import gzip
import os

from issuesift.__main__ import jobs, main
from issuesift.plans.ingest import read_loaded_events


def test_every_job_is_listed(capsys):
    registry = jobs()
    assert {"top_actors", "activity_report_suite", "ingest_hourly_archives", "evaluate_naive_bayes",
            "approx_top_repositories", "issue_latest_state"} <= set(registry)
    assert "evaluate" not in registry and "prepared_documents" not in registry
    assert main(["list"]) == 0
    assert "top_actors" in capsys.readouterr().out


def test_run_writes_the_result(spark, sf01, scratch_dir):
    out = f"{scratch_dir}/top_actors"
    assert main(["run", "top_actors", "--tables", sf01, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def archive(folder: str, hour: int, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/2015-01-01-{hour}.json.gz", "wt", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def test_load_replaces_the_hours_it_covers(spark, scratch_dir):
    # Made-up archive lines, one of them cut off.
    archives, out = f"{scratch_dir}/archives", f"{scratch_dir}/events"
    archive(archives, 0, ['{"id": "1"}', '{"id": "2"}'])
    archive(archives, 1, ['{"id": "3"}', '{"id": '])
    load = ["load", "--archives", archives, "--end", "2015-01-01-2", "--output", out]
    assert main([*load, "--start", "2015-01-01-0"]) == 0
    archive(archives, 1, ['{"id": "4"}'])
    assert main([*load, "--start", "2015-01-01-1"]) == 0
    assert sorted(r.id for r in read_loaded_events(spark, out).collect()) == ["1", "2", "4"]


def test_stream_goes_on_where_it_stopped(spark, scratch_dir):
    # Made-up archive lines, one of them cut off.
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/events"
    follow = ["stream", "archives", "--landing", landing, "--checkpoint", f"{scratch_dir}/progress", "--output", out]
    archive(landing, 0, ['{"id": "1"}', '{"id": '])
    assert main(follow) == 0
    archive(landing, 1, ['{"id": "2"}'])
    assert main(follow) == 0
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == ["1", "2"]
    assert spark.read.parquet(f"{out}_quarantine").count() == 1
