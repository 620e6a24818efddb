"""Archive ingest jobs against their SQL statements, plus file-level behaviour."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from issuesift.plans import ingest as jobs
from sqlcheck import assert_same

CASES = [
    ("ingest_hourly_archives", jobs.INGEST_HOURLY_ARCHIVES_SQL),
    ("scan_hour_range", jobs.SCAN_HOUR_RANGE_SQL),
    ("missing_hours_report", jobs.MISSING_HOURS_REPORT_SQL),
    ("quarantine_malformed_lines", jobs.QUARANTINE_MALFORMED_LINES_SQL),
    ("archive_hour_audit", jobs.ARCHIVE_HOUR_AUDIT_SQL),
    ("compact_hourly_archives", jobs.COMPACT_HOURLY_ARCHIVES_SQL),
    ("union_event_sources", jobs.UNION_EVENT_SOURCES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)


def test_missing_hour_fails_unless_skipped(spark, sf01):
    with pytest.raises(jobs.MissingHoursError, match="2015-01-03-3.json.gz"):
        jobs.ingest_hourly_archives(spark, sf01, "2015-01-03-2", "2015-01-03-5", skip_missing=False)
    got = jobs.ingest_hourly_archives(spark, sf01, "2015-01-03-2", "2015-01-03-5")
    assert {r["source_file"] for r in got.select("source_file").distinct().collect()} <= {
        "2015-01-03-2.json.gz", "2015-01-03-4.json.gz"}


def test_reload_replaces_only_its_hours(spark, sf01, scratch_dir):
    from issuesift.sources.tables import read_archive_lines

    lines = read_archive_lines(spark, sf01)
    events, bad = f"{scratch_dir}/events", f"{scratch_dir}/bad"
    jobs.load_archive_hours(lines, events, bad, jobs.SPAN_START, jobs.SPAN_END, skip_missing=True)
    first = jobs.read_loaded_events(spark, events).groupBy("source_file").count().collect()
    for _ in range(2):
        jobs.load_archive_hours(lines, events, bad, "2015-01-02-0", "2015-01-03-0")
    again = jobs.read_loaded_events(spark, events).groupBy("source_file").count().collect()
    assert sorted(first) == sorted(again)


def test_compaction_refuses_output_inside_input(tmp_path):
    with pytest.raises(ValueError):
        jobs.ensure_outside(str(tmp_path / "in" / "out"), str(tmp_path / "in"))
    jobs.ensure_outside(str(tmp_path / "out"), str(tmp_path / "in"))


def test_compaction_keeps_values(spark, scratch_dir):
    # Made-up lines: a numeric id, escaped non-ASCII text and a null field.
    rows = [
        ("2015-01-01-0.json.gz", 1, '{"id":12,"type":"T","actor":{"login":"caf\\u00e9"},"org":null}'),
        ("2015-01-01-0.json.gz", 2, '{"id":"13","type":"T","created_at":"2015-01-01T00:00:00Z"}'),
        ("notes.txt", 1, '{"id":"99"}'),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    out = os.path.join(scratch_dir, "compact")
    jobs.compact_lines(df, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    objs = [json.loads(x) for x in text.splitlines()]
    assert objs[0]["id"] == 12 and objs[0]["actor"]["login"] == "café" and objs[0]["org"] is None
    assert "café" in text and objs[1]["id"] == "13" and len(objs) == 2


def test_compaction_sizes_its_files_by_their_bytes(spark, scratch_dir):
    # Made-up lines of about 1,000 characters.
    rows = [(HOUR, i, json.dumps({"id": str(i), "text": "x" * 980})) for i in range(400)]
    out = os.path.join(scratch_dir, "sized")
    jobs.compact_lines(spark.createDataFrame(rows, LINES), out, file_bytes=100_000)
    sizes = [os.path.getsize(os.path.join(out, f)) for f in os.listdir(out) if f.startswith("part-")]
    assert len(sizes) == 4 or len(sizes) == 5
    assert max(sizes) < 200_000 and spark.read.text(out).count() == 400


def test_copies_of_one_line_are_compacted_into_several_files(spark, scratch_dir):
    # Made-up lines of about 1,000 characters, most of them with the same place in the same archive.
    rows = [(HOUR, max(i - 300, 0), json.dumps({"id": str(i), "text": "x" * 980})) for i in range(400)]
    out = os.path.join(scratch_dir, "copies")
    jobs.compact_lines(spark.createDataFrame(rows, LINES), out, file_bytes=100_000)
    sizes = [os.path.getsize(os.path.join(out, f)) for f in os.listdir(out) if f.startswith("part-")]
    assert max(sizes) < 200_000
    assert sorted(int(json.loads(r.value)["id"]) for r in spark.read.text(out).collect()) == list(range(400))


def test_compaction_writes_each_event_in_one_line(spark, scratch_dir):
    # Made-up lines with line breaks between values, beside escapes.
    lines = ['{"a":\r\n"caf\\u00e9\\u000a",\n"n":null}', '{"a":\n1}', '{"a":"one\ntwo"}', None, "\n"]
    out = os.path.join(scratch_dir, "breaks")
    jobs.compact_lines(spark.createDataFrame([(HOUR, i, line) for i, line in enumerate(lines)], LINES), out)
    assert [r.value for r in spark.read.text(out).collect()] == ['{"a":  "café\\n", "n":null}', '{"a": 1}']


def test_infer_schema_lists_fields(spark, sf01):
    fields = {r["field"]: r for r in jobs.infer_event_schema(spark, sf01).collect()}
    assert {"id", "type", "actor", "repo", "payload", "created_at", "public"} <= set(fields)
    assert fields["actor"]["data_type"].startswith("OBJECT<")
    assert fields["id"]["data_type"] == "VARIANT"


def test_infer_schema_counts_match_plain_json(spark, sf01):
    from collections import Counter

    from issuesift.functions.hours import ARCHIVE_NAME
    from sqlcheck import duck

    con = duck(sf01)
    lines = [r[0] for r in con.execute(
        "SELECT line FROM archive_lines WHERE regexp_matches(source_file, ?)", [ARCHIVE_NAME]
    ).fetchall()]
    con.close()
    counts = Counter()
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            counts.update(value.keys())
    got = {r["field"]: r["n_events"] for r in jobs.infer_event_schema(spark, sf01).collect()}
    assert got == dict(counts)


def test_hour_filters_reach_the_scan(spark, sf01):
    plan = jobs.scan_hour_range(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(source_file" in plan
    loaded = jobs.ingest_hourly_archives(spark, sf01, "2015-01-01-15", "2015-01-01-17")
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [archive_hour#" in plan
    assert {r["source_file"] for r in loaded.select("source_file").distinct().collect()} == {
        "2015-01-01-15.json.gz", "2015-01-01-16.json.gz"}


def test_missing_hours_are_recorded(spark, sf01, scratch_dir):
    from issuesift.sources.tables import read_archive_lines

    lines = read_archive_lines(spark, sf01)
    events = f"{scratch_dir}/events"
    jobs.load_archive_hours(lines, events, f"{scratch_dir}/bad", "2015-01-03-2", "2015-01-03-5", skip_missing=True)
    record = {r["source_file"]: r["missing"]
              for r in spark.read.parquet(f"{events}_missing_hours/2015-01-03-2--2015-01-03-4").collect()}
    assert record == {"2015-01-03-2.json.gz": False, "2015-01-03-3.json.gz": True, "2015-01-03-4.json.gz": False}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_watermark_audit_matches_sql(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    assert_same(jobs.watermark_late_audit(spark, d), d, jobs.WATERMARK_LATE_AUDIT_SQL)


# Made-up archive lines for the loading tests below.
LINES = "source_file string, line_no long, line string"
HOUR = "2015-01-01-0.json.gz"


def _load(spark, rows, folder):
    jobs.load_archive_hours(
        spark.createDataFrame(rows, LINES), f"{folder}/events", f"{folder}/bad", "2015-01-01-0", "2015-01-01-1", skip_missing=True
    )
    return [r["id"] for r in jobs.read_loaded_events(spark, f"{folder}/events").collect()]


def test_reload_empties_an_hour_without_valid_events(spark, scratch_dir):
    assert _load(spark, [(HOUR, 1, '{"id":"1"}')], scratch_dir) == ["1"]
    assert _load(spark, [(HOUR, 1, '{"id":')], scratch_dir) == []


def test_reload_empties_an_hour_whose_archive_is_gone(spark, scratch_dir):
    assert _load(spark, [(HOUR, 1, '{"id":"1"}')], scratch_dir) == ["1"]
    assert _load(spark, [("2015-01-01-5.json.gz", 1, '{"id":"2"}')], scratch_dir) == []


def test_earlier_results_stay_readable(spark, sf01):
    first = jobs.quarantine_malformed_lines(spark, sf01)
    second = jobs.quarantine_malformed_lines(spark, sf01)
    assert first.count() == second.count() > 0


def test_compaction_changes_nothing_but_escapes(spark, scratch_dir):
    # Made-up lines: number text, key order, repeated keys, escapes of every kind.
    digits = "123456789012345678901234567890123456789012345"
    lines = [
        (r' {"z":1.50,"a":%s,"a":null}' % digits, ' {"z":1.50,"a":%s,"a":null}' % digits),
        (r'{"a":"caf\u00e9 \ud83d\ude00 \\u00e9 \n\u0022\u005c","n":1.50}', '{"a":"café 😀 \\\\u00e9 \\n\\"\\\\","n":1.50}'),
        (r'{"a":"half \ud83d ?"}', r'{"a":"half \ud83d ?"}'),
    ]
    out = os.path.join(scratch_dir, "text")
    jobs.compact_lines(spark.createDataFrame([(HOUR, i, line) for i, (line, _) in enumerate(lines)], LINES), out)
    assert [r.value for r in spark.read.text(out).collect()] == [expected for _, expected in lines]


def test_hours_are_written_as_few_files(spark, scratch_dir):
    rows = [(f"2015-01-01-{i % 2}.json.gz", i, '{"id":"%d"}' % i) for i in range(400)]
    lines = spark.createDataFrame(rows, LINES).repartition(40)
    jobs.load_archive_hours(lines, f"{scratch_dir}/events", f"{scratch_dir}/bad", "2015-01-01-0", "2015-01-01-2")
    events = jobs.read_loaded_events(spark, f"{scratch_dir}/events")
    assert events.count() == 400 and len(events.inputFiles()) <= 4
