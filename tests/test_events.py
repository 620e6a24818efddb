"""Event jobs against their SQL statements on the stored tables."""

from __future__ import annotations

import pytest

from issuesift.plans import events as jobs
from sqlcheck import assert_same

CASES = [
    ("build_clean_events", jobs.BUILD_CLEAN_EVENTS_SQL),
    ("quarantine_uncastable_events", jobs.QUARANTINE_UNCASTABLE_EVENTS_SQL),
    ("table_shape", jobs.TABLE_SHAPE_SQL),
    ("null_counts", jobs.NULL_COUNTS_SQL),
    ("null_fractions", jobs.NULL_FRACTIONS_SQL),
    ("duplicate_rows", jobs.DUPLICATE_ROWS_SQL),
    ("explode_labels", jobs.EXPLODE_LABELS_SQL),
    ("label_name_classes", jobs.LABEL_NAME_CLASSES_SQL),
    ("encode_label", jobs.ENCODE_LABEL_SQL),
    ("build_training_table", jobs.BUILD_TRAINING_TABLE_SQL),
    ("write_training_set", jobs.WRITE_TRAINING_SET_SQL),
    ("deduplicate_events", jobs.DEDUPLICATE_EVENTS_SQL),
    ("extend_training_set", jobs.EXTEND_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_odd_tables(spark, data_root, name="build_training_table"):
    odd = f"{data_root}/odd"
    assert_same(jobs.build_training_table(spark, odd), odd, jobs.BUILD_TRAINING_TABLE_SQL)
    assert_same(jobs.duplicate_rows(spark, odd), odd, jobs.DUPLICATE_ROWS_SQL)
    assert_same(jobs.quarantine_uncastable_events(spark, odd), odd, jobs.QUARANTINE_UNCASTABLE_EVENTS_SQL)


def test_deliveries_of_one_event(spark):
    rows = [("1", "zzz.txt", None), ("1", "2015-01-01-10.json.gz", None), ("1", "2015-01-01-9.json.gz", None), ("1", "a.txt", (None,)), ("2", "b.txt", None), ("2", "a.txt", None)]
    raw = spark.createDataFrame(rows, "id string, source_file string, org struct<login: string>")
    got = sorted((r.id, r.source_file, r.n_deliveries) for r in jobs.deduplicated(raw).collect())
    assert got == [("1", "2015-01-01-9.json.gz", 3), ("1", "a.txt", 1), ("2", "a.txt", 2)]
