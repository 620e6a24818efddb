"""Keyword classes of label names, and the stored training table formats."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from issuesift.functions.keywords import classify_label, label_code
from issuesift.functions.text import assemble_text, fill_missing_text
from issuesift.sources import training as tr

LABELS = [
    ("bug", "bug"), ("Crash report", "bug"), ("wontfix", "bug"), ("unconfirmed", "bug"),
    ("feature issue", "bug"), ("in progress", "bug"), ("in-progress", None),
    ("unexpected behavior", None), ("enhancement", "feature"), ("Feature Request", "feature"),
    ("proposal", "feature"), ("credits", "feature"), ("question", "question"),
    ("needs-info", "question"), ("Support", "question"), ("help wanted", "question"),
    ("jquery", "question"), ("todo", None), ("", None), (None, None),
    ("BUG", "bug"), ("Type: Enhancement", "feature"),
]
CODES = {"bug": 0, "feature": 1, "question": 2, None: None}


def test_label_classes_and_codes(spark):
    df = spark.createDataFrame(LABELS, "issues string, expected string")
    got = df.select("issues", "expected", classify_label("issues").alias("label"))
    got = got.select("*", label_code("label").alias("code")).collect()
    for r in got:
        assert r["label"] == r["expected"], r["issues"]
        assert r["code"] == CODES[r["expected"]]


def test_custom_rules(spark):
    df = spark.createDataFrame([("docs please",), ("broken",)], "issues string")
    rules = (("docs", ("doc",)), ("bug", ("broken",)))
    assert [r[0] for r in df.select(classify_label("issues", rules)).collect()] == ["docs", "bug"]


def test_one_line_array_with_epoch_millis(spark, tmp_path):
    # A made-up stored training row in the older one-line array form.
    row = {"Actor_Login": "cy", "body": None, "Issue_CreatedAt": 1420107600000, "Issue_ID": 101,
           "Issue_State": "open", "title": "Add export", "Issue_UpdatedAt": 1420107600000,
           "Event_Type": "IssuesEvent", "issues": "Feature Request", "label": "feature"}
    path = tmp_path / "Final.json"
    path.write_text(json.dumps([row, dict(row, Issue_ID=102)]), encoding="utf-8")
    df = tr.read_training_json(spark, str(path), epoch_ms=True)
    rows = df.orderBy("Issue_ID").collect()
    assert len(rows) == 2
    assert rows[0]["Issue_CreatedAt"] == datetime(2015, 1, 1, 10, 20)
    assert rows[0]["Issue_UpdatedAt"] == datetime(2015, 1, 1, 10, 20)
    text = fill_missing_text(df).select(assemble_text().alias("t")).first()["t"]
    assert text == "Feature Request Add export "


def test_training_table_round_trip(spark, tmp_path):
    # Made-up training rows, including nulls and non-ASCII text.
    from issuesift.schema import TRAINING

    rows = [
        ("ann", "Café ✓", datetime(2015, 1, 1, 9, 15, 0, 123456), 100, "open", "Crash", None,
         "IssuesEvent", "bug", "bug", 1, 0),
        (None, None, None, 101, "closed", "t", datetime(2015, 1, 2), "IssueCommentEvent",
         "help", "question", None, 3),
    ]
    df = spark.createDataFrame(rows, TRAINING)
    path = str(tmp_path / "training")
    tr.write_training_table(df, path)
    tr.write_training_table(df, path)
    back = tr.read_training_table(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    stored = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "training").glob("part-*"))
    assert "2015-01-01T09:15:00.123456Z" in stored and '"Actor_Login":null' in stored
    assert "Café ✓" in stored


@pytest.mark.parametrize("epoch_ms", [True, False])
def test_read_training_json_modes(spark, tmp_path, epoch_ms):
    value = 1420107600000 if epoch_ms else "2015-01-01T10:20:00.000000Z"
    (tmp_path / "t.json").write_text(json.dumps({"Issue_CreatedAt": value, "label": "bug"}) + "\n")
    got = tr.read_training_json(spark, str(tmp_path / "t.json"), epoch_ms=epoch_ms).first()
    assert got["Issue_CreatedAt"] == datetime(2015, 1, 1, 10, 20)
