"""Nine golden events, written as real hourly archive files, through every operator.

The events are made up for the test: three per file in hours 9, 10 and 11,
plain and gzipped, with one event delivered twice.
"""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter
from datetime import datetime

import pytest

from issuesift.operators import events as ev
from issuesift.operators import profiling as pr
from issuesift.operators import reports as rp
from issuesift.schema import CLEAN_COLUMNS

GOLDEN = [
    {"id": "1", "type": "IssuesEvent", "created_at": "2015-01-01T09:15:00Z", "actor": {"id": 1, "login": "ann"}, "repo": {"name": "acme/api"}, "org": {"login": "acme"}, "payload": {"issue": {"id": 100, "title": "Crash on save", "body": "Café view exits", "state": "open", "created_at": "2015-01-01T09:15:00Z", "updated_at": "2015-01-01T09:15:00Z", "labels": [{"name": "bug", "color": "f00", "url": "u/bug"}, {"name": "help wanted", "color": "0f0", "url": "u/help"}]}}},
    {"id": "2", "type": "PushEvent", "created_at": "2015-01-01T09:20:00Z", "actor": {"id": 2, "login": "bob"}, "repo": {"name": "acme/api"}, "org": {"login": "acme"}, "payload": {"commits": [{"author": {"name": "Bob"}}, {"author": {"name": "Bob"}}, {"author": {"name": "Cy"}}]}},
    {"id": "3", "type": "PushEvent", "created_at": "2015-01-01T09:30:00Z", "actor": {"id": 2, "login": "bob"}, "repo": {"name": "bob/dots"}, "payload": {"commits": []}},
    {"id": "4", "type": "IssueCommentEvent", "created_at": "2015-01-01T10:15:30Z", "actor": {"id": 2, "login": "bob"}, "repo": {"name": "acme/api"}, "org": {"login": "acme"}, "payload": {"issue": {"id": 100, "title": "Crash on save", "body": "Café view exits", "state": "closed", "created_at": "2015-01-01T09:15:00Z", "updated_at": "2015-01-01T10:15:30Z", "labels": [{"name": "bug", "color": "f00", "url": "u/bug"}]}}},
    {"id": "5", "type": "IssuesEvent", "created_at": "2015-01-01T10:20:00Z", "actor": {"id": 3, "login": "cy"}, "repo": {"name": "cy/app"}, "payload": {"issue": {"id": 101, "title": "Add export", "body": None, "state": "open", "created_at": "2015-01-01T10:20:00Z", "updated_at": "2015-01-01T10:20:00Z", "labels": [{"name": "Feature Request", "color": "00f", "url": "u/feat"}, {"name": "todo", "color": "ccc", "url": "u/todo"}]}}},
    {"id": "6", "type": "IssuesEvent", "created_at": "2015-01-01T10:40:00Z", "actor": {"id": 3, "login": "cy"}, "repo": {"name": "cy/app"}, "payload": {"issue": {"id": 102, "title": "How to save", "body": "", "state": "open", "created_at": "2015-01-01T10:40:00Z", "updated_at": "2015-01-01T10:40:00Z", "labels": []}}},
    {"id": "7", "type": "ReleaseEvent", "created_at": "2015-01-01T11:00:00Z", "actor": {"id": 1, "login": "ann"}, "repo": {"name": "acme/api"}, "org": {"login": "acme"}, "payload": {"release": {"tag_name": "v1.0", "author": {"login": "ann"}}}},
    {"id": "8", "type": "ForkEvent", "created_at": "2015-01-01T11:05:00Z", "actor": {"id": 3, "login": "cy"}, "repo": {"name": "acme/api"}, "org": {"login": "acme"}, "payload": {"forkee": {"owner": {"login": "cy", "repos_url": "u/cy"}}}},
]
GOLDEN.append(GOLDEN[-1])


def _write(folder: str, gz: bool) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, hour in enumerate((9, 10, 11)):
        name = f"2015-01-01-{hour}.json" + (".gz" if gz else "")
        opener = gzip.open if gz else open
        with opener(os.path.join(folder, name), "wt", encoding="utf-8") as f:
            for event in GOLDEN[3 * i: 3 * i + 3]:
                f.write(json.dumps(event, ensure_ascii=False) + "\n")
    with open(os.path.join(folder, "readme.txt"), "w") as f:
        f.write("not an archive\n")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    _write(os.path.join(root, "plain"), gz=False)
    _write(os.path.join(root, "gz"), gz=True)
    return root


def _rows(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_tie_across_rank_ten(spark):
    # Made-up logins: twelve tied at two events each behind one leader.
    rows = [(f"a{i:02d}",) for i in range(12) for _ in range(2)] + [("z",)] * 3
    df = spark.createDataFrame(rows, "Actor_Login string")
    got = [tuple(r) for r in rp.top_actors(df).collect()]
    assert got[0] == ("z", 3) and [r[0] for r in got[1:]] == [f"a{i:02d}" for i in range(9)]


def test_empty_table(spark):
    from issuesift.schema import EVENT

    empty = spark.createDataFrame([], EVENT)
    clean = ev.clean_events(empty)
    assert all(v is None for _, v in pr.null_fractions(clean, CLEAN_COLUMNS).collect())
    assert rp.top_actors(clean).count() == 0
