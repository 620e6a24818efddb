"""Values at the edge of what the typing, unescaping and folder rules accept."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from issuesift.functions.hours import is_archive_name
from issuesift.functions.values import decimal_long, iso_instant


def test_a_final_line_break_is_no_part_of_a_value(spark):
    rows = spark.createDataFrame([("123", "2015-01-01T00:00:00Z", "2015-01-01-0.json.gz")], "id string, time string, name string")
    found = [decimal_long("id").isNotNull(), iso_instant("time").isNotNull(), is_archive_name("name")]
    assert tuple(rows.select(*found).first()) == (True,) * 3
    ended = rows.select(*(F.concat(c, F.lit("\n")).alias(c) for c in rows.columns))
    assert tuple(ended.select(*found).first()) == (False,) * 3


def escaped(*codes: int) -> str:
    return "".join("%su%04x" % (chr(92), c) for c in codes)
