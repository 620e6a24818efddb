"""Property checks: native expressions against plain-Python versions, and plan shapes."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from issuesift.functions.keywords import DEFAULT_RULES, classify_label
from issuesift.functions.text import tokenize
from issuesift.models.features import split_is_test
from issuesift.plans import events as event_jobs

# Label names built from keyword fragments, case changes and separators.
FRAGMENTS = ["bug", "Fix", "in progress", "in-progress", "QUERY", "help", "edit", "feat", "ure",
             "unexpected behaviour", "support", "todo", "İ", "ß", " ", "-", "_", ":", "é"]
# Text over letters of several scripts, digits, underscores, punctuation,
# combining marks, superscripts, CJK and emoji.
ALPHABET = list("aZé_1x ,.-'’") + ["́", "²", "½", "中", "文", "İ", "Σ", "ß", "😀", "\t", "\n", "٣", "Ⅻ"]


def python_class(name):
    if name is None:
        return None
    low = name.lower()
    for cls, words in DEFAULT_RULES:
        if any(w in low for w in words):
            return cls
    return None


def python_tokens(text):
    return re.findall(r"(?u)\b\w\w+\b", text.lower())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=4).map("".join), min_size=1, max_size=40))
def test_keyword_rules_match_plain_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(classify_label("name")).collect()]
    assert got == [python_class(n) for n in names]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=30), min_size=1, max_size=40))
def test_tokenizer_matches_word_runs(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [python_tokens(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=200), st.integers(1, 9))
def test_split_ignores_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "Issue_ID long")
    a = sorted(tuple(r) for r in df.select("Issue_ID", split_is_test(["Issue_ID"]).alias("t")).collect())
    b = sorted(tuple(r) for r in df.repartition(parts).select("Issue_ID", split_is_test(["Issue_ID"]).alias("t")).collect())
    assert a == b


def _scans(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("FileScan")


def test_profiles_scan_once(spark, sf01):
    assert _scans(event_jobs.null_counts(spark, sf01)) == 1
    assert _scans(event_jobs.null_fractions(spark, sf01)) == 1


def test_no_python_in_event_jobs(spark, sf01):
    for name in ("build_training_table", "label_name_classes", "explode_labels", "null_fractions"):
        df = getattr(event_jobs, name)(spark, sf01)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan, name


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarantine_flags_computed_once(spark, sf01):
    from issuesift.functions.values import ISO_INSTANT

    assert _plan(event_jobs.quarantine_uncastable_events(spark, sf01)).count(ISO_INSTANT) == 3
