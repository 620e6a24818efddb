"""SQL fragments shared by the SQL statements of the jobs (DuckDB dialect).

These restate in plain SQL the typing and keyword rules the jobs apply with
Spark functions, so the statements can be read on their own.
"""

from __future__ import annotations

from issuesift.functions.keywords import DEFAULT_RULES


def iso_instant_sql(expr: str) -> str:
    """ISO-8601 instant text to a UTC TIMESTAMP, else NULL."""
    return (
        f"CASE WHEN regexp_matches({expr}, "
        r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') "
        f"AND NOT regexp_matches({expr}, 'T24:') "
        f"THEN timezone('UTC', try_cast(regexp_replace({expr}, "
        r"'(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)) END"
    )


def decimal_long_sql(expr: str) -> str:
    """Decimal-digit text to BIGINT when it fits, else NULL."""
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]+$') THEN try_cast({expr} AS BIGINT) END"


def lower_sql(expr: str) -> str:
    """Unicode default lower-casing: DuckDB maps a dotted capital I to a plain
    i, so the dot is kept as a combining mark first, as Java and Python do."""
    return f"lower(replace({expr}, '\u0130', 'i\u0307'))"


def classify_sql(expr: str) -> str:
    """Class of a label name under the default keyword rules, else NULL."""
    whens = []
    low = lower_sql(expr)
    for cls, words in DEFAULT_RULES:
        cond = " OR ".join(f"contains({low}, '{w}')" for w in words)
        whens.append(f"WHEN {cond} THEN '{cls}'")
    return "CASE " + " ".join(whens) + " END"


def label_code_sql(expr: str) -> str:
    """Numeric class code of a class name, else NULL."""
    return f"CASE {expr} WHEN 'bug' THEN 0 WHEN 'feature' THEN 1 WHEN 'question' THEN 2 END"


def text_sql(cols) -> str:
    """Columns joined by single spaces, nulls as empty strings."""
    return "concat_ws(' ', " + ", ".join(f"coalesce({c}, '')" for c in cols) + ")"


def tokens_sql(text: str) -> str:
    """Lower-cased runs of two or more letters, digits or underscores."""
    return f"regexp_extract_all({lower_sql(text)}, '[\\p{{L}}\\p{{N}}_]{{2,}}')"


# Naive Bayes fitted on a `train` relation of (label, tokens): add-one term
# probabilities and unsmoothed priors, one `params` row per class and term.
NB_FIT_SQL = """
occ AS (SELECT label, unnest(tokens) AS term FROM train),
vsize AS (SELECT count(DISTINCT term) AS v FROM occ),
cls AS (SELECT label, count(*) AS n_docs, sum(len(tokens)) AS n_tok FROM train GROUP BY label),
tc AS (SELECT term, label, count(*) AS n FROM occ GROUP BY term, label),
vocab AS (SELECT DISTINCT term FROM occ),
params AS (
  SELECT c.label, v.term, c.n_docs * 1.0 / (SELECT count(*) FROM train) AS prior,
         (coalesce(tc.n, 0) + 1.0) / (c.n_tok + (SELECT v FROM vsize)) AS prob
  FROM vocab v CROSS JOIN cls c LEFT JOIN tc ON tc.term = v.term AND tc.label = c.label)
"""
