"""Keyword rules that turn a free-text issue label name into a class.

A label name gets the first class, in rule order, that has a keyword occurring
as a substring of the lower-cased name; no other normalisation is applied, so
`wontfix` is a bug and `in-progress` matches nothing.  The rules are evaluated
as one native `CASE` expression, so classification costs a few string scans
per label and stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default rules, in priority order: class name and its keywords.
DEFAULT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("bug", ("bug", "problem", "error", "invalid", "exception", "reproducible", "confirmed",
             "in progress", "fix", "issue", "glitch", "crash", "malfunction", "defect",
             "inconsistency", "unexpected behaviour")),
    ("feature", ("feature", "enhance", "implement", "suggest", "improve", "proposal", "edit",
                 "addition", "functionality", "upgrade", "capability")),
    ("question", ("question", "request", "need", "help", "discuss", "support", "inquiry",
                  "clarification", "information", "query", "assistance")),
)

# Class names and their numeric codes, used by every model.
CLASSES: tuple[str, ...] = ("bug", "feature", "question")


def classify_label(name: Column | str, rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_RULES) -> Column:
    """Class of a label name under `rules`; null for no match or a null name."""
    name = F.col(name) if isinstance(name, str) else name
    lowered = F.lower(name)
    expr = None
    for cls, words in rules:
        hit = None
        for w in words:
            term = lowered.contains(w.lower())
            hit = term if hit is None else (hit | term)
        expr = F.when(hit, F.lit(cls)) if expr is None else expr.when(hit, F.lit(cls))
    return expr.otherwise(F.lit(None).cast("string"))


def label_code(label: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Numeric code of a class name (its position in `classes`); else null."""
    label = F.col(label) if isinstance(label, str) else label
    expr = None
    for code, cls in enumerate(classes):
        expr = F.when(label == cls, F.lit(code)) if expr is None else expr.when(label == cls, F.lit(code))
    return expr.otherwise(F.lit(None).cast("int"))


def code_to_label(code: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Class name of a numeric code; null for an unknown code."""
    code = F.col(code) if isinstance(code, str) else code
    return F.element_at(F.array(*[F.lit(c) for c in classes]), code.cast("int") + 1)
