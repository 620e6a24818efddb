"""Text assembly and tokenization for the bag-of-words classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more letters, digits of any script or
# underscores; punctuation, spaces, emoji and combining marks end a run.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Text columns of the training rows, and of issues to classify.
TRAINING_TEXT = ("issues", "title", "body")
ISSUE_TEXT = ("title", "body")


def fill_missing_text(df, cols: Sequence[str] = TRAINING_TEXT):
    """Replace nulls in the text columns with empty strings."""
    return df.na.fill("", subset=list(cols))


def assemble_text(cols: Sequence[str] = TRAINING_TEXT) -> Column:
    """Join the columns with single spaces, nulls as empty strings.

    Separators stay even around empty parts, so a row with an empty body ends
    in a space; nothing is trimmed or normalised.
    """
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def tokenize(text: Column | str) -> Column:
    """Lower-case the text and return its tokens in order, repeats kept."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
