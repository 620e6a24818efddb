"""Typing of raw event text: decimal ids and ISO-8601 instants.

Raw archives carry ids and times as text, and some of that text is dirty.  A
value that cannot be typed becomes null, never an error, and
`quarantine_uncastable_events` lists such values so they are seen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `\z` is the very end; `$` would also match before a final line break.
# yyyy-MM-ddTHH:mm:ss, an optional fraction of any length, then Z or +hh:mm.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
DECIMAL_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(c: Column | str) -> Column:
    """Parse an ISO-8601 instant to a timestamp; anything else gives null.

    The regular expression rejects text the date parser would accept loosely;
    the parser then rejects impossible dates and times such as February 30.
    Fractions beyond microseconds are truncated, the precision of Spark
    timestamps.
    """
    c = _col(c)
    micro = F.regexp_replace(c, r"(\.\d{6})\d+", "$1")
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(micro, F.lit(_PATTERN)))


def is_bad_instant(c: Column | str) -> Column:
    """True when a non-null value is not an ISO-8601 instant; null stays false."""
    c = _col(c)
    return c.isNotNull() & iso_instant(c).isNull()


def decimal_long(c: Column | str) -> Column:
    """The value as a long when it is only decimal digits that fit, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_DIGITS), c.try_cast("long"))


def is_bad_id(c: Column | str) -> Column:
    """True when a non-null id is not decimal digits fitting a long."""
    c = _col(c)
    return c.isNotNull() & decimal_long(c).isNull()


def epoch_millis(c: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC as a timestamp; null stays null."""
    return F.timestamp_millis(_col(c))
