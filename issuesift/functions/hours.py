"""Archive hours and the file names that hold them.

An hourly archive is named `yyyy-MM-dd-H.json.gz`, the hour not zero-padded.
Only a name of exactly that form, naming a real date and hour, is an archive;
`notes.txt`, `*.json.tmp` or a zero-padded hour are other files.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d|1\d|2[0-3])\.json\.gz\z"


def archive_hour_start(name: Column | str) -> Column:
    """Start of the hour an archive file name denotes; null for other names."""
    name = F.col(name) if isinstance(name, str) else name
    day = F.try_to_timestamp(F.regexp_extract(name, ARCHIVE_NAME, 1), F.lit("yyyy-MM-dd"))
    hour = F.regexp_extract(name, ARCHIVE_NAME, 2)
    return F.when(
        name.rlike(ARCHIVE_NAME),
        F.timestamp_add("HOUR", hour.try_cast("int"), day),
    )


def is_archive_name(name: Column | str) -> Column:
    """True for a well-formed archive name of a real date and hour."""
    return archive_hour_start(name).isNotNull()


def as_hour(value: datetime | str) -> datetime:
    """An hour start as an aware UTC datetime; accepts `yyyy-MM-dd-H` text."""
    if isinstance(value, str):
        day, _, hour = value.rpartition("-")
        value = datetime.strptime(day, "%Y-%m-%d").replace(hour=int(hour))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    value = value.astimezone(timezone.utc)
    if value.minute or value.second or value.microsecond:
        raise ValueError(f"not an hour start: {value.isoformat()}")
    return value


def hour_range(start: datetime | str, end: datetime | str) -> list[datetime]:
    """Hour starts of the half-open range [start, end)."""
    lo, hi = as_hour(start), as_hour(end)
    n = int((hi - lo).total_seconds() // 3600)
    return [lo + timedelta(hours=i) for i in range(max(n, 0))]


def archive_name(hour: datetime) -> str:
    """Archive file name of an hour, e.g. `2015-01-01-9.json.gz`."""
    hour = as_hour(hour)
    return f"{hour:%Y-%m-%d}-{hour.hour}.json.gz"
