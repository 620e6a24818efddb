"""The stored training table: JSON with ISO-8601 times, and the older export.

The table is stored as newline-delimited JSON, one object per row, with null
fields written as null rather than dropped and times as ISO-8601 text with
their offset, so a reader in any zone gets the same instants back.  The older
export kept times as epoch milliseconds; `read_training_json` turns those
into timestamps instead of misreading them as seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from issuesift.functions.values import epoch_millis
from issuesift.schema import TRAINING, TRAINING_COLUMNS, TRAINING_EXPORT
from issuesift.session import pin_utc

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_TIME_COLUMNS = ("Issue_CreatedAt", "Issue_UpdatedAt")


def write_training_table(rows: DataFrame, path: str) -> None:
    """Store training rows as UTF-8 NDJSON at `path`, replacing what was there."""
    (
        rows.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def read_training_table(spark: SparkSession, path: str, schema: T.StructType = TRAINING) -> DataFrame:
    """Read a stored training table back with its declared schema."""
    pin_utc(spark)
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )


def export_times_to_timestamps(export: DataFrame) -> DataFrame:
    """Turn the export's epoch-millisecond times into timestamps of that instant."""
    typed = export.withColumns({c: epoch_millis(c) for c in _TIME_COLUMNS})
    return typed.select(*TRAINING_COLUMNS)


def read_training_json(spark: SparkSession, path: str, epoch_ms: bool = True) -> DataFrame:
    """Read a training table stored as JSON, including the one-line array form.

    With `epoch_ms` the two times are read as epoch milliseconds, as older
    exports stored them; otherwise as ISO-8601 text.
    """
    pin_utc(spark)
    if epoch_ms:
        raw = spark.read.schema(TRAINING_EXPORT).json(path)
        return export_times_to_timestamps(raw)
    schema = T.StructType([f for f in TRAINING.fields if f.name in TRAINING_COLUMNS])
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
        .select(*TRAINING_COLUMNS)
    )

