"""Table profiles: shape, nulls per column, and fully repeated rows.

Null counts for all columns come from one aggregate over one scan, then are
unpivoted, instead of one filtered count per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame, stage: str) -> DataFrame:
    """(stage, n_rows, n_columns) of a table; nested fields are not counted."""
    cols = [c for c in df.columns if c != "_corrupt_record"]
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
    )


def _unpivot(wide: DataFrame, value: str, value_type: str) -> DataFrame:
    cols = wide.columns
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {pairs}) as (column_name, {value})"
    ).select("column_name", F.col(value).cast(value_type).alias(value))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_null): rows where the column value itself is null.

    A struct whose fields are all null is not itself null.
    """
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(wide, "n_null", "bigint")


def null_fractions(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_fraction) between 0 and 1; null for an empty table."""
    columns = list(columns or df.columns)
    total = F.count(F.lit(1))
    wide = df.agg(
        *[F.try_divide(F.count_if(F.col(c).isNull()), total).cast("double").alias(c) for c in columns]
    )
    return _unpivot(wide, "null_fraction", "double")


def duplicate_rows(df: DataFrame, show: Sequence[str]) -> DataFrame:
    """Groups of fully identical rows with more than one member, and their size.

    Rows are equal when every column, nested fields included, is equal; nulls
    equal nulls and arrays compare element by element.  Nothing is removed.

    Rows are grouped by the shown columns and the SHA-256 of the whole row, so
    only about a hundred bytes per row are shuffled, however wide the rows are.
    """
    whole = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    groups = df.groupBy(*show, F.sha2(whole, 256).alias("_row")).agg(F.count(F.lit(1)).alias("count"))
    return groups.filter(F.col("count") > 1).select(*show, "count")
