"""Appending tables: by column position or by column name, duplicates kept."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables with the same columns in the same order; keeps every row."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(DataFrame.union, dfs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name; a column or nested field one side lacks is null."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
