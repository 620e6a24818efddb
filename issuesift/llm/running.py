"""Running totals inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuesift.llm.expressions import stored


def running_totals(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The rows with each column of `values` replaced by its total over the group so far, this row included.

    Rows are spread by ranges of `key` and `order`, so a large group takes many tasks.
    Each range adds up its own part of a group, and starts from what earlier ranges hold
    of it; only a range's first group can have such a part.  Keys are not null.
    """
    placed = stored(rows.repartitionByRange(key, *order).withColumn("range", F.spark_partition_id()))
    totals = placed.groupBy(key, "range").agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "range", *(F.sum(v).over(earlier).alias(f"earlier_{v}") for v in values))
    carried = F.broadcast(carried.filter(F.col(f"earlier_{values[0]}").isNotNull()))
    inside = Window.partitionBy("range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.select("*", *(F.sum(v).over(inside).alias(f"inside_{v}") for v in values))
    total = lambda v: (F.col(f"inside_{v}") + F.coalesce(F.col(f"earlier_{v}"), F.lit(0))).alias(v)
    same = [c for c in rows.columns if c not in values]
    return local.join(carried, [key, "range"], "left").select(*same, *map(total, values))
