"""Approximate aggregates: distinct counts and heavy-hitter repositories.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), whose state per
group is a fixed few kilobytes however many values it sees and merges
across tasks.

Heavy hitters use Spark's frequent-item sketch (`approx_top_k`), a fixed number of
counters however many keys there are, merged across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def approx_distinct(df: DataFrame, keys: list[str], value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null `value`s per group, as a double."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def heavy_hitters(
    df: DataFrame, key: str, min_share: float = 0.01, max_share_missed: float = 0.005, rel_error: float = 0.05
) -> DataFrame:
    """Keys holding at least `min_share` of all rows, with estimated counts.

    No key below `max_share_missed` is reported, and each reported estimate
    is within `rel_error` of the true count.  Returns (key, approx_count).
    """
    if not 0 < max_share_missed < min_share < 1:
        raise ValueError("need 0 < max_share_missed < min_share < 1")
    # Report keys whose estimate reaches the midpoint of the two shares.  An estimate is
    # off by at most 3.5 N / counters for N rows; that must keep every key at `min_share`
    # above the midpoint and stay within `rel_error` of any key that reaches it.
    threshold = (min_share + max_share_missed) / 2
    slack = min(rel_error * threshold, (min_share - max_share_missed) / 2)
    counters = 1 << math.ceil(math.log2(3.5 / slack))
    keys = df.select(F.col(key).cast("string").alias("key"))
    most = F.expr(f"approx_top_k(key, {math.ceil(1 / threshold) + 1}, {counters})")
    found = keys.agg(most.alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select("total", F.inline("top"))
        .filter(F.col("count") >= F.lit(threshold) * F.col("total"))
        .select(F.col("item").alias("key"), F.col("count").cast("double").alias("approx_count"))
    )
