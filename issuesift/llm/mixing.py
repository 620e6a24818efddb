"""Mixing the sources of a corpus to target weights.

The words a source gives to the mix come from its documents in a random but
repeatable order.  Each document knows how many words of its source stand before it,
so it can tell alone how many of its own words the source's budget covers.  A budget
above the source's size starts the same order over again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuesift.llm.expressions import WORD, stored

KEY_RANGES = 4096


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, max_epochs: int) -> DataFrame:
    """`target` words for every row of `source`, `source_size`.

    Sources in code-point order, null last, take the weights in turn and split
    `share` times all words.  A target stops at `max_epochs` times its source's size;
    the excess goes to the others by weight until none is above its limit.  With
    sources in ascending order of limit by weight, those that stop come first, so the
    first source whose share fits under its limit fixes the common rate for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)].cast("double")
    limits = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (Window.unboundedPreceding, -1), (Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    rate = (wanted - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(*before)), F.lit(0.0))) / F.sum("weight").over(
        by_limit.rowsBetween(*after)
    )
    rated = limits.withColumn("rate", rate)
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))
    common = rated.withColumn("common", F.max(fits).over(everything))
    target = F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit")))
    return common.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2, seed: int = 42
) -> DataFrame:
    """`doc_id`, `size`, `source_size`, `target` and `taken` words of every document.

    `taken` counts repeats; over a source it adds up to the target rounded to whole
    words.  A null or empty text has size 0 and nothing to take.  A null source is a
    source of its own.  Documents with equal keys (repeated rows) take their words one
    after the other.
    """
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select("doc_id", F.col("source").cast("string"), size.alias("size"), key.alias("key"))
    sized = stored(sized.withColumn("range", F.floor((F.col("key") / 2.0**64 + 0.5) * KEY_RANGES).cast("int")))

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("ranges_before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, max_epochs)
    ranges = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    ranges = ranges.select("r.source", "range", "ranges_before", "source_size", "target")

    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
    same = F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.range") == F.col("r.range"))
    placed = placed.join(ranges.alias("r"), same)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("ranges_before") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
