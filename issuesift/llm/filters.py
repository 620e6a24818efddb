"""Filters of a fixed size that tell tasks which values are worth a look."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The more values a filter holds, the more others it lets through; it never holds one back that it was built from.
BITS = 27


def bit_filter(values: DataFrame) -> np.ndarray:
    """2**BITS bits, set where the low bits of a value in the only column (long, well mixed) stand."""
    low = F.col(values.columns[0]).bitwiseAND(F.lit((1 << BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(low & 63 as int))")
    found = values.select(low.alias("low")).groupBy(F.shiftright("low", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (BITS - 6), np.int64)
    words[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return words.view(np.uint64)


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether a filter was built from each value; also true for some others."""
    low = values.view(np.uint64) & np.uint64((1 << BITS) - 1)
    return (bits[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1
