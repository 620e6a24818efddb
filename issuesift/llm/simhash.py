"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in few bits are linked, and linked documents form a group named after its
smallest document id.

Links are searched in buckets.  The bits are cut into `max_bits + 1` blocks; two
fingerprints within `max_bits` agree on at least one whole block, so they meet in
the bucket of that block's bits.  Inside a bucket the fingerprints are sorted by
Gray rank, which puts codes with common bits side by side.  An index over that order
keeps, for every run of codes, the bits they all share.  A search descends from the
long runs to the short ones, adds up the differences in shared bits and leaves a run
as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuesift.llm.components import smallest_reachable
from issuesift.llm.expressions import stored

BITS = 64
FANOUT = 8
QUERIES_AT_ONCE = 4096
#: Open branches of a search; a search with more is repeated for fewer queries at once.
MOST_OPEN = 1 << 22
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: each bit is the majority over its shingles' XXH64 values.

    Letters A-Z count as lower case.  A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(shingle_words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """`doc_id` and signed 64-bit `code` of every document."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(batches, "doc_id long, code long")


def block_keys(code: Column, max_bits: int) -> Column:
    """The bucket keys of a fingerprint: each of its `max_bits + 1` blocks with the block's bits."""
    edges = np.linspace(0, BITS, max_bits + 2).astype(int).tolist()
    bits = lambda a, b: F.shiftrightunsigned(F.shiftleft(code, BITS - b), BITS - b + a)
    return F.array(*(F.struct(F.lit(i).alias("block"), bits(a, b).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Runs of Gray-ordered codes with the bits that all codes of a run share."""

    def __init__(self, codes: np.ndarray) -> None:
        self.levels = [(codes, np.full(len(codes), ALL))]
        while len(self.levels[-1][0]) > 1:
            bits, shared = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            ones = np.bitwise_and.reduceat(bits | ~shared, starts)
            zeros = np.bitwise_and.reduceat(~bits | ~shared, starts)
            common = np.bitwise_and.reduceat(shared, starts) & (ones | zeros)
            self.levels.append((ones & common, common))

    def uniform(self, labels: np.ndarray) -> list[np.ndarray]:
        """For every run, the label that all of its codes carry, or -1."""
        out = [labels]
        for _ in self.levels[1:]:
            starts = np.arange(0, len(out[-1]), FANOUT)
            low, high = np.minimum.reduceat(out[-1], starts), np.maximum.reduceat(out[-1], starts)
            out.append(np.where(low == high, low, -1))
        return out

    def near(self, queries: np.ndarray, max_bits: int, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Pairs (query, code) of positions within `max_bits` that are not yet in one group.

        Runs whose codes all are in the query's group already are skipped whole.  None if
        several queries together have too many open branches.
        """
        codes, uniform = self.levels[0][0], self.uniform(labels)
        asked, at = queries, np.zeros(len(queries), np.int64)
        differing, checked = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            bits, shared = self.levels[depth]
            if depth < len(self.levels) - 1:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                asked, differing, checked = (np.repeat(x, FANOUT) for x in (asked, differing, checked))
                inside = at < len(bits)
                asked, at, differing, checked = asked[inside], at[inside], differing[inside], checked[inside]
            fresh = shared[at] & ~checked
            differing = differing + np.bitwise_count((codes[asked] ^ bits[at]) & fresh)
            keep = (differing <= max_bits) & (uniform[depth][at] != labels[asked])
            asked, at, differing, checked = asked[keep], at[keep], differing[keep], shared[at][keep]
            if len(asked) > MOST_OPEN // FANOUT and len(queries) > 1:
                return None
        return asked, at


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Group labels after joining the groups of every pair; a label is its group's first position."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]
    return labels


def bucket_links(codes: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id that has near codes in the bucket, with the id its group is named after there."""
    order = np.lexsort((ids, gray_rank(codes)))
    codes, ids = codes[order], ids[order]
    index, labels = GrayIndex(codes), np.arange(len(codes))
    start, step = 0, QUERIES_AT_ONCE
    while start < len(codes):
        pairs = index.near(np.arange(start, min(start + step, len(codes))), max_bits, labels)
        if pairs is None:
            step = max(1, step // 16)
            continue
        labels = merge_labels(labels, *pairs)
        start, step = start + step, min(2 * step, QUERIES_AT_ONCE)
    linked = labels != np.arange(len(labels))
    return ids[linked], ids[labels[linked]]


def links(codes: DataFrame, max_bits: int, bucket_rows: int = 1 << 20) -> DataFrame:
    """Pairs of ids (`a`, `b`) that connect all fingerprints within `max_bits`, given distinct `code` and `id`.

    The pairs span each group instead of listing all of its links.  A bucket with more
    than `bucket_rows` codes is cut into parts, and every two parts meet in a cell of
    their own, so no task holds more than two parts.
    """
    rows = codes.select("id", "code", F.explode(block_keys(F.col("code"), max_bits)).alias("key"))
    rows = rows.select("id", "code", "key.block", "key.bits")
    sizes = rows.groupBy("block", "bits").count().filter(F.col("count") > 1)
    parts = F.ceil(F.col("count") / bucket_rows).cast("int")
    own = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    rows = (
        rows.join(sizes, ["block", "bits"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell", F.xxhash64("block", "bits", F.least("own", "other"), F.greatest("own", "other")))
        .select("cell", "code", "id")
    )

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for part in [*parts, None]:
            if part is not None:
                held = np.hstack([held, np.array([part.column(i).to_numpy() for i in range(3)], np.int64)])
            starts = np.flatnonzero(np.diff(held[0], prepend=held[0][:1] - 1))
            ends = np.append(starts[1:], held.shape[1])
            if part is not None and len(starts):
                starts, ends = starts[:-1], ends[:-1]
            found = [
                bucket_links(held[1, s:e].view(np.uint64), held[2, s:e], max_bits)
                for s, e in zip(starts, ends)
                if e - s > 1
            ]
            if len(ends):
                held = held[:, ends[-1] :]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(batches, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id` of every document.

    `component_id` is the smallest document id reachable over links between
    fingerprints with at most `max_bits` differing bits.  Null and empty texts have
    fingerprint zero and are linked like any other.  Repeated rows stay; a null
    `doc_id` names no group, so it gets the id of its group or null.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("code").agg(F.min("doc_id").alias("id")).filter("id is not null"))
    groups = smallest_reachable(links(distinct, max_bits))
    named = distinct.join(groups, "id", "left").select("code", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
