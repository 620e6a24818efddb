"""Removing passages that occur more than once in a corpus.

Every word of every text begins a suffix.  Two texts share a passage of `window` words
where two suffixes begin with the same `window` words, which is an inner node of the
corpus's suffix tree at that depth.  The tree is built in parts, none larger than a task's
memory.

* A suffix belongs to the part of its prefix: the `PREFIX_WORDS` words in a row within its
  first `window` words that hash lowest.  Neighbouring suffixes mostly have the same
  ones, so a stretch of text goes to a part once for about 14 suffixes.
* Prefixes that occur once lead to no inner node.  Their stretches stay where they are.
* Equal stretches are counted before they are shuffled, so copies cost little.
* A prefix that is too frequent for a task is lengthened to the suffix's whole first
  `window` words.  Such suffixes need no tree: counting them is enough.

A part holds its suffixes in sorted order and compares neighbours, which finds the inner
nodes of a suffix tree without building its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuesift.llm.expressions import small_batches, stored
from issuesift.llm.filters import bit_filter, may_hold

WINDOW = 35
PREFIX_WORDS = 8
#: Stretches that one prefix may have before it is lengthened.
MOST_IN_PART = 10_000
#: Stretches compared at once, unless one prefix has more.
AT_ONCE = 8192
SEPARATOR = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
RADIX = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """The first n powers of RADIX modulo 2**64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), RADIX)]), dtype=np.uint64)[:n]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with all bits spread over all others."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(factor)
    return codes ^ (codes >> np.uint64(33))


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end."""
    inside = np.concatenate([[False], ~SEPARATOR[np.frombuffer(text, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_codes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word of a text, and where it starts."""
    starts, ends = word_places(text)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    letters = LETTERS[np.frombuffer(text, np.uint8)[np.arange(sizes.sum()) + np.repeat(starts - first, sizes)]]
    letters *= powers(int(sizes.max()))[np.arange(len(letters)) - np.repeat(first, sizes)]
    return mixed(np.add.reduceat(letters, first) + sizes.astype(np.uint64)), starts


def rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for every `width` codes in a row."""
    total = np.zeros(max(len(codes) - width + 1, 0), np.uint64)
    for i in range(width):
        total = total * RADIX + codes[i : i + len(total)]
    return mixed(total)


@dataclass
class Stretches:
    """Runs of suffixes with one prefix, from some texts in a row.

    For each: its text's number, its first word counted from the first text and from its
    own, its number of suffixes, and its prefix.
    """

    text: np.ndarray
    start: np.ndarray
    place: np.ndarray
    suffixes: np.ndarray
    prefix: np.ndarray

    def only(self, chosen: np.ndarray) -> Stretches:
        return Stretches(*(x[chosen] for x in (self.text, self.start, self.place, self.suffixes, self.prefix)))

    def single_suffixes(self, codes: np.ndarray) -> Stretches:
        """Every suffix as a stretch of its own, with one of `codes` as its prefix."""
        n = self.suffixes
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(self.start, n) + step
        return Stretches(np.repeat(self.text, n), start, np.repeat(self.place, n) + step, np.ones(len(start), np.int64), codes[start])


def stretches(texts: list[bytes], window: int) -> tuple[np.ndarray, Stretches]:
    """The word codes of some texts in a row, and the stretches of all suffixes with `window` words or more."""
    codes, places = word_codes(b"\n".join(texts))
    width = min(PREFIX_WORDS, window)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, places, "right")
    if len(codes) < window:
        nothing = np.zeros(0, np.int64)
        return codes, Stretches(nothing, nothing, nothing, nothing, np.zeros(0, np.uint64))
    grams = rolling(codes, width)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, window - width + 1).argmin(1) + np.arange(len(codes) - window + 1)
    whole = owner[: len(lowest)] == owner[window - 1 :]
    new = np.flatnonzero(whole & np.concatenate([[True], (lowest[1:] != lowest[:-1]) | ~whole[:-1]]))
    counts = np.add.reduceat(whole.astype(np.int64), new) if len(new) else new
    first_words = np.searchsorted(owner, np.arange(len(texts)))
    return codes, Stretches(owner[new], new, new - first_words[owner[new]], counts, grams[lowest[new]])


def gathered(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Stretches of codes as binary values."""
    ends = np.cumsum(sizes)
    picked = codes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
    offsets = np.concatenate([[0], ends * codes.itemsize]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(picked))])


def repeated_suffixes(prefix: np.ndarray, content: list[bytes], window: int) -> np.ndarray:
    """Which suffixes of some stretches begin like another one, for all stretches of some prefixes.

    The suffixes are sorted; one is repeated if it has `window` words in common with a neighbour.
    """
    codes = np.frombuffer(b"".join(content), np.uint32)
    sizes = np.array([len(c) // 4 for c in content])
    suffixes = sizes - window + 1
    starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(suffixes) + suffixes, suffixes) + np.arange(suffixes.sum())
    keys = np.repeat(prefix, suffixes)
    # Suffixes with the same prefix and beginning come together; only those are sorted by their content.
    begin = rolling(codes.astype(np.uint64), min(PREFIX_WORDS, window))[starts] ^ keys
    order = np.argsort(begin, kind="stable")
    tied = np.flatnonzero(begin[order][1:] == begin[order][:-1])
    candidates = order[np.union1d(tied, tied + 1)]
    rows = np.lib.stride_tricks.sliding_window_view(codes, window)[starts[candidates]]
    rows = np.column_stack([keys[candidates].view(np.uint32).reshape(-1, 2), rows]) if len(candidates) else np.zeros((0, window + 2), np.uint32)
    whole = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1] * 4))).ravel()
    by_content = np.argsort(whole)
    same = whole[by_content][1:] == whole[by_content][:-1]
    found = np.zeros(len(starts), bool)
    found[candidates[by_content[:-1][same]]] = True
    found[candidates[by_content[1:][same]]] = True
    return found


def texts_in(part: pa.RecordBatch) -> list[bytes]:
    return part.column("text").cast(pa.binary()).to_pylist()


def prefix_counts(rows: DataFrame, window: int) -> DataFrame:
    """How many stretches each prefix has, for prefixes with two or more."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts, 1024):
            found, counts = np.unique(stretches(texts_in(part), window)[1].prefix, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["prefix", "n"])

    counts = rows.select("text").mapInArrow(batches, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    return stored(counts.filter("n > 1"))


def repeatable_stretches(rows: DataFrame, window: int, counts: DataFrame) -> DataFrame:
    """The stretches whose prefix occurs again: `prefix`, `content`, and where each is (`owner`, `text_hash`, `start`).

    `content` holds a four-byte code per word.  Too frequent prefixes are lengthened to a
    suffix's first `window` words; `content` is a second code of these words then.
    """
    spark = rows.sparkSession
    again, frequent = (spark.sparkContext.broadcast(bit_filter(c.select("prefix"))) for c in (counts, counts.filter(F.col("n") > MOST_IN_PART)))
    schema = T.StructType.fromDDL("prefix long, content binary, owner long, text_hash long, start long")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts, 1024):
            codes, found = stretches(texts_in(part), window)
            found = found.only(may_hold(again.value, found.prefix))
            long = may_hold(frequent.value, found.prefix)
            short = found.only(~long)
            labels = (codes >> np.uint64(32)).astype(np.uint32)
            yield record(part, short, gathered(labels, short.start, short.suffixes + window - 1))
            if long.any():
                whole = found.only(long).single_suffixes(rolling(codes, window))
                yield record(part, whole, gathered(rolling(mixed(codes), window), whole.start, whole.suffixes))

    def record(part: pa.RecordBatch, found: Stretches, content: pa.Array) -> pa.RecordBatch:
        owner, text_hash = (part.column(c).to_numpy()[found.text] for c in ("owner", "text_hash"))
        columns = [pa.array(found.prefix.view(np.int64)), content, *map(pa.array, (owner, text_hash, found.place))]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(batches, schema)


def repeats_among(distinct: DataFrame, window: int) -> DataFrame:
    """`owner`, `text_hash`, `first` and `last`: the runs of repeated suffixes in stretches that occur once.

    `distinct` holds each stretch once, with its number of occurrences `n`.
    """
    schema = T.StructType.fromDDL("owner long, text_hash long, first long, last long")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for part in parts:
            held.append(part)
            if sum(map(len, held)) < AT_ONCE:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            prefix = rows.column("prefix").to_numpy()
            done = int(np.searchsorted(prefix, prefix[-1]))
            if done:
                yield compared(rows.slice(0, done))
            held = rows.slice(done).to_batches()
        if held:
            yield compared(pa.Table.from_batches(held))

    def compared(rows: pa.Table) -> pa.RecordBatch:
        content = rows.column("content").to_pylist()
        found = repeated_suffixes(rows.column("prefix").to_numpy().view(np.uint64), content, window)
        suffixes = np.array([len(c) // 4 for c in content]) - window + 1
        ends = np.cumsum(suffixes)
        edges = np.zeros(len(found) + 1, bool)
        edges[ends - suffixes] = True
        begin = np.flatnonzero(found & (edges[:-1] | ~np.concatenate([[False], found[:-1]])))
        edges[ends] = True
        end = np.flatnonzero(found & (edges[1:] | ~np.concatenate([found[1:], [False]])))
        at = np.searchsorted(ends, begin, "right")
        once = rows.column("n").to_numpy()[at] == 1
        begin, end, at = begin[once], end[once], at[once]
        owner, text_hash, start = (rows.column(c).to_numpy()[at] for c in ("owner", "text_hash", "start"))
        offset = start - (ends - suffixes)[at]
        return pa.RecordBatch.from_arrays([*map(pa.array, (owner, text_hash, begin + offset, end + offset))], schema.names)

    placed = distinct.filter(F.octet_length("content") >= 4 * window).repartition("prefix").sortWithinPartitions("prefix")
    return placed.mapInArrow(batches, schema)


def repeated_runs(rows: DataFrame, window: int) -> DataFrame:
    """`owner`, `text_hash`, `first` and `last`: all runs of suffixes whose first `window` words occur elsewhere."""
    pieces = repeatable_stretches(rows, window, prefix_counts(rows, window))
    one = [F.min(c).alias(c) for c in ("owner", "text_hash", "start")]
    distinct = stored(pieces.groupBy("prefix", "content").agg(F.count(F.lit(1)).alias("n"), *one))

    # Copies share one digest; adaptive execution splits the rows of a very frequent one.
    digest = F.xxhash64("content").alias("digest")
    several = distinct.filter("n > 1").select("prefix", digest)
    more = F.greatest(F.octet_length("content") / 4 - window, F.lit(0)).cast("long").alias("more")
    copies = pieces.select("prefix", digest, "owner", "text_hash", "start", more).join(several, ["prefix", "digest"], "left_semi")
    copies = copies.select("owner", "text_hash", F.col("start").alias("first"), (F.col("start") + F.col("more")).alias("last"))
    return repeats_among(distinct, window).union(copies)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `kept_text` of every document.

    A word is removed if it lies in `window` words in a row that also begin anywhere else
    in the documents, the same one included; the first occurrence goes too.  Words are
    compared as they are.  The kept words are joined by single spaces.  Null and empty
    texts have no words.  Repeated rows repeat each other; a null id is an id like others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = docs.select("doc_id", text.alias("text")).select("*", F.xxhash64("doc_id").alias("owner"), F.xxhash64("text").alias("text_hash"))
    runs = repeated_runs(named.select("owner", "text_hash", "text"), window)
    runs = runs.groupBy("owner", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    rows = named.join(runs, ["owner", "text_hash"], "left").select("doc_id", "text", "runs.first", "runs.last")
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("n_words long, n_removed long, kept_text string").fields])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            out = []
            for text, first, last in zip(texts_in(part), part.column("first"), part.column("last")):
                words = text.split()
                kept = words
                if first.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, first.values.to_numpy(), 1)
                    np.add.at(change, last.values.to_numpy() + window, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            kinds = (pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*out), kinds)], schema.names)

    return rows.mapInArrow(batches, schema)
