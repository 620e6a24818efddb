"""Finding and masking secrets in texts.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Secrets without a telling pattern are found by their disorder:
over every long unbroken string a window slides, and the Shannon entropy of its
characters is kept up to date from the counts of the character that enters and the one
that leaves.  Strings on the allow-list (numbers, identifiers made of plain words,
UUIDs, paths) are passed over.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuesift.llm.expressions import let

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class Candidates:
    """Strings of `pattern`; secret if a window of `width` characters has enough entropy.

    `classes` are patterns, all of which are found in a string of the class, with the bits that
    suffice there.
    """

    pattern: str
    width: int
    classes: tuple[tuple[tuple[str, ...], float], ...]


#: About 1 to 4 of 100 random strings of 24 characters lie below these thresholds, fewer of longer ones.
#: Small letters count without separators only, as words joined by them are as disordered as random ones.
CANDIDATES = (
    Candidates(r"[A-Za-z0-9+/_=-]{24,}", 24, ((("[A-Z]", "[a-z]"), 3.95),)),
    Candidates(r"[A-Za-z0-9]{24,}", 24, ((("^([0-9a-f]+|[0-9A-F]+)$",), 3.0), (("^[0-9a-z]+$",), 3.6), (("^[0-9A-Z]+$",), 3.5))),
)

#: Whole strings that are no secrets.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",)
#: Strings are no secrets either if all their parts between separators are such words or numbers.  No group
#: repeats without bound, as Java's matcher would need a call for each repetition.
PLAIN_PARTS = (r"[A-Za-z]?[a-z]+", r"[A-Z]+", r"[0-9]+", r"(?!.*[A-Z](?![a-z]{2}))[A-Z]?[a-z]{2}[A-Za-z]*")
SEPARATORS = "[/_=+-]+"
#: Windows whose entropies are computed in one go.
STRETCH = 232


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: `start`, `end` in code points (end exclusive) and the string `found`."""

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        step = lambda done, pair: F.struct(
            (done["at"] + F.length(pair["gap"]) + F.length(pair["found"])).alias("at"),
            F.concat(
                done["out"],
                F.array(
                    F.struct(
                        (done["at"] + F.length(pair["gap"])).alias("start"),
                        (done["at"] + F.length(pair["gap"]) + F.length(pair["found"])).alias("end"),
                        pair["found"].alias("found"),
                    )
                ),
            ).alias("out"),
        )
        pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"))
        none = F.array().cast("array<struct<start:int,end:int,found:string>>")
        start = F.struct(F.lit(0).alias("at"), none.alias("out"))
        return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["out"]).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def window_entropy(string: Column, width: int) -> Column:
    """The highest Shannon entropy, in bits, of any `width` characters in a row.

    The string is cut into short stretches that overlap by a window, so the time grows in
    proportion to its length: finding a character takes as long as the way to it.
    """

    def overlapping(cut: Column) -> Column:
        ahead = lambda i: F.substring(F.coalesce(F.get(cut, i + 1), F.lit("")), 1, width - 1)
        return F.filter(F.transform(cut, lambda s, i: F.concat(s, ahead(i))), lambda s: F.length(s) >= width)

    cut = F.regexp_extract_all(string, F.lit(f"(?s).{{1,{max(STRETCH, width)}}}"), F.lit(0))
    return F.array_max(F.transform(let(cut, overlapping), lambda s: stretch_entropy(s, width)))


def stretch_entropy(string: Column, width: int) -> Column:
    """`window_entropy` of a short string.

    With n of the window's characters equal to c, entropy is log(width) less the sum of
    n log n over all c, divided by width.  A step changes two of these counts.
    """
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    count = lambda window, c: F.length(window) - F.length(F.replace(window, c, F.lit("")))
    first = F.substring(string, 1, width)
    letters = F.array_distinct(F.split(first, ""))
    begin = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(weight(count(first, c))))

    def step(state: Column, at: Column) -> Column:
        left, entered = string.substr(at, F.lit(1)), string.substr(at + width, F.lit(1))
        shared = string.substr(at + 1, F.lit(width - 1))
        change = lambda n: weight(n + 1) - weight(n)
        moved = let(shared, lambda s: let(count(s, entered), change) - let(count(s, left), change))
        return let(state["now"] + moved, lambda x: F.struct(x.alias("now"), F.least(state["least"], x).alias("least")))

    steps = F.when(F.length(string) > width, F.sequence(F.lit(1), F.length(string) - width)).otherwise(F.array().cast("array<int>"))
    least = let(begin, lambda x: F.aggregate(steps, F.struct(x.alias("now"), x.alias("least")), step)["least"])
    return F.log2(F.lit(float(width))) - least / width


def secret_spans(text: Column, candidates: Sequence[Candidates] = CANDIDATES, allowed: Sequence[str] = ALLOWED) -> Column:
    """All secrets of a text as structs `start`, `kind` (a position in KINDS), `end`, in that order.

    Kinds may overlap each other; an entropy span never overlaps a span of the patterns.
    """
    span = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    long_enough = lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= 8
    assigned = F.transform(F.filter(matches(text, ASSIGN), long_enough), span(0))
    patterned = F.concat(assigned, F.transform(matches(text, ACCESS), span(1)), F.transform(matches(text, HEX), span(2)))

    whole = lambda string, patterns: F.rlike(string, F.lit("^(?:" + "|".join(patterns) + ")$"))
    parts = lambda m: F.split(m["found"], SEPARATORS)
    plain = lambda m: whole(m["found"], allowed) | F.forall(parts(m), lambda part: (part == "") | whole(part, PLAIN_PARTS))

    def with_disorder(known: Column, c: Candidates) -> Column:
        free = lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
        made = lambda m, patterns: reduce(and_, (F.rlike(m["found"], F.lit(p)) for p in patterns))
        enough = lambda m: F.array_min(F.array(*(F.when(made(m, patterns), F.lit(bits)) for patterns, bits in c.classes)))
        secret = lambda m: enough(m).isNotNull() & free(m) & ~plain(m) & (window_entropy(m["found"], c.width) >= enough(m))
        return F.concat(known, F.transform(F.filter(matches(text, c.pattern), secret), span(3)))

    found = patterned
    for c in candidates:
        found = let(found, lambda known: with_disorder(known, c))
    return F.array_sort(found)


def listed(spans: Column) -> Column:
    """Spans as text, `kind:start:end` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan(docs: DataFrame) -> DataFrame:
    """`doc_id`, counts per pattern, `base_sha256` over the patterns' spans, and `spans` with all of them.

    A null or empty text has no secrets.  Every row stands for itself, so repeated rows repeat.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", secret_spans(text).alias("found"))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def mask_secrets(text: Column, replacement: str = "[secret]") -> Column:
    """The text with every secret replaced; overlapping secrets become one replacement.  Null stays null."""

    def masked(spans: Column) -> Column:
        def step(done: Column, s: Column) -> Column:
            gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
            fresh = F.when(s["start"] >= done["at"], F.concat(done["out"], gap, F.lit(replacement))).otherwise(done["out"])
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), fresh.alias("out"))

        whole = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        ended = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
        return F.when(F.size(spans) > 0, F.aggregate(spans, whole, step, ended)).otherwise(text)

    return let(secret_spans(text), masked)
