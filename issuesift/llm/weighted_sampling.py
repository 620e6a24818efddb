"""Document fingerprints by consistent weighted sampling.

A document is a bag of word pairs, each weighted by how often it occurs.  Every unit of a
pair's weight has a hash, whose high bits name the sample that the unit competes for; the
lowest hash is drawn.  For a sample without competitors all units compete, by hashes of
their own for that sample.  Two documents draw the same sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the sum of the
larger ones.  So a long document hashes each unit about once, not once a sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuesift.llm.expressions import let, words

#: The standard error of a likeness is at most 0.5 / sqrt(SAMPLES), here 0.044.
SAMPLES = 128
#: The bits of a hash below those that name a sample.
REST = 65 - SAMPLES.bit_length()
LOWEST_ID = -(2**63)


def term_hashes(text: Column) -> Column:
    """Hashes of the text's word pairs, repeats included.

    Letters count as lower case.  A single word is a term of its own.
    """
    pairs = lambda t: F.transform(
        F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(1))), lambda w, i: F.xxhash64(w, F.get(t, i + 1))
    )
    return let(words(F.lower(text)), lambda t: F.when(F.size(t) > 0, pairs(t)).otherwise(F.array().cast("array<bigint>")))


def further_units(hashes: Column) -> Column:
    """A hash for every occurrence of a term after its first, given the sorted hashes of all occurrences."""

    def numbered(repeats: Column) -> Column:
        starts = F.filter(
            F.transform(repeats, lambda h, i: F.when(~F.get(repeats, i - 1).eqNullSafe(h), i)), lambda i: i.isNotNull()
        )
        run = lambda begin, end: F.transform(F.sequence(begin, end - 1), lambda i: F.xxhash64(F.get(repeats, i), i - begin))
        return let(starts, lambda b: F.flatten(F.transform(b, lambda begin, k: run(begin, F.coalesce(F.get(b, k + 1), F.size(repeats))))))

    return let(F.filter(hashes, lambda h, i: F.get(hashes, i - 1).eqNullSafe(h)), numbered)


def draw(units: Column) -> Column:
    """The drawn hash of every sample, in order of samples, given the sorted hashes of one unit or more."""
    sample = lambda h: F.shiftright(h, REST).cast("int")
    won = F.filter(units, lambda h, i: (i == 0) | (sample(h) != sample(F.get(units, i - 1))))
    every = F.sequence(F.lit(-SAMPLES // 2), F.lit(SAMPLES // 2 - 1))
    lowest = lambda k: F.array_min(F.transform(units, lambda h: F.xxhash64(h, k))).bitwiseAND(F.lit(2**REST - 1))
    open_to_all = lambda w: F.transform(F.array_except(every, F.transform(w, sample)), lambda k: F.shiftleft(k.cast("long"), REST).bitwiseOR(lowest(k)))
    return let(won, lambda w: F.sort_array(F.concat(w, open_to_all(w))))


def signature(text: Column) -> Column:
    """The samples of a text's word pairs, as 8 hexadecimal digits each; "" for a text without words."""
    digits = lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
    units = let(F.sort_array(term_hashes(text)), lambda h: F.sort_array(F.concat(h, further_units(h))))
    return let(units, lambda u: F.when(F.size(u) > 0, F.array_join(F.transform(draw(u), digits), "")).otherwise(""))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples; two documents without terms are alike, one without is like no other."""
    at = lambda signature, i: signature.substr(8 * i + 1, F.lit(8))
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: at(one, i) == at(other, i)))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(same / SAMPLES)


def with_next(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and the text of the next document in order of id; after the last comes the first.

    The ids are cut into ranges at values that occur.  The document at each cut also goes
    to the range before it, so every range knows its last document's successor and the
    texts are shuffled once.  Rows: `range`, `at` (place in the range), `guest` (true for
    such a second copy), `doc_id`, `text`, `next_text`.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("doc_id", F.lit(LOWEST_ID)).cast("long").alias("id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    n = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = docs.agg(F.min("id").alias("least"), F.percentile_approx("id", [i / n for i in range(1, n)], 100 * n).alias("cuts")).first()
    cuts = sorted({row.least, *(row.cuts or [])}) if row.least is not None else [LOWEST_ID]
    steps = [1 << i for i in reversed(range((len(cuts) - 1).bit_length()))]
    known = F.lit(cuts)
    place = F.aggregate(
        F.array(*map(F.lit, steps)).cast("array<int>"),
        F.lit(0),
        lambda low, step: F.when(F.coalesce(F.get(known, low + step) <= F.col("id"), F.lit(False)), low + step).otherwise(low),
    )
    home = docs.withColumn("home", place)
    before = F.when(F.get(known, F.col("home")) == F.col("id"), F.pmod(F.col("home") - 1, F.lit(len(cuts))))
    both = F.array_compact(
        F.array(
            F.struct(F.col("home").alias("range"), F.lit(False).alias("guest")),
            F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("guest"))),
        )
    )
    rows = home.withColumn("to", F.explode(both)).select("to.range", "to.guest", "doc_id", "id", "text")
    order = Window.partitionBy("range").orderBy("guest", "id", F.xxhash64("text"))
    return rows.repartition("range").select(
        "range", F.row_number().over(order).alias("at"), "guest", "doc_id", "text", F.lead("text").over(order).alias("next_text")
    )


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with likenesses.

    The edited copy replaces the second half of the text by the start of the next
    document.  Returns `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`,
    `edited_fingerprint`, `near_edited` and `near_next`.  A null text is empty; a null id
    comes before all others; repeated ids follow each other.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next_text").substr(F.lit(1), half))
    texts = with_next(docs).withColumn("edited", F.coalesce(edited, F.lit("")))
    pairs = texts.select(
        "range",
        "at",
        "guest",
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        signature(F.col("text")).alias("fingerprint"),
        signature(F.col("edited")).alias("edited_fingerprint"),
    )
    following = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("at"))
    return (
        pairs.withColumn("next", following)
        .filter("not guest")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
        )
    )
