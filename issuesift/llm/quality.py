"""Quality rules whose thresholds follow the corpus.

Fixed rules reject texts that are short or mostly repeat themselves.  The rest are
judged against others of their language and source: quantile sketches describe how
each measure is spread there, and a text far outside the usual range is rejected.
The sketches are built per task and merged, so a hot source costs no more than others.
They are merged further into one per language and one for the corpus; a group too small to
tell what is usual is judged by the next larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuesift.llm.expressions import WHITE_SPACE, let, stored, without, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Texts that a group needs to set its own limits.
LEAST_TEXTS = 100

#: For each measure the quantiles between which its width is taken, the least width, and how
#: many widths a text may lie beyond the second quantile; below it if that is the lower one.
#: Measures that are mostly zero, or steady, take their width from the far end of the range.
LIMITS = (
    ("symbols_per_word", 0.25, 0.75, 0.05, 4.0),
    ("duplicate_lines_per_word", 0.25, 0.75, 0.02, 4.0),
    ("repeated_share", 0.5, 0.95, 0.08, 2.0),
    ("characters_per_word", 0.25, 0.75, 1.0, 4.0),
    ("characters_per_word", 0.5, 0.05, 0.25, 4.0),
)


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""

    def covered(windows: Column) -> Column:
        sorted_windows = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        same = lambda s, i, w: F.coalesce(F.get(s, i)["window"] == w, F.lit(False))
        twice = let(sorted_windows, lambda s: F.filter(s, lambda x, i: same(s, i - 1, x["window"]) | same(s, i + 1, x["window"])))
        places = F.array_sort(F.transform(twice, lambda x: x["at"]))
        step = lambda done, at: F.struct(
            (done["n"] + F.least(F.lit(3), at + 3 - done["end"])).alias("n"), (at + 3).alias("end")
        )
        total = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)["n"]
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(0)

    hashed = lambda t: F.transform(F.slice(t, 1, F.greatest(F.size(t) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, t[i + 1], t[i + 2]))
    return let(tokens, lambda t: let(hashed(t), covered))


def measured(docs: DataFrame) -> DataFrame:
    """`doc_id`, `lang`, `source` and the counts of every text.  A null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    counts = let(
        words(text),
        lambda t: F.struct(F.size(t).cast("long").alias("n_words"), repeated_words(t).cast("long").alias("n_repeat_words")),
    )
    return docs.select(
        "doc_id",
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        counts.alias("counts"),
        F.length(without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "counts.*", "word_chars", "n_symbols", "n_dup_lines")


def usual_ranges(judged: DataFrame) -> DataFrame:
    """The limits of every measure per language and source, `limit<i>` for the i-th of LIMITS.

    Each group takes them from the smallest of its own texts, its language's and all texts that has LEAST_TEXTS.
    """
    measures = dict.fromkeys(m for m, *_ in LIMITS)
    sketches = (F.kll_sketch_agg_double(m).alias(m) for m in measures)
    groups = judged.rollup("lang", "source").agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("texts"), *sketches)
    at = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
    limits = []
    for i, (m, near, far, least_width, reach) in enumerate(LIMITS):
        width = F.greatest(F.abs(at(m, far) - at(m, near)), F.lit(least_width))
        limits.append((at(m, far) + (reach if far > near else -reach) * width).alias(f"limit{i}"))
    groups = stored(groups.select("lang", "source", "level", (F.col("texts") >= LEAST_TEXTS).alias("enough"), F.struct(*limits).alias("limits")))
    own, language = (groups.filter(F.col("level") == level).alias(name) for level, name in ((0, "own"), (1, "language")))
    every = groups.filter("level = 3").select("limits").scalar()
    nested = own.join(language, F.col("own.lang").eqNullSafe(F.col("language.lang")))
    chosen = F.when(F.col("own.enough"), F.col("own.limits")).when(F.col("language.enough"), F.col("language.limits")).otherwise(every)
    return nested.select("own.lang", "own.source", chosen.alias("limits")).select("lang", "source", "limits.*")


def judge(docs: DataFrame) -> DataFrame:
    """`doc_id`, the counts, `base_failed` by the fixed rules and `kept` by all rules.

    Null languages and sources form groups of their own.  Repeated rows weigh as often
    as they occur.
    """
    rows = measured(docs)
    per_word = lambda c: F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words")).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    rows = stored(
        rows.select(
            "*",
            failed.alias("base_failed"),
            per_word("n_symbols").alias("symbols_per_word"),
            per_word("n_dup_lines").alias("duplicate_lines_per_word"),
            per_word("n_repeat_words").alias("repeated_share"),
            per_word("word_chars").alias("characters_per_word"),
        )
    )
    ranges = usual_ranges(rows.filter("not base_failed")).alias("r")
    group = F.col("d.lang").eqNullSafe(F.col("r.lang")) & F.col("d.source").eqNullSafe(F.col("r.source"))
    usual = F.lit(True)
    for i, (m, near, far, *_) in enumerate(LIMITS):
        usual &= F.col(m) <= F.col(f"limit{i}") if far > near else F.col(m) >= F.col(f"limit{i}")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.alias("d").join(ranges, group, "left").select(
        "doc_id", *counts, "base_failed", F.when(F.col("base_failed"), False).otherwise(usual).alias("kept")
    )
