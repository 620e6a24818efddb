"""Bag-of-words features: text, split, tokens, vocabulary and term counts.

Everything stays a distributed DataFrame.  Term counts are kept in long form,
one row per (document, term) with its count, which is what the Naive Bayes
job aggregates; sparse vectors for MLlib estimators are built from the same
tokens once a vocabulary of checked size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuesift.functions.keywords import label_code
from issuesift.functions.text import TRAINING_TEXT, assemble_text, tokenize

# Key of a stored training row when no event key is kept: the issue, its
# update time, the actor and the label name.
ROW_KEY = ("Issue_ID", "Issue_UpdatedAt", "Actor_Login", "issues")


def split_is_test(key: Sequence[str | Column], seed: int = 42, test_share: float = 0.2) -> Column:
    """True for test rows: a fixed function of the seed and the key columns.

    The first 32 bits of `md5("seed:key...")` are compared with the share, so
    the split is the same on every run and any partitioning, identical keys
    land on the same side, and plain SQL can reproduce it.
    """
    if not 0.0 < test_share < 1.0:
        raise ValueError("test_share must lie strictly between 0 and 1")
    threshold = f"{int(test_share * 2**32):08x}"
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in key]
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))
    return F.substring(digest, 1, 8) < F.lit(threshold)


def prepare_documents(
    rows: DataFrame,
    text_cols: Sequence[str] = TRAINING_TEXT,
    split_key: Sequence[str | Column] | None = ROW_KEY,
    seed: int = 42,
    test_share: float = 0.2,
) -> DataFrame:
    """(row_id, label, label_code, tokens, is_test) for labelled rows.

    `row_id` is unique but depends on partitioning, so persist or store the
    result before using the id twice.  With `split_key=None` every row is a
    training row.
    """
    is_test = F.lit(False) if split_key is None else split_is_test(split_key, seed, test_share)
    return rows.select(
        F.monotonically_increasing_id().alias("row_id"),
        "label",
        label_code("label").alias("label_code"),
        tokenize(assemble_text(text_cols)).alias("tokens"),
        is_test.alias("is_test"),
    )


def explode_terms(docs: DataFrame, tokens: Column, *keep) -> DataFrame:
    """One row per token occurrence, with `keep` columns, as `term`.

    `explode_outer` plus a null filter, rather than `explode`: for `explode`
    the optimizer adds a `size(tokens) > 0` filter below the projection, which
    would run the tokenizer a second time on every document.
    """
    rows = docs.select(*keep, F.explode_outer(tokens).alias("term"))
    return rows.filter(F.col("term").isNotNull())


def term_counts(docs: DataFrame, id_col: str = "row_id", keep: Sequence[str] = ()) -> DataFrame:
    """Long form (id, *keep, term, n): occurrences of each term per document."""
    exploded = explode_terms(docs, F.col("tokens"), id_col, *keep)
    return exploded.groupBy(id_col, *keep, "term").agg(F.count(F.lit(1)).alias("n"))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, doc_count): the number of documents holding each term."""
    terms = explode_terms(docs, F.array_distinct("tokens"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))


def dense_index(df: DataFrame, order: str | Sequence[Column], name: str) -> DataFrame:
    """Number rows 0, 1, 2, ... in `order` (a unique column name, or sort columns
    that order the rows totally).

    A single global `row_number` would sort everything in one task.  Instead
    the rows are range partitioned and sorted, each partition counts its rows,
    and a row's number is the rows in earlier partitions plus its position in
    its own.  The tagged rows are checkpointed so both uses see the same
    partitioning; the per-partition offsets are one row per partition and are
    broadcast.
    """
    keys = [F.col(order).asc()] if isinstance(order, str) else list(order)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    parts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_offset") + F.col("_row") - F.col("_first")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, position.cast("long"))
        .drop("_part", "_row", "_first", "_offset")
    )


def fit_vocabulary(docs: DataFrame) -> DataFrame:
    """(term, term_index, doc_count) over all documents, sorted and uncapped."""
    indexed = dense_index(document_frequencies(docs), "term", "term_index")
    return indexed.select("term", F.col("term_index").cast("int").alias("term_index"), "doc_count")


def fit_capped_vocabulary(docs: DataFrame, min_df: int = 2, max_terms: int = 50_000) -> DataFrame:
    """A vocabulary bounded for the driver: frequent terms only.

    Terms held by fewer than `min_df` documents are dropped; of the rest the
    `max_terms` with the highest document count are kept, ties to the lower
    term, then numbered in term order.  The frequency ranking is a
    distributed sort with per-partition offsets, so no task gathers more
    than its share; only the kept terms, at most `max_terms`, are numbered
    in one place.
    """
    frequent = document_frequencies(docs).filter(F.col("doc_count") >= min_df)
    ranked = dense_index(frequent, [F.col("doc_count").desc(), F.col("term").asc()], "_rank")
    kept = ranked.filter(F.col("_rank") < max_terms).drop("_rank")
    index = F.row_number().over(Window.orderBy("term")) - 1
    return kept.select("term", index.cast("int").alias("term_index"), "doc_count")


def vocabulary_terms(docs: DataFrame) -> list[str]:
    """Every distinct term of the documents, sorted.

    MLlib's vectors need the vocabulary on the driver, so the number of labelled rows
    that a vector model is fitted on bounds it (see `plans.training.fitting_rows`).
    """
    return [r["term"] for r in document_frequencies(docs).select("term").orderBy("term").collect()]


def count_vectorizer(terms: list[str], input_col: str = "tokens", output_col: str = "features") -> CountVectorizerModel:
    """Raw term counts over a fixed vocabulary; unknown terms are ignored."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)
