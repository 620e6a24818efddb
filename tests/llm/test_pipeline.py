"""The stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None, "extra") for i, t, s in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(300)) for w in ("word", "term"))
    rows = [(5, one, "a"), (5, one, "a"), (5, two, "a"), (None, one, "a"), (7, one + " more", "a"), (None, "alone", "a"), (9, None, "a"), (8, "", "a")]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone"), (5, two), (5, one), (8, "")]
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_mix_repeats_whole_rows(spark):
    rows = [(1, "a b c", "a"), (1, "a b c", "a"), (None, "d e", "a"), (3, None, "b"), (4, "f " * 20, None)]
    docs = documents(spark, rows)
    taken = corpus_pipeline.mix_sources(spark, docs, "")
    assert taken.columns == docs.columns
    assert [r.text for r in taken.collect() if r.source == "a"].count("a b c") == 4
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0
