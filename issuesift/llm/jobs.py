"""Corpus jobs over the tables of a folder.

Each job is a function of (spark, tables_dir) and returns one DataFrame.  Tables:
`documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `labels` (doc_id,
toxic) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuesift.llm import (
    chat_views,
    conversation_tree,
    infill,
    lm_scoring,
    mixing,
    page_text,
    quality,
    repeats,
    secret_scan,
    sentence_pieces,
    simhash,
    toxicity,
    weighted_sampling,
)
from issuesift.session import table_path

#: Texts with this toxicity or more are rejected.
TOXIC_FROM = 0.3
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that no model is fitted on."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def piece_model(spark: SparkSession) -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return sentence_pieces.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A model fitted to the labelled documents that are not held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return toxicity.learn(docs, labels, ~held_out(F.col("doc_id")))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(read_table(spark, tables_dir, "pages"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to exactly its text."""
    model = piece_model(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, model), model)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), exact.alias("exact"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with fixed source weights."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the corpus's own n-gram model predicts every document."""
    return lm_scoring.score(read_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it passes the fixed and the adaptive rules."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan.scan(read_table(spark, tables_dir, "documents"))


def render_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training dialogue from each participant's point of view."""
    return chat_views.perspectives(read_table(spark, tables_dir, "conversations"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted-sampling fingerprints of every document and an edited copy, with likenesses."""
    return weighted_sampling.fingerprint_with_edits(read_table(spark, tables_dir, "documents"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the text that is left."""
    rest = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def index_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of openings that conversations share."""
    return conversation_tree.shared_openings(read_table(spark, tables_dir, "conversations"))


def rewrite_for_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rewritten to train filling in its middle, with digests of the new and the restored text."""
    return infill.with_digests(infill.fill_in_middle(read_table(spark, tables_dir, "documents")))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, with the offsets of offending words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, tables_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxic_spans",
    )
