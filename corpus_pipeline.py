"""The corpus pipeline: from raw documents to encoded training text.

`run(spark, tables_dir)` applies the stages to the documents table in order.  Each stage
is a function of (spark, docs, tables_dir); its result is stored as Parquet in the shared
checkpoint folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuesift.llm import jobs, mixing, secret_scan, sentence_pieces, simhash, toxicity
from issuesift.session import run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not toxic."""
    scored = toxicity.score(docs, jobs.toxicity_model(spark, tables_dir))
    return scored.filter(F.col("toxicity") < jobs.TOXIC_FROM).select(docs.columns)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every row as a struct `document` with a number `row` of its own, whatever its id.

    The numbers are stored with the rows, so a task that runs again finds the same ones.
    """
    stored = run_path(spark, "corpus_pipeline/numbered")
    docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(stored)
    return spark.read.parquet(stored)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Repeated rows are duplicates too.  A row without an id stays only if its whole group
    has none.
    """
    rows = numbered(spark, docs)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    own = F.col("document.doc_id")
    members = rows.select("row", F.struct(own.isNull(), own, F.col("row").alias("row")).alias("member")).join(groups, "row")
    kept = members.groupBy("component_id").agg(F.min("member").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    masked = docs.withColumn("text", secret_scan.mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it.

    Texts stay whole: a document of which the mix takes a part is taken once more.
    """
    rows = numbered(spark, docs)
    mix = mixing.mix(rows.select(F.col("row").alias("doc_id"), "document.text", "document.source")).filter("taken > 0")
    copies = mix.select(F.col("doc_id").alias("row"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    taken = rows.join(copies, "row").select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return taken.select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    encoded = sentence_pieces.encode(docs, jobs.piece_model(spark))
    return encoded.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage over the documents of `tables_dir`."""
    docs = jobs.read_table(spark, tables_dir, "documents")
    folder = run_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
