"""SentencePiece encoding and decoding of documents with a byte-pair model.

Most words of a corpus are few and frequent.  They are encoded once, as tables: every
substring up to the longest piece is looked up in the piece table, the pieces found are
the edges of the word's lattice, and a fold over the edges in order of rank merges
symbols as the model does.  The resulting dictionary has a fixed size and goes to all
tasks.  Words outside it are rare, and the tasks encode them with the model itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from issuesift.llm.expressions import small_batches

SPACE = "▁"
#: Pieces never reach over the start of a run of spaces, a tab or a line feed.
WORD = rf"[\n\t]|{SPACE}*[^{SPACE}\n\t]+|{SPACE}+"
LONGEST_WORD = 40


@cache
def load(model: bytes) -> SentencePieceProcessor:
    """The model's processor, once per process."""
    return SentencePieceProcessor(model_proto=model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file in any storage that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def piece_table(spark: SparkSession, model: bytes) -> DataFrame:
    """`piece`, `id` and merge `rank` of every ordinary piece."""
    m = load(model)
    plain = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]
    rows = [(m.id_to_piece(i), i, -float(m.get_score(i))) for i in plain]
    return spark.createDataFrame(rows, "piece string, id int, rank double")


def merged(edges: Column, length: Column) -> Column:
    """The piece ids of a word from its lattice edges (`rank`, `start`, `end`, `id`); null if pieces don't cover it.

    The state is a string of flags, 1 where two symbols meet.  Edges come by rank, then
    from left to right; an edge that spans exactly two symbols joins them.
    """
    flag = lambda flags, at: F.substring(flags, at + 1, F.lit(1)) == "1"
    inner = lambda flags, e: F.length(F.replace(F.substring(flags, e["start"] + 2, e["end"] - e["start"] - 1), F.lit("0"), F.lit("")))
    spans = lambda flags, e, meeting: flag(flags, e["start"]) & flag(flags, e["end"]) & (inner(flags, e) == meeting)
    join = lambda flags, e: F.when(
        spans(flags, e, 1), F.overlay(flags, F.repeat(F.lit("0"), e["end"] - e["start"] - 1), e["start"] + 2)
    ).otherwise(flags)

    def ids(flags: Column) -> Column:
        chosen = F.filter(edges, lambda e: spans(flags, e, 0))
        in_order = F.array_sort(F.transform(chosen, lambda e: F.struct(e["start"].alias("start"), e["id"].alias("id"))))
        covered = F.aggregate(chosen, F.lit(0), lambda n, e: n + e["end"] - e["start"])
        return F.when(covered == length, F.transform(in_order, lambda e: e["id"]))

    return F.aggregate(edges, F.repeat(F.lit("1"), length + 1), join, ids)


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """`word` and its piece `ids` for distinct words; ids are null where a character has no piece."""
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    size = F.length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    ends = F.sequence(F.col("start") + 1, F.least(size, F.col("start") + longest))
    parts = starts.select("word", "start", F.explode(ends).alias("end"))
    parts = parts.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
    edges = parts.join(pieces, "piece").groupBy("word").agg(F.array_sort(F.collect_list(F.struct("rank", "start", "end", "id"))).alias("edges"))
    return edges.select("word", merged(F.col("edges"), size).alias("ids"))


def spaced(text: Column) -> Column:
    """The text as the model sees it: one space in front, and every space visible."""
    return F.when(F.length(text) > 0, F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE)))).otherwise("")


def frequent_words(docs: DataFrame, number: int) -> DataFrame:
    """The most frequent words of all documents, ties by code point."""
    text = spaced(F.coalesce(F.col("text").cast("string"), F.lit("")))
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.filter(F.length("word") <= LONGEST_WORD).groupBy("word").count().filter("count > 1")
    return counts.orderBy(F.desc("count"), "word").limit(number).select("word")


def encode(docs: DataFrame, model: bytes, dictionary_words: int = 100_000) -> DataFrame:
    """The rows of `docs` with `piece_ids`, the same ids that the model's own encoder gives.

    `dictionary_words` bounds the dictionary sent to the tasks, not the result.  Null and
    empty texts have no pieces.
    """
    spark = docs.sparkSession
    found = encode_words(frequent_words(docs, dictionary_words), piece_table(spark, model)).filter("ids is not null").toArrow().combine_chunks()
    words, lists = (found.column(c).combine_chunks() for c in ("word", "ids"))
    dictionary = spark.sparkContext.broadcast((words, pa.ListArray.from_arrays(offsets(lists), lists.flatten())))

    def rare(words: list[str]) -> Iterator[list[int]]:
        """A word after a line feed or tab has no space in front; a line feed keeps the encoder from adding one."""
        texts = [w[1:].replace(SPACE, " ") if w[0] == SPACE and w != SPACE else "\n" + w for w in words]
        for word, ids in zip(words, load(model).encode(texts, num_threads=1)):
            yield ids if word[0] == SPACE and word != SPACE else ids[2:]

    def ids(texts: list[str | None]) -> pa.ListArray:
        known, pieces = dictionary.value
        split = re.compile(WORD).findall
        words = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        every = pa.array([w for text in words for w in text], pa.string()).dictionary_encode()
        place = pc.fill_null(pc.index_in(every.dictionary, value_set=known), -1).to_numpy().copy()
        unknown = np.flatnonzero(place < 0)
        place[unknown] = len(known) + np.arange(len(unknown))
        pieces = pa.concat_arrays([pieces, pa.array(rare(every.dictionary.take(unknown).to_pylist()), pieces.type)])
        found = pieces.take(pa.array(place[every.indices.to_numpy()]))
        ends = np.concatenate([[0], np.cumsum([len(text) for text in words])])
        return pa.ListArray.from_arrays(offsets(found).take(pa.array(ends)), found.flatten())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            yield part.append_column("piece_ids", ids(part.column("text").to_pylist()))

    rows = docs.drop("piece_ids").withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(batches, T.StructType([*rows.schema.fields, *T.StructType.fromDDL("piece_ids array<int>").fields]))


def decode(rows: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """The rows with the text their piece ids stand for.

    Control pieces and null ids stand for nothing.  The sign for a visible space comes
    back as a space, as the model itself has it.  Pieces are looked up as hexadecimal
    digits, because some stand for single bytes of a character.
    """
    m = load(model)
    silent = lambda i: m.is_control(i) or m.is_unknown(i)
    digits = lambda i: m.id_to_piece(i)[3:5] if m.is_byte(i) else m.id_to_piece(i).replace(SPACE, " ").encode().hex()
    table = ["" if silent(i) else digits(i) for i in range(m.get_piece_size())]
    pieces = rows.sparkSession.createDataFrame([(table,)], "all_pieces array<string>")
    joined = F.array_join(F.transform(ids, lambda i: F.get("all_pieces", i)), "")
    decoded = F.make_valid_utf8(F.substring(F.unhex(joined), 2, 2**31 - 1).cast("string"))
    rows = rows.drop(text).withColumn("all_pieces", pieces.scalar())
    return rows.withColumn(text, F.coalesce(decoded, F.lit(""))).drop("all_pieces")


def offsets(lists: pa.ListArray) -> pa.Array:
    """Where each list starts in the flattened values."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.cumsum([0, *sizes]), pa.int32())
