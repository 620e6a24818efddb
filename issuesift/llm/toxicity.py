"""Toxic language found word by word with a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words are labelled first: in a
toxic document, a word is toxic if the word itself or its beginning occurs in toxic
documents far more often than chance allows.  The field learns from these labelled
words how each word, its beginnings and its left and right neighbours point to toxic
language.  The labelling counts over all labelled documents; only the field's weights
come from a bounded sample, and all toxic words share one feature, so those that the
sample lacks have a weight too.  For a new text, the forward-backward algorithm gives every word its
probability of being toxic; the highest one is the text's score.

Words and their beginnings are handled as 64-bit hashes, in tables, tasks and model alike.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuesift.llm.expressions import small_batches, stored
from issuesift.llm.filters import bit_filter, may_hold

WORD = re.compile(r"[^\W\d_]+")
#: Finds the same words in lower-case ASCII text, in less time.
ASCII_WORD = re.compile(r"[a-z]+")
PREFIXES = (4, 5, 6, 7, 8)
#: Words per chain, and how many of them on either side also belong to the next chain.  Words that far
#: away do not change a word's probability.
CHAIN, MARGIN = 192, 32
#: Log-likelihood ratio from which a feature's link to toxic documents is no chance.
EVIDENCE = 12.0
STEPS = 60
#: Words remembered per task.
REMEMBERED = 300_000
#: Labels that are sent to all tasks; more of them are joined by a shuffle of the texts.
MOST_SENT = 2_000_000


def split(text: str | None) -> list[str]:
    lower = (text or "").lower()
    return (ASCII_WORD if lower.isascii() else WORD).findall(lower)


def code(feature: str) -> int:
    return xxhash.xxh64_intdigest(feature, 42) - 2**63


#: The feature that all words with a telling feature share.
TELLING = code("*")


def word_features(word: str) -> list[int]:
    """The word and its beginnings."""
    return [code("=" + word), *(code(word[:n]) for n in PREFIXES if len(word) >= n)]


def all_features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The `word_features` of many words, all of one kind before the next, and which word each is from."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.concatenate([np.arange(len(words)), *(np.flatnonzero(sizes >= n) for n in PREFIXES)])
    kinds = [("=" + w for w in words), *([w[:n] for w in words if len(w) >= n] for n in PREFIXES)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(f, 42) for kind in kinds for f in kind), np.uint64, len(owner))
    return (hashes - np.uint64(2**63)).view(np.int64), owner


def holds(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values occur in an array in ascending order."""
    at = np.searchsorted(ordered, values)
    return (at < len(ordered)) & (ordered[np.minimum(at, len(ordered) - 1)] == values) if len(ordered) else np.zeros(len(values), bool)


def chains(codes: np.ndarray, lengths: np.ndarray, margin: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of the given lengths as rows of CHAIN places: the codes, which places are filled, and which count.

    With a `margin`, each row repeats that many words of the rows before and after it,
    which do not count there.
    """
    step = CHAIN - 2 * margin
    rows = -(-lengths // step)
    text = np.repeat(np.arange(len(lengths)), rows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    place = (number * step - margin)[:, None] + np.arange(CHAIN)
    filled = (place >= 0) & (place < lengths[text][:, None])
    table = np.zeros(place.shape, codes.dtype)
    table[filled] = codes[(place + (np.cumsum(lengths) - lengths)[text][:, None])[filled]]
    counts = filled & (np.arange(CHAIN) >= margin) & (np.arange(CHAIN) < CHAIN - margin)
    return table, filled, counts


def marginals(emission: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each place's probability of being toxic, and the expected moves between states.

    `emission` holds the score of the toxic state at each place, the other state's is 0;
    `moves` the 2 x 2 scores of one state after another.  Both passes carry the odds of
    the toxic state, one number per chain.
    """
    (stay, enter), (leave, remain) = np.exp(moves)
    here = np.exp(np.clip(emission, -30, 30)).T
    forward, backward = np.empty_like(here), np.ones_like(here)
    forward[0] = here[0]
    for t in range(1, CHAIN):
        before = here[t] * (enter + remain * forward[t - 1]) / (stay + leave * forward[t - 1])
        forward[t] = np.where(filled[:, t - 1], before, here[t])
    for t in range(CHAIN - 1, 0, -1):
        after = here[t] * backward[t]
        backward[t - 1] = np.where(filled[:, t], (leave + remain * after) / (stay + enter * after), 1.0)
    odds = forward * backward
    before, after = forward[:-1], here[1:] * backward[1:]
    joint = np.stack([np.full_like(after, stay), enter * after, leave * before, remain * before * after])
    joint *= (filled[:, 1:] & filled[:, :-1]).T / joint.sum(0)
    return (odds / (1 + odds)).T, joint.sum((1, 2)).reshape(2, 2)


@dataclass
class ToxicityModel:
    """Weights of the features that point to toxic words, and scores of the moves between states.

    `features` and `telling`, the features that make a word toxic, are in ascending order.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    telling: np.ndarray
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def emissions(self, words: Sequence[str]) -> np.ndarray:
        """The score of the toxic state for each word."""
        features, owner = all_features(words)
        found = holds(self.features, features)
        scores = np.bincount(owner[found], self.weights[np.searchsorted(self.features, features[found])], len(words))
        telling = np.bincount(owner, holds(self.telling, features), len(words)) > 0
        shared = self.weights[self.features == TELLING].sum()
        return self.bias + scores + telling * shared

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Emission scores, remembered for words seen before; the memory is emptied when it is full."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(words).difference(self.known))
        self.known.update(zip(new, self.emissions(new).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), float, len(words))

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Every word's probability of being toxic, per text."""
        words = [split(t) for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        scores = self.word_scores([w for text in words for w in text])
        table, filled, counts = chains(scores, lengths, MARGIN)
        found = expectations(table, filled, self.moves)[0][counts] if len(table) else np.zeros(0)
        return np.split(found, np.cumsum(lengths)[:-1])


def select_telling(features: np.ndarray, n: np.ndarray, k: np.ndarray, documents: int, toxic: int) -> np.ndarray:
    """Features that toxic documents contain far more often than their number explains, in ascending order.

    Each feature occurs in `n` documents, `k` of them toxic.
    """
    share = toxic / max(documents, 1)
    if not 0 < share < 1:
        return np.zeros(0, np.int64)
    often = (k >= 0.9 * n) & (k > 0)
    features, n, k = features[often], n[often], k[often]
    clean = n - k
    ratio = k * np.log(k / (n * share)) + clean * np.log(np.maximum(clean, 1) / (n * (1 - share)))
    return np.sort(features[ratio >= EVIDENCE])


def document_counts(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """`feature`, in how many rows of `text` it occurs (`n`) and how many of these are `bad` (`k`).

    With `wanted`, only features that this filter lets through are counted.
    """
    sent = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Sequence[int]] = {}
        clean, toxic = Counter(), Counter()
        for part in small_batches(parts):
            texts = [set(split(t)) for t in part.column("text").to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            new = list(set().union(*texts).difference(known))
            codes, owner = all_features(new)
            if sent is not None:
                passing = may_hold(sent.value, codes)
                codes, owner = codes[passing], owner[passing]
            kept = defaultdict(list)
            for i, f in zip(owner.tolist(), codes.tolist()):
                kept[new[i]].append(f)
            known.update(dict.fromkeys(new, ()) | kept)
            for words, bad in zip(texts, part.column("bad").to_pylist()):
                (toxic if bad else clean).update({f for w in words for f in known[w]})
            if len(clean) + len(toxic) > REMEMBERED:
                yield from records(clean, toxic)
                clean, toxic = Counter(), Counter()
        yield from records(clean, toxic)

    def records(clean: Counter, toxic: Counter) -> Iterator[pa.RecordBatch]:
        for counts, k in ((clean, [0] * len(clean)), (toxic, toxic.values())):
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (counts, counts.values(), k)], ["feature", "n", "k"])

    counted = texts.select("text", "bad").mapInArrow(batches, "feature long, n long, k long")
    return counted.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))


def telling_features(labelled: DataFrame) -> np.ndarray:
    """The telling features of all labelled documents (`text`, `bad`, and `lot`, a number from 0 to 1 by which clean ones are drawn).

    Features are counted first in the toxic documents and about half as many clean ones.
    That rules out nearly all of them, as the other documents are clean and can only
    lower a feature's share of toxic ones; those that remain are then counted there.
    """
    total = labelled.agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("k")).first()
    if not 0 < total.k < total.n:
        return np.zeros(0, np.int64)
    least = EVIDENCE / -np.log(total.k / total.n)
    early = F.col("bad") | (F.col("lot") < total.k / (total.n - total.k) / 2)
    often = F.col("k") >= 0.9 * F.col("n")
    likely = stored(document_counts(labelled.filter(early)).filter(often & (F.col("k") >= float(least) - 1)))
    others = document_counts(labelled.filter(~early), bit_filter(likely.select("feature"))).select("feature", F.col("n").alias("more"))
    everywhere = likely.join(others, "feature", "left").select("feature", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"), "k")
    found = everywhere.filter(often).toArrow()
    return select_telling(*(found.column(c).to_numpy() for c in ("feature", "n", "k")), total.n, total.k)


def expectations(emission: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`marginals` over many chains, a block at a time to bound memory."""
    blocks = range(0, len(emission), 4096)
    parts = [marginals(emission[i : i + 4096], filled[i : i + 4096], moves) for i in blocks]
    return np.concatenate([p[0] for p in parts]), sum(p[1] for p in parts)


def fit(texts: pa.ListArray, toxic: Sequence[int], words: np.ndarray, owned: pa.ListArray, telling: np.ndarray) -> ToxicityModel:
    """Label the words of the texts and fit the field to them by gradient ascent.

    `texts` are lists of words by their codes; `words` has every code once, in ascending order, and
    `owned` the features of each.  Without toxic texts, clean ones or telling features,
    every word is taken to be clean.
    """
    bad = np.array(toxic, bool)
    if bad.all() or not bad.any() or not len(telling):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -8.0, np.zeros((2, 2)), np.zeros(0, np.int64))
    found, of_word = owned.flatten().to_numpy(), np.repeat(np.arange(len(owned)), owned.value_lengths().to_numpy())
    is_toxic = np.bincount(of_word, holds(telling, found), len(owned)) > 0
    features, feature = np.unique(np.concatenate([found, [TELLING] * int(is_toxic.sum())]), return_inverse=True)
    of_word = np.concatenate([of_word, np.flatnonzero(is_toxic)])
    feature, of_word = feature.astype(np.int32), of_word.astype(np.int32)

    lengths = texts.value_lengths().to_numpy()
    codes = np.searchsorted(words, texts.flatten().to_numpy()).astype(np.int32)
    table, filled, _ = chains(codes, lengths)
    labels = chains(is_toxic[codes] & np.repeat(bad, lengths), lengths)[0]
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (labels[:, :-1].astype(int), labels[:, 1:].astype(int)), filled[:, 1:].astype(float))

    weights, bias, moves = np.zeros(len(features)), -3.0, np.zeros((2, 2))
    speed = np.zeros(len(features) + 5)
    for _ in range(STEPS):
        emission = np.bincount(of_word, weights[feature], len(owned)) + bias
        by_word, missing, expected_moves = np.zeros(len(owned)), 0.0, np.zeros((2, 2))
        for i in range(0, len(table), 1024):
            block = slice(i, i + 1024)
            expected, steps = marginals(emission[table[block]], filled[block], moves)
            lacking = np.where(filled[block], labels[block] - expected, 0.0)
            by_word += np.bincount(table[block].ravel(), lacking.ravel(), len(owned))
            missing, expected_moves = missing + lacking.sum(), expected_moves + steps
        slope = np.concatenate(
            [
                np.bincount(feature, by_word[of_word], len(features)) - 0.1 * weights,
                [missing - 0.1 * bias],
                (seen_moves - expected_moves).ravel() - 0.1 * moves.ravel(),
            ]
        )
        speed += slope**2
        change = 0.8 * slope / np.sqrt(speed + 1e-8)
        weights, bias, moves = weights + change[:-5], bias + change[-5], moves + change[-4:].reshape(2, 2)
    kept = np.abs(weights) > 0.01
    return ToxicityModel(features[kept], weights[kept], float(bias), moves, telling)


def fit_texts(texts: list[str], toxic: Sequence[int]) -> ToxicityModel:
    """A model fitted to a few texts without Spark."""
    tokens = [split(t) for t in texts]
    vocabulary = sorted({word_features(w)[0]: w for t in tokens for w in t}.items())
    everywhere, in_toxic = Counter(), Counter()
    for t, bad in zip(tokens, toxic):
        found = {f for w in t for f in word_features(w)}
        everywhere.update(found)
        if bad:
            in_toxic.update(found)
    counts = np.array([(f, n, in_toxic[f]) for f, n in everywhere.items()], np.int64).reshape(-1, 3)
    telling = select_telling(*counts.T, len(texts), sum(map(bool, toxic)))
    codes = pa.array([[word_features(w)[0] for w in t] for t in tokens], pa.list_(pa.int64()))
    owned = pa.array([word_features(w) for _, w in vocabulary], pa.list_(pa.int64()))
    return fit(codes, toxic, np.array([c for c, _ in vocabulary], np.int64), owned, telling)


def coded(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`doc_id`, `bad` and the `words` of every row as codes; and each different word's `code` with its `features`."""

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            words = [[code("=" + w) for w in split(t)] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("bad"), pa.array(words, pa.list_(pa.int64()))], ["doc_id", "bad", "words"])

    def vocabulary(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            features = [word_features(w) for w in set().union(*(split(t) for t in part.column("text").to_pylist()))]
            columns = [pa.array([f[0] for f in features], pa.int64()), pa.array(features, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["code", "features"])

    rows = texts.select("doc_id", "bad", "text")
    schema = T.StructType([rows.schema["doc_id"], rows.schema["bad"], *T.StructType.fromDDL("words array<long>").fields])
    return rows.mapInArrow(documents, schema), rows.mapInArrow(vocabulary, "code long, features array<long>").dropDuplicates(["code"])


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_documents: int = 6000) -> ToxicityModel:
    """A model from labelled documents.

    All of them tell which words are toxic; the field's weights are fitted to at most about
    `most_documents`, drawn by a hash of their ids.  They reach the driver as codes of their
    words.  `usable` is a condition on `doc_id` that a document must meet to be learned
    from.  Rows with a null label or id are left out.
    """
    marked = labels.filter("doc_id is not null and toxic is not null")
    rows = docs.filter("doc_id is not null").select("doc_id", F.col("text").cast("string"))
    if usable is not None:
        marked, rows = marked.filter(usable), rows.filter(usable)
    number = marked.count()
    lot = lambda name: F.pmod(F.xxhash64(F.lit(name), "doc_id"), F.lit(1_000_000))
    drawn = lot("toxicity") < int(1_000_000 * min(most_documents / max(number, 1), 1.0))
    sent = lambda part, few: F.broadcast(part) if few else part
    named = marked.select(F.col("doc_id").alias("marked_id"), (F.col("toxic") != 0).alias("bad"), drawn.alias("drawn"), (lot("telling") / 1_000_000).alias("lot"))
    labelled = lambda part, few: rows.join(sent(part, few), F.col("doc_id") == F.col("marked_id")).select("doc_id", "text", "bad", "lot")
    telling = telling_features(labelled(named, number <= MOST_SENT))
    documents, vocabulary = coded(labelled(named.filter("drawn"), True))
    found, words = documents.orderBy("doc_id").toArrow().combine_chunks(), vocabulary.orderBy("code").toArrow().combine_chunks()
    lists = lambda table, column: pa.concat_arrays(table.column(column).chunks) if len(table) else pa.array([], pa.list_(pa.int64()))
    return fit(lists(found, "words"), found.column("bad").to_pylist(), words.column("code").to_numpy(), lists(words, "features"), telling)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of `docs` with `toxicity` (0 to 1) and `toxic_spans`, the offending words' [start, end) offsets.

    Null, empty and wordless texts score 0.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            texts = [t or "" for t in part.column(text).to_pylist()]
            found = sent.value.tag(texts)
            scores = pa.array([float(p.max()) if len(p) else 0.0 for p in found])
            places = [
                [{"start": m.start(), "end": m.end()} for m, q in zip(WORD.finditer(t), p) if q >= 0.5]
                if len(p) and p.max() >= 0.5
                else []
                for t, p in zip(texts, found)
            ]
            yield part.append_column("toxicity", scores).append_column("toxic_spans", pa.array(places, spans))

    rows = docs.drop("toxicity", "toxic_spans")
    added = T.StructType.fromDDL("toxicity double, toxic_spans array<struct<start:int,end:int>>")
    return rows.mapInArrow(batches, T.StructType([*rows.schema.fields, *added.fields]))
