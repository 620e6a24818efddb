"""Repeated passages, shared openings and infilling against plain Python versions, with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from issuesift.llm import conversation_tree, infill, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, start string, prefix string, n_words string"


def documents(spark, texts):
    """Documents with these texts, and columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], DOCUMENTS)


def left_after_removal(texts, window):
    split = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    rows = []
    for words in split:
        covered = {i + j for i in range(len(words) - window + 1) if counts[tuple(words[i : i + window])] > 1 for j in range(window)}
        rows.append((len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    return rows


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words with passages, copies and stretches of one word in common."""
    draw = random.Random(3)
    words = lambda n: " ".join(draw.choices("abcdefghijklmnop", k=n)).replace("a", "é")
    passages = [words(n) for n in (11, 12, 13, 30, 60)]
    mixed = [" \t".join([words(draw.randint(0, 20)), draw.choice(passages), words(draw.randint(0, 20))]) for _ in range(60)]
    return [None, "", " \n ", "x" * 100_000, "same " * 300, "same " * 40, words(3000), *mixed, mixed[0], mixed[0]]


@pytest.mark.parametrize("most", [10_000, 5])
def test_repeated_words_are_removed(spark, texts, monkeypatch, most):
    """With few stretches allowed per prefix, most prefixes are lengthened."""
    monkeypatch.setattr(repeats, "MOST_IN_PART", most)
    got = repeats.without_repeats(documents(spark, texts).repartition(5), window=12).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == left_after_removal(texts, 12)


def test_parts_are_compared_across_batches(spark, texts, monkeypatch):
    rows = documents(spark, texts).select(F.col("doc_id").alias("owner"), F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    runs = {tuple(r) for r in repeats.repeated_runs(rows, 12).collect()}
    assert {r[0] for r in runs} == {i for i, (_, removed, _) in enumerate(left_after_removal(texts, 12)) if removed}


def test_removal_without_rows_or_ids(spark):
    empty = documents(spark, [None]).limit(0)
    assert repeats.without_repeats(empty).count() == 0
    twice = spark.createDataFrame([(None, "a b c d")] * 2, "doc_id long, text string")
    assert [tuple(r) for r in repeats.without_repeats(twice, window=3).collect()] == [(None, 4, 4, "")] * 2


def tree_of(conversations):
    """Every node of the tree over {id: turns} by plain counting."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = []
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        rows.append(
            (
                min(found),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(found),
                sum(len(p) == len(path) + 1 for p in below),
                len(childless),
                sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_shared_openings(spark, block_turns):
    # Made-up turns: few different ones, so that many conversations begin alike.
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", ""]), draw.choice(["yes", "nö", ""]))
    conversations = {c: [turn() for _ in range(draw.randint(1, 9))] for c in range(-3, 60)}
    conversations |= {100 + i: conversations[7] for i in range(20)} | {200: [("user", "yes")] * 70, 201: [("user", "yes")] * 71}
    rows = [(c, i or None, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, 300, None]], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int")
    got = conversation_tree.shared_openings(turns, ids, block_turns).collect()
    assert sorted(map(tuple, got), key=str) == tree_of(conversations | {300: []})


def test_shared_openings_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_tree.shared_openings(none).count() == 0
    only = conversation_tree.shared_openings(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(4, 0, None, 1, 0, 1, 0)]


def test_frames_find_lines_and_marks():
    draw = random.Random(6)
    for _ in range(200):
        text = "".join(draw.choices("aé\n<P>", k=draw.randint(0, 40)))
        framed = infill.FramedText.pack(text, frame_chars=draw.randint(1, 9))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert [framed.behind_line(n) for n in range(len(lines) + 1)] == [len("".join(lines[:n])) for n in range(len(lines) + 1)]
        assert framed.find("<P>") == text.find("<P>")
        start, end = sorted(draw.choices(range(len(text) + 1), k=2))
        part = infill.FramedText()
        part.copy_part(framed, start, end)
        assert "".join(part.read()) == text[start:end] == "".join(framed.read(start, end))
        assert (part.chars[-1], part.breaks[-1]) == (end - start, text[start:end].count("\n"))


def test_infilling_round_trip(spark):
    draw = random.Random(8)
    texts = [None, "", "\n", "one line", "has <M> inside\n", "long line\n" * 30_000, "é" * 200_000]
    texts += ["".join(draw.choices("ab \n", k=draw.randint(1, 80))) for _ in range(60)]
    rows = documents(spark, texts)
    for r in infill.fill_in_middle(rows).collect():
        text, output = texts[r.doc_id] or "", infill.FramedText(f.asDict() for f in r.frames)
        assert "".join(infill.restore(output, r.form)) == text
        assert r.n == len(re.findall(r"[^\n]*\n|[^\n]+", text))
        if r.form == "plain":
            assert text in ("", texts[4]) and r.prefix_chars is None and "".join(output.read()) == text
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        p, m, s = text[:a], text[a:b], text[b:]
        assert "".join(output.read()) == (f"<P>{p}<S>{s}<M>{m}" if r.form == "psm" else f"<S>{s}<P>{p}<M>{m}")
        assert all(part in ("", text) or part.endswith("\n") for part in (p, p + m))
    forms = Counter(r.form for r in infill.fill_in_middle(rows).collect())
    assert forms["psm"] > 15 and forms["spm"] > 15
    digests = infill.with_digests(infill.fill_in_middle(rows)).collect()
    assert all(r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in digests)
    assert {r.form for r in infill.fill_in_middle(rows, rewritten=0).collect()} == {"plain"}
    assert infill.fill_in_middle(rows.limit(0)).count() == 0
