"""Operators that look at the whole corpus, against brute-force versions on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from issuesift.llm import chat_views, components, mixing, simhash, weighted_sampling

SCHEMA = "doc_id long, text string, source string, code string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "extra") for i, t, s in rows], SCHEMA)


def near(spark, codes, **options):
    """Components that the links of the search give, next to those of all pairs."""
    rows = spark.createDataFrame(list(enumerate(codes)), "id long, code long")
    found = {r.id: r.component for r in components.smallest_reachable(simhash.links(rows, 4, **options)).collect()}
    expected = {i: i for i in range(len(codes))}
    for _ in codes:
        for a, b in combinations(range(len(codes)), 2):
            if ((codes[a] ^ codes[b]) & (2**64 - 1)).bit_count() <= 4:
                expected[a] = expected[b] = min(expected[a], expected[b])
    return {i: found.get(i, i) for i in expected}, expected


@pytest.mark.parametrize("bucket_rows", [1 << 20, 7])
def test_links_equal_brute_force(spark, bucket_rows):
    draw = random.Random(3)
    signed = lambda x: x - 2**64 if x >> 63 else x
    codes = {draw.getrandbits(64) for _ in range(20)}
    for c in list(codes)[:8]:
        codes |= {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for _ in range(6)}
    got, expected = near(spark, [signed(c) for c in codes], bucket_rows=bucket_rows)
    assert got == expected


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, None), (3, text + " extra", None), (9, None, None), (8, "", None), (8, "", None), (None, text, None), (1, "one", None)]
    got = sorted((r.doc_id or 0, r.component_id, r.fingerprint) for r in simhash.near_duplicates(documents(spark, rows)).collect())
    assert [(i, c) for i, c, _ in got] == [(0, 3), (1, 1), (3, 3), (5, 3), (8, 8), (8, 8), (9, 8)]
    assert got[-1][2] == "0" * 16
    assert simhash.near_duplicates(documents(spark, rows).limit(0)).count() == 0


def test_mix_takes_each_budget_exactly(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randint(0, 9), ["a", "b", None][i % 3] if i % 7 else "hot") for i in range(200)] + [(500, None, "empty")]
    got = mixing.mix(documents(spark, rows)).collect()
    size, names = Counter(), ["a", "b", "empty", "hot", None]
    for _, text, source in rows:
        size[source] += len((text or "").split())
    limit, weight = {s: 2.0 * size[s] for s in names}, dict(zip(names, (3, 1, 2, 3, 1)))
    target, left = {}, 1.5 * sum(size.values())
    while stopped := [s for s in names if s not in target and left * weight[s] / sum(weight[x] for x in names if x not in target) > limit[s]]:
        for s in stopped:
            target[s] = limit[s]
        left = 1.5 * sum(size.values()) - sum(target.values())
    rest = [s for s in names if s not in target]
    target |= {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
    source, taken = {i: s for i, _, s in rows}, Counter()
    for r in got:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in names)
    assert sorted(got) == sorted(mixing.mix(documents(spark, rows).repartition(5)).collect())
    assert mixing.mix(documents(spark, rows).limit(0)).count() == 0


def test_fingerprints_estimate_the_weighted_jaccard_similarity(spark):
    draw = random.Random(7)
    rows = [(i * 3, " ".join(draw.choices([f"w{k}" for k in range(12)], k=draw.randint(2, 150))), None) for i in range(150)]
    rows += [(1000, None, None), (1001, "", None), (1002, "one", None)]
    got = {r.doc_id: r for r in weighted_sampling.fingerprint_with_edits(documents(spark, rows)).collect()}

    def bag(text):
        words = text.split()
        return Counter(zip(words, words[1:])) if len(words) > 1 else Counter(words)

    errors = []
    for (i, text, _), (_, following, _) in zip(rows[:150], rows[1:150]):
        half = len(text) // 2
        one, other = bag(text), bag(text[: len(text) - half] + following[:half])
        errors.append(got[i].near_edited - sum((one & other).values()) / sum((one | other).values()))
    assert abs(sum(errors) / len(errors)) < 0.04
    assert max(map(abs, errors)) < 0.16
    assert got[1000].fingerprint == got[1001].fingerprint == "" and got[1000].near_next == 1.0 and got[1001].near_next == 0.0
    assert len(got) == len(rows) and weighted_sampling.fingerprint_with_edits(documents(spark, rows).limit(0)).count() == 0


def test_a_fingerprint_counts_every_occurrence_of_a_pair(spark):
    texts = ["a b " * 40, "a b " * 80, "b a " * 40, "one", "", None, "A  b\n" * 40]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    drawn = [r.s for r in rows.select("i", weighted_sampling.signature(F.col("text")).alias("s")).orderBy("i").collect()]
    assert [len(s) for s in drawn] == [8 * weighted_sampling.SAMPLES] * 4 + [0, 0, 8 * weighted_sampling.SAMPLES]
    same = lambda one, other: sum(one[i : i + 8] == other[i : i + 8] for i in range(0, len(one), 8)) / weighted_sampling.SAMPLES
    assert drawn[0] == drawn[6] and abs(same(drawn[0], drawn[1]) - 79 / 159) < 0.13
    assert same(drawn[0], drawn[2]) > 0.9 and same(drawn[0], drawn[3]) == 0


def test_every_speaker_gets_a_view(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "é?"), (2, 0, "system", "alone"), (None, None, None, "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part, r.participant): r for r in chat_views.perspectives(df, part_turns=3).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob"), (1, 1, "ann"), (1, 1, "bob"), (None, None, "unknown")}
    view = got[1, 0, "ann"]
    assert view.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
    )
    assert [view.text[s.start : s.end] for s in view.mask] == ["Hi<|im_end|>"]
    assert got[1, 1, "bob"].mask == [] and chat_views.perspectives(df.limit(0)).count() == 0
