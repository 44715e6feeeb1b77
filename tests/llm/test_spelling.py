"""Spelling variants against a comparison of all pairs."""

import random

import pytest

from jamlens.llm import spelling
from jamlens.llm.spelling import letter_runs, spelling_variants
from pyspark.sql import functions as F


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def variants(spark, counts: dict[str, int]) -> set[tuple]:
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    return {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}


@pytest.mark.parametrize("blocks", [False, True])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, blocks):
    if blocks:  # one pool that is split
        monkeypatch.setattr(spelling, "POOL", 1 << 30)
        monkeypatch.setattr(spelling, "BLOCK", 20)
    rng = random.Random(4)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 10)))
        counts[word] = rng.choice((2, 3, 30, 400))
        for _ in range(2):
            i = rng.randrange(len(word))
            word = rng.choice((word[:i] + word[i + 1:], word[:i] + "b" + word[i:], word[:i] + "c" + word[i + 1:]))
            if len(word) >= 7:
                counts.setdefault(word, rng.choice((2, 3, 30)))
    assert variants(spark, counts) == brute_force(counts)


def test_follows_forms_to_the_last_and_breaks_ties_by_the_smaller_word(spark):
    counts = {"abcdefghi": 2, "abcdefghij": 20, "abcdefghijk": 200, "abcdefghijkl": 2000, "zbcdefg": 2, "ybcdefg": 20, "xbcdefg": 20}
    got = {r[0]: r[1:3] for r in variants(spark, counts)}
    assert got["abcdefghi"] == ("abcdefghij", "abcdefghijkl")
    assert got["zbcdefg"] == ("xbcdefg", "xbcdefg")
    assert variants(spark, counts) == brute_force(counts)


def test_odd_words(spark):
    long = "ab" * 3000
    counts = {long: 2, long + "c": 20, "漢字漢字漢字漢": 2, "漢字漢字漢字漢字": 30, "\U0001f600bcdefg": 3, "bcdefgh": 2}
    assert variants(spark, counts) == brute_force(counts)
    rows = [(None,), ("",), ("short",), ("once-only",)]
    assert spelling_variants(spark.createDataFrame(rows, "word string")).count() == 0


def test_letter_runs_take_whole_runs_and_lower_only_a_to_z(spark):
    df = spark.createDataFrame([("Abcdefgh-xyz ÉCOLIERS, \n1234567 abcdefg7",), (None,)], "text string")
    assert [r[0] for r in df.select(letter_runs(F.col("text"), 7)).collect()] == [["abcdefgh", "Écoliers", "abcdefg"], None]
