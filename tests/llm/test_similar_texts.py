"""The similarity join against all pairs compared by brute force."""

import itertools
import random
import re

import pytest

from jamlens.llm.similar_texts import similar_text_classes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets)


def made_up_rows():
    """Random words, with copies, chains of near copies, a shared passage and odd texts."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    passage = words(60)
    texts = [None, "", "  \n", "one", "One", "two words", "a b c d e", "A B\tC d e", "ünï côdé x", "ÜNÏ côdé x"]
    texts += [" ".join(passage + words(rng.choice([2, 6, 12, 20, 60]))) for _ in range(60)]
    for size in (12, 40, 150):
        base = words(size)
        for _ in range(40):  # each is a changed copy of one before it
            texts.append(" ".join(base))
            if rng.random() < 0.3:
                texts.append(" ".join(base).upper())
            base = list(base)
            for _ in range(rng.choice([1, 1, 2, 3])):
                base[rng.randrange(len(base))] = f"w{rng.randrange(900)}"
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("frequent", [16, 2])
def test_components_equal_brute_force(spark, frequent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string").repartition(3)
    got = similar_text_classes(docs, frequent_above=frequent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_null_and_repeated_ids(spark):
    a, b = "a b c d e f g h", "p q r s t u v w"
    docs = spark.createDataFrame([(5, a), (5, b), (7, b), (9, a), (None, a), (3, None)], "doc_id long, text string")
    got = similar_text_classes(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, 5), (5, 5), (7, 5), (9, 5), (None, None), (3, 3)], key=str)


def test_empty_table(spark):
    assert similar_text_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
