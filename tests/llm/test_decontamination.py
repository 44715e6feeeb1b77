"""Benchmark leaks against a comparison of every document with every item."""

import random

from test_similar_texts import shingles

from jamlens.llm.decontamination import benchmark_leaks


def brute_force(docs, items, percent=80):
    found = set()
    for d, text in docs:
        have = shingles(text)
        for i, item in items:
            want = shingles(item)
            if want and 100 * len(want & have) >= percent * len(want):
                found.add((d, i, len(want), len(want & have)))
    return found


def test_equals_brute_force(spark):
    """Made-up words: whole, changed and partial items at any place of short and long texts."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([3, 5, 9, 14, 30, 59, 200])))) for i in range(60)]
    docs = [(0, None), (1, ""), (2, " \n"), (3, items[0][1]), (4, items[0][1].upper())]
    for d in range(5, 400):
        item = rng.choice(items)[1].split()
        if rng.random() < 0.4:
            item[rng.randrange(len(item))] = "other"
        if rng.random() < 0.2:
            item = item[len(item) // 3:]
        own = words(rng.choice([0, 10, 300, 5000]))
        at = rng.randrange(len(own) + 1)
        docs.append((d, " ".join(own[:at] + item * rng.choice([0, 1, 1, 2]) + own[at:])))
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    leaks = benchmark_leaks(frame, spark.createDataFrame(items + [(99, None), (None, "x")], "item_id long, text string"))
    got = [tuple(r)[:4] for r in leaks.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert benchmark_leaks(docs, items.limit(0)).count() == 0
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks(docs, items).count() == 1


def test_no_short_item_is_lost_in_a_long_text(spark):
    """20,000 made-up items of five to nine words, all standing in a few texts."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(5 + i % 5))) for i in range(20_000)]
    docs = [(d, " ".join(t for _, t in items[d * 4000:(d + 1) * 4000])) for d in range(5)]
    leaks = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(i // 4000, i) for i in range(20_000)}
