"""The schedule's promise, and that mixing loses and repeats nothing."""

import os
from collections import Counter

import pytest

from jamlens.llm.mixing import frame_schedule, frame_shares, mixed, mixing_order


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 1, "b": 1, "c": 1}, {"a": 700, "b": 299, "c": 1}, {None: 5, "x": 3, "y": 0.01},
                                     {f"s{i}": i + 1 for i in range(60)}])
def test_every_source_stays_within_a_block_of_its_target(weights):
    shares = frame_shares(weights, 1000)
    assert sum(shares.values()) == 1000 and min(shares.values()) >= 1
    done = Counter()
    for slot, (source, k, at) in enumerate(frame_schedule(shares)):
        assert (at, k) == (slot, done[source])
        done[source] += 1
        assert all(abs(done[s] - n * (slot + 1) / 1000) < 1 for s, n in shares.items())
    assert done == Counter(shares)


def test_documents_follow_the_weights(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = mixing_order(docs, {"src7": 3, "src11": 1}, block_chars=2000).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    slots = {}
    for r in rows:
        assert slots.setdefault(r["slot"], (r["source"], r["block"])) == (r["source"], r["block"])
    a, b = ([r for r in rows if r["source"] == s] for s in ("src7", "src11"))
    until = min(max(r["slot"] for r in a), max(r["slot"] for r in b))
    blocks = [max(r["block"] for r in side if r["slot"] <= until) for side in (a, b)]
    assert blocks[0] == pytest.approx(3 * blocks[1], abs=3 * max(r["n_chars"] for r in a + b) / 2000 + 3)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "ab", "x", 1), (1, "ab", "x", 1), (None, None, None, 2), (3, "", None, 3), (4, "y" * 300_000, "x", 4), (5, "z", "w", 5)],
                                 "doc_id long, text string, source string, slot int")
    assert mixing_order(docs).count() == 6
    assert sorted(mixed(docs).collect(), key=str) == sorted(docs.collect(), key=str)
    assert mixing_order(docs.limit(0)).count() == 0 and mixed(docs.limit(0)).count() == 0
