"""Exact round trips through the token shards."""

import os
import tempfile
import zlib

import numpy as np
from tokenizers import Tokenizer, normalizers

from jamlens.llm import token_shards as ts


def plain(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], ts.TOKENIZER))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_digests_and_documents(spark):
    """Made-up odd texts beside the documents; ids come in no order."""
    real = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text").collect()
    odd = [None, "", " \n\t ", "a<|endoftext|>b <|endoftext|>", "x y z\x1cq\x85", "It's we'RE 1234 ### ÉTÉ é ́a Σς", "la " * 50_000, "#"]
    rows = [(r["doc_id"], r["text"]) for r in real] + [(100_000 - i, t) for i, t in enumerate(odd)]
    path = f"{tempfile.mkdtemp(prefix='jamlens-llm-')}/shards"
    ts.write_token_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path)
    rows.sort()
    ids = plain([t for _, t in rows])
    start = np.cumsum([0, *map(len, ids)]).tolist()
    want = [(d, s, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (d, _), s, x in zip(rows, start, ids)]
    assert sorted(map(tuple, ts.read_token_digests(spark, path).collect())) == want
    some = [rows[3][0], 99_995, 100_000]
    found = {r["doc_id"]: r["ids"] for r in ts.read_documents(spark, path, some).collect()}
    assert found == {d: x for (d, _), x in zip(rows, ids) if d in some}


def test_empty_table(spark):
    path = f"{tempfile.mkdtemp(prefix='jamlens-llm-')}/shards"
    ts.write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path)
    assert ts.read_token_digests(spark, path).count() == 0


def test_grammar_round_trip():
    rng = np.random.default_rng(2)
    for size, letters in ((1, 3), (50_000, 2), (50_000, 300), (5_000, 1)):
        ids = rng.integers(0, letters, size)
        last = rng.random(size) < 0.01
        last[-1] = True
        symbols, ends, left, right = ts.compress(ids, last, 1000)
        assert (ts.expand(symbols, left, right, 1000) == ids).all() and ends.sum() == last.sum()
        lengths = np.concatenate([np.ones(1000, int), ts.rule_lengths(left, right, 1000)])
        assert lengths[symbols].sum() == size
        assert (np.cumsum(lengths[symbols])[ends] - 1 == np.flatnonzero(last)).all()


def test_long_repeated_passages_become_one_symbol():
    ids = np.tile(np.arange(200), 40)
    symbols, _, left, right = ts.compress(ids, np.arange(1, len(ids) + 1) % 200 == 0, 1000)
    assert len(symbols) == 40 and (ts.expand(symbols, left, right, 1000) == ids).all()


def test_later_rounds_look_only_at_pairs_that_can_be_frequent(monkeypatch):
    """One long passage among ids that hardly ever meet twice."""
    rng = np.random.default_rng(4)
    ids = np.concatenate([np.concatenate([rng.integers(100, 40_000, 2_000), np.arange(64)]) for _ in range(40)])
    seen, hashed = [], ts._hashed
    monkeypatch.setattr(ts, "_hashed", lambda pairs: seen.append(len(pairs)) or hashed(pairs))
    symbols, _, left, right = ts.compress(ids, np.arange(len(ids)) == len(ids) - 1, 50_000)
    assert (ts.expand(symbols, left, right, 50_000) == ids).all() and len(symbols) == 40 * 2_001
    assert len(seen) > 8 and sum(seen) < 2 * len(ids)


def test_random_texts_get_the_tokenizers_ids():
    """Letters that change when lowered, marks and punctuation, in any order."""
    rng = np.random.default_rng(3)
    signs = np.array(list("aBİıſßΣςǅÉé́̇ͅ.,!?'\"-#1²½Ⅷ漢ँ‍ \n "))
    texts = ["".join(rng.choice(signs, rng.integers(1, 9))) for _ in range(20_000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], ts.TOKENIZER), encoding="utf-8") as f:
        ids, n = ts.WordEncoder(f.read()).encode(texts)
    got = np.split(ids, np.cumsum(n)[:-1])
    assert [t for t, a, b in zip(texts, got, plain(texts)) if [*a.tolist(), 2] != b] == []


def test_many_words_are_encoded_once():
    """Made-up words, more than a task's texts hold; the encoder still knows them at the next call."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in letters[:20]]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], ts.TOKENIZER), encoding="utf-8") as f:
        encoder = ts.WordEncoder(f.read())
    ids, n = encoder.encode([" ".join(words)])
    assert len(words) > 350_000 and n.tolist() == [len(ids)]
    encoder._learn = None  # would fail if called
    again, _ = encoder.encode([words[0], " ".join(words[1:])])
    assert (again == ids).all()


def test_plain_words_need_the_model_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], ts.TOKENIZER), encoding="utf-8") as f:
        encoder = ts.WordEncoder(f.read())
    encoder.tokenizer = None  # would fail if called
    text = "Reading whole texts and qzxvk words\nOF LETTERS"
    assert [*encoder.encode([text])[0].tolist(), 2] == plain([text])[0]


def test_a_tokenizer_that_changes_plain_words_is_used_whole():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], ts.TOKENIZER))
    tokenizer.normalizer = normalizers.Sequence([tokenizer.normalizer, normalizers.Replace("ll", "l")])
    ids, _ = ts.WordEncoder(tokenizer.to_str()).encode(["all small bells"])
    assert ids.tolist() == tokenizer.encode("all small bells", add_special_tokens=False).ids == tokenizer.encode("al smal bels", add_special_tokens=False).ids
