"""Held-out accuracy of the language model, and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from jamlens.llm.language_id import _automaton, _phrases, document_languages_job, learn_languages, predict_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages_job(spark, folder).join(docs, "doc_id").where("held_out and lang_pred <> 'und' and lang is not null")
    right, n = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right >= 0.97


def test_phrases_equal_a_plain_parse():
    rng = np.random.default_rng(1)
    sample, text = rng.integers(2, 6, 400), rng.integers(2, 7, 300)
    known, n, i = bytes(sample.tolist()), 0, 0
    while i < len(text):
        k = 1
        while i + k < len(text) and bytes(text[i:i + k + 1].tolist()) in known:
            k += 1
        n, i = n + 1, i + k
    assert _phrases(text[:, None], _automaton([sample], 8))[0] == n


def test_languages_of_a_large_script(spark):
    """Two made-up languages, each with its own words from the same 3,000 letters; the second has the smaller sample."""
    rng = np.random.default_rng(2)
    words = {lang: ["".join(map(chr, rng.integers(0x4E00, 0x4E00 + 3000, 2))) for _ in range(400)] for lang in ("one", "two")}
    text = lambda lang, n: "".join(rng.choice(words[lang], n))
    labelled = [(i, text(lang, n), lang) for i in range(40) for lang, n in (("one", 150), ("two", 50))]
    model = learn_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(i, text(("one", "two")[i % 2], 60)) for i in range(40)], "doc_id long, text string")
    assert all(r["lang_pred"] == ("one", "two")[r["doc_id"] % 2] for r in predict_languages(docs, model).collect())


def test_odd_texts(spark):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "fr"), (4, "x", None)],
                                     "doc_id long, text string, lang string")
    model = learn_languages(labelled)
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "12 -- 34", 1), (4, "the dog", 1), (5, "UND DIE " * 90_000, 1), (None, "катя", 1)],
                                 "doc_id long, text string, lang_pred int")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict_languages(docs, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == "en" and got[5][0] == "de" and got[None][0] in ("de", "en") and all(0 <= s <= 1 for _, s in got.values())
    assert {r["lang_pred"] for r in predict_languages(docs, learn_languages(labelled.limit(0))).collect()} == {"und"}


def test_tiny_and_letterless_samples_change_nothing(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    extra = spark.createDataFrame([(-1, "12345 678", "xx"), (-2, "ok", "yy"), (-3, "abcdefghijklmnopqrstuvwxyz", "zz")], docs.schema)
    some = docs.limit(300)
    languages = lambda labelled: {r["doc_id"]: r["lang_pred"] for r in predict_languages(some, learn_languages(labelled)).collect()}
    assert languages(docs) == languages(docs.unionByName(extra))
