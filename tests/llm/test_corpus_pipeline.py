"""The stages in a row on a small corpus."""

import os
import tempfile

import corpus_pipeline


def test_stages_take_effect(spark):
    """Made-up documents: a copy, a leak and a text without letters must go, the rest must stay."""
    words = lambda k, n: " ".join(f"{'abcdefghij'[(i * k) % 10]}{'klmnopqrst'[(i * i + k) % 10]}{'uvwxyz'[i // 10 % 6]}{'aeiou'[i // 60 % 5]}" for i in range(n))
    item = words(3, 40)
    rows = [(0, words(7, 80), "en", "a", 1), (1, words(7, 80), "en", "a", 1), (2, "12 34 !", "en", "b", 1), (3, None, None, None, None),
            (4, words(1, 50) + " " + item + " " + words(2, 9), "en", "b", 1), (5, words(9, 60), "en", None, 1), (6, words(11, 70), None, "b", 1)]
    folder = tempfile.mkdtemp(prefix="jamlens-llm-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()) == [0, 5, 6]


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(0, "the cat", None), (1, "12 34 !", None), (2, None, None), (3, "катя", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.identify_languages(spark, docs, "").collect()) == [0, 3]


def test_mixed_order_reaches_the_shards(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    path = f"{tempfile.mkdtemp(prefix='jamlens-llm-')}/mixed"
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(path)
    in_files = [r["doc_id"] for r in spark.read.parquet(path).selectExpr("doc_id", "_metadata.file_name f", "_metadata.row_index i")
                .orderBy("f", "i").collect()]
    digests = corpus_pipeline.write_tokens(spark, spark.read.parquet(path), "").orderBy("start").collect()
    assert [r["doc_id"] for r in digests] == in_files and in_files != sorted(in_files)
