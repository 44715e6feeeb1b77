"""Quality rules: held-out accuracy, and odd texts."""

import os

from pyspark.sql import functions as F

from jamlens.llm.quality import STATISTICS, document_quality_job, learn_rules, score_quality, text_statistics


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = document_quality_job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, n = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right >= 0.97


def test_statistics_of_a_text(spark):
    rows = [(1, "Ab cd!\n#1 cd"), (2, None), (3, ""), (4, " \n ")]
    got = {r["doc_id"]: r for r in text_statistics(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    one = got[1]
    assert [round(one[c] * 12, 6) for c in ("lower", "upper", "digits", "exclamations", "symbols")] == [5, 1, 1, 1, 1]
    assert one["new_words"] == 1.0 and one["line_length"] == 6.0
    assert all(r[c] is not None for r in got.values() for c in STATISTICS)


def test_every_row_is_scored_whatever_the_labels(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(["plain words here", "$$$ ###", None, ""] * 5)] + [(None, "x", 0.5), (0, "again", 0.5)],
                                 "doc_id long, text string, score double")
    every = F.lit(True)
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    none = score_quality(docs, labels([]), every).collect()
    assert len(none) == 22 and {r["score"] for r in none} == {0.5}
    good = score_quality(docs, labels([(0, 1), (1, None)]), every).collect()
    assert {r["predicted"] for r in good} == {1}
    both = score_quality(docs, labels([(i, int(i % 4 == 0)) for i in range(20)]), every).collect()
    assert len(both) == 22 and all(0 <= r["score"] <= 1 for r in both)
    assert score_quality(docs.limit(0), labels([(0, 1)]), every).count() == 0


def test_rules_are_few(spark):
    rows = [(i % 2, *([float(i % 2)] + [float(i % 7)] * (len(STATISTICS) - 1))) for i in range(200)]
    data = spark.createDataFrame(rows, "label int, " + ", ".join(f"{c} double" for c in STATISTICS))
    _, rules = learn_rules(data)
    assert rules and {name for _, rule in rules for name, _, _ in rule} == {"length"}
