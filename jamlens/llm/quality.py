"""Scoring text quality with a sparse ensemble of rules.

Small decision trees are grown on statistics of labelled texts. Every path into a tree
is a rule, a conjunction of thresholds ("few lower-case letters and many symbols"). A
logistic regression with a lasso penalty keeps the few rules that matter and weighs
them. What is left is compiled into one Spark column expression, so texts are scored
without Python.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.sinks.warehouse import materialize

TREES, DEPTH = 30, 3
#: Weight of the lasso penalty: the greater, the fewer rules stay.
PENALTY = 0.002

STATISTICS = ["length", "words", "word_length", "line_length", "lower", "upper", "digits", "stops", "exclamations", "marks", "symbols", "new_words", "new_lines"]

#: A rule: (statistic, threshold, whether the value must be above it), all of which must hold.
Rule = tuple[tuple[str, float, bool], ...]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``STATISTICS`` of every whole text in place of the text; a null text counts as empty.

    Shares are of all characters, but for ``new_words`` and ``new_lines``: the share of
    distinct ones among all.
    """
    text, rest = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col("__rest")
    others = [c for c in docs.columns if c != text_col]
    # What lower-case letters and white space leave is short, and all other classes are counted in it.
    read = docs.select(*others, F.length(text).cast("double").alias("__size"), F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}\s]+", "").alias("__rest"),
                       F.split(F.lower(text), r"\s+").alias("__words"), F.split(text, r"\n").alias("__lines"),
                       F.length(F.regexp_replace(text, r"\s+", "")).cast("double").alias("__ink"))
    size, words, lines = F.greatest("__size", F.lit(1.0)), F.size("__words").cast("double"), F.size("__lines").cast("double")
    count = lambda letters: F.length(F.regexp_replace(rest, f"[^{letters}]+", "")) / size
    known = r"\p{Lu}\p{N}.,;:!?'\"()-"
    return read.select(*others, *[c.alias(name) for name, c in zip(STATISTICS, [
        F.log1p("__size"), F.log1p(words), F.col("__ink") / words, size / lines, (F.col("__ink") - F.length(rest)) / size,
        count(r"\p{Lu}"), count(r"\p{N}"), count(".,;:"), count("!?"), count(r"'\"()-"), F.length(F.regexp_replace(rest, f"[{known}]+", "")) / size,
        F.size(F.array_distinct("__words")) / words, F.size(F.array_distinct("__lines")) / lines], strict=True)])


def _paths(node, names: list[str], held: Rule = ()) -> list[Rule]:
    """The rules of all nodes below a tree's node."""
    found = [held] if held else []
    if node.subtreeDepth() == 0:
        return found
    name, at = names[node.split().featureIndex()], float(node.split().threshold())
    return found + _paths(node.leftChild(), names, (*held, (name, at, False))) + _paths(node.rightChild(), names, (*held, (name, at, True)))


def _tightest(rule: Rule) -> Rule:
    """The same conjunction with one bound for each statistic and side, in a fixed order."""
    bounds: dict[tuple[str, bool], float] = {}
    for name, at, above in rule:
        bounds[name, above] = (max if above else min)(at, bounds.get((name, above), at))
    return tuple(sorted((name, at, above) for (name, above), at in bounds.items()))


def _holds(rule: Rule) -> Column:
    return reduce(and_, (F.col(name) > at if above else F.col(name) <= at for name, at, above in rule))


def learn_rules(labelled: DataFrame, label_col: str = "label", trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules that tell label 1 from 0, from all rows with ``STATISTICS`` and a label.

    Rows with a null label are ignored. Without a label the intercept is 0; with only
    one of the two it is large and no rule follows.
    """
    known = materialize(labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *STATISTICS))
    seen = {r["label"] for r in known.select("label").distinct().collect()}
    if len(seen) < 2:
        return sum(30.0 if label else -30.0 for label in seen), []
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featuresCol="statistics").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(known))
    rules = sorted({_tightest(rule) for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), STATISTICS)})
    held = materialize(known.select("label", F.array(*[_holds(r).cast("double") for r in rules]).alias("held")))
    fitted = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=200).fit(held.select("label", array_to_vector("held").alias("rules")))
    return float(fitted.intercept), [(w, rule) for w, rule in zip(fitted.coefficients.toArray().tolist(), rules, strict=True) if w]


def rule_score(model: tuple[float, list[tuple[float, Rule]]]) -> Column:
    """The probability of label 1 as an expression over the ``STATISTICS``."""
    intercept, rules = model
    total = reduce(lambda a, b: a + b, (F.when(_holds(rule), F.lit(w)).otherwise(F.lit(0.0)) for w, rule in rules), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``, from the whole text alone.

    The rules are learned from the labelled rows for whose id ``learns`` holds. Repeated
    rows and null ids are scored like all others; a null text is an empty one.
    """
    stated = materialize(text_statistics(docs.select(id_col, text_col), text_col))
    known = labels.select(id_col, F.col(label_col).alias("label"))
    model = learn_rules(stated.join(known, id_col).where(learns))
    return stated.select(id_col, rule_score(model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled documents that are not held out."""
    scored = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
