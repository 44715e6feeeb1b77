"""From raw documents to token shards: the stages of a training corpus.

``STAGES`` lists them in order. Each takes ``(spark, docs, sf_dir)`` and returns a
DataFrame; ``run`` writes every stage's result as Parquet and hands what it reads
back to the next. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.llm.decontamination import benchmark_leaks
from jamlens.llm.language_id import UNDETERMINED, held_out, learn_languages, predict_languages
from jamlens.llm.mixing import mixed
from jamlens.llm.similar_texts import similar_text_classes
from jamlens.llm.token_shards import file_order, read_token_digests, write_token_shards
from jamlens.sinks.warehouse import run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; where they teach none, all that have a letter."""
    model = learn_languages(docs.where(~held_out()))
    if not model["languages"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rejected = predict_languages(docs, model).where(f"lang_pred = '{UNDETERMINED}'").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = similar_text_classes(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, laid out in files so that the sources alternate by their target weights."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in the order in which the documents lie in their files; returns what they hold of each."""
    path = run_folder(spark, "token-shards")
    try:
        order = file_order(docs)
        docs.select(*order)
    except AnalysisException:  # rows that don't come from files have no order but their ids
        order = ["doc_id"]
    write_token_shards(docs, path, order_by=order)
    return read_token_digests(spark, path)


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
