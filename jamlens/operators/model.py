"""Scoring occurrences as likely duplicates, learned from reviewers' labels.

Features describe each occurrence's neighbourhood in time and place: how
many near-copies it has (same location text, starts and ends a few minutes
apart), how close the nearest is, and the same counted on normalised location
text so copies differing only in case or spacing are found. A gradient-boosted
tree model (Spark ML, trained on the executors) turns them into a probability.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.operators.duplicates import duplicate_candidate_pairs
from jamlens.operators.intervals import with_instants
from jamlens.operators.quality import latest_occurrences
from jamlens.schemas import LOCATION_COLUMNS
from jamlens.sinks.warehouse import materialize

FEATURES = ["near_copies", "loose_copies", "nearest_start_s", "nearest_end_s", "loose_nearest_s",
            "location_rows", "duration_gap", "start_fraction"]
NO_PARTNER_S = 3600.0


def _norm(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.trim(F.regexp_replace(F.col(c), " ", " ")), r"\s+", " "))


def _partner_stats(pairs: DataFrame, prefix: str) -> DataFrame:
    ends = pairs.select(F.explode(F.array("id_a", "id_b")).alias("Id"), "start_gap_ms", "end_gap_ms")
    return ends.groupBy("Id").agg(
        F.count(F.lit(1)).alias(f"{prefix}copies"),
        (F.min("start_gap_ms") / 1000.0).alias(f"{prefix}start_s"),
        (F.min("end_gap_ms") / 1000.0).alias(f"{prefix}end_s"),
    )


def duplicate_features(occurrences: DataFrame) -> DataFrame:
    """One feature row per distinct non-null id (its latest version)."""
    latest = materialize(latest_occurrences(occurrences, last="MaxDurationMinutes").select(
        "Id", "StartDate", "EndDate", *LOCATION_COLUMNS, "MaxDurationMinutes"))
    strict = _partner_stats(duplicate_candidate_pairs(latest), "near_")
    normed = latest.withColumns({"n_from": _norm("FromIntersectionName"), "n_to": _norm("ToIntersectionName"),
                                 "n_dir": _norm("Direction")})
    loose = _partner_stats(duplicate_candidate_pairs(normed, 300, 420, ["n_from", "n_to", "n_dir"]), "loose_")
    per_loc = occurrences.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("location_rows"))
    t = with_instants(latest)
    elapsed = (F.col("e_us") - F.col("s_us")) / 60_000_000.0
    base = t.select(
        "Id", *LOCATION_COLUMNS,
        F.coalesce(F.abs(F.col("MaxDurationMinutes") - elapsed), F.lit(0.0)).alias("duration_gap"),
        F.coalesce((F.col("s_us") % 1_000_000 != 0).cast("double"), F.lit(0.0)).alias("start_fraction"),
    )
    base = base.join(per_loc, LOCATION_COLUMNS, "left").drop(*LOCATION_COLUMNS)
    f = base.join(strict, "Id", "left").join(loose, "Id", "left")
    return f.select(
        "Id",
        F.coalesce(F.col("near_copies"), F.lit(0)).cast("double").alias("near_copies"),
        F.coalesce(F.col("loose_copies"), F.lit(0)).cast("double").alias("loose_copies"),
        F.coalesce(F.col("near_start_s"), F.lit(NO_PARTNER_S)).alias("nearest_start_s"),
        F.coalesce(F.col("near_end_s"), F.lit(NO_PARTNER_S)).alias("nearest_end_s"),
        F.coalesce(F.col("loose_start_s"), F.lit(NO_PARTNER_S)).alias("loose_nearest_s"),
        F.log1p(F.coalesce(F.col("location_rows"), F.lit(0)).cast("double")).alias("location_rows"),
        F.least(F.col("duration_gap"), F.lit(600.0)).alias("duration_gap"),
        "start_fraction",
    )


def training_labels(labels: DataFrame, holdout_from: _dt.date) -> tuple[DataFrame, DataFrame]:
    """(training labels, held-out labels): ids with one consistent verdict, 1 for ``No``.

    An id is held out when every one of its label rows comes from a file dated
    ``holdout_from`` or later; held-out labels are never used for training.
    """
    verdicts = labels.where(F.col("Id").isNotNull() & F.col("label").isin("Yes", "No")).withColumn(
        "file_date", F.regexp_extract("label_file", r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date"))
    per = verdicts.groupBy("Id").agg(
        F.max((F.col("label") == "No").cast("int")).alias("y_max"),
        F.min((F.col("label") == "No").cast("int")).alias("y_min"),
        F.min("file_date").alias("first_file"),
    )
    per = per.where(F.col("y_max") == F.col("y_min")).select("Id", F.col("y_max").cast("double").alias("label"),
                                                             "first_file")
    held = F.col("first_file") >= F.lit(holdout_from)
    return per.where(~held | F.col("first_file").isNull()).select("Id", "label"), per.where(held).select("Id", "label")


def duplicate_label_model(occurrences: DataFrame, labels: DataFrame,
                          holdout_from: _dt.date = _dt.date(2024, 7, 1), seed: int = 7) -> DataFrame:
    """``p_duplicate`` in [0, 1] for every distinct non-null occurrence id."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = materialize(duplicate_features(occurrences))  # training reads them more than once, scoring once more
    train, _ = training_labels(labels, holdout_from)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(feats.join(train, "Id"))
    scored = model.transform(feats)
    return scored.select("Id", vector_to_array("probability")[1].alias("p_duplicate"))
