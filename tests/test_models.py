"""Approximate summaries within their error bounds, the label model's held-out
accuracy, hotspots and the forecast shape."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from jamlens.functions.times import to_local, utc_instant
from jamlens.operators import model as md
from jamlens.operators.quality import current_kept_occurrences
from jamlens.plans import models, tables
from jamlens.schemas import LOCATION_COLUMNS


def test_distinct_locations_within_five_percent(spark, sf01):
    got = {r.DateET: (r.distinct_locations, r.rows) for r in models.approx_daily_distinct_locations_job(spark, sf01).collect()}
    occ = tables.occurrences(spark, sf01).withColumn("d", F.to_date(to_local(utc_instant("StartDate"))))
    occ = occ.where(F.col("d").isNotNull())
    exact = occ.groupBy("d").agg(F.countDistinct(*LOCATION_COLUMNS).alias("n"), F.count("*").alias("rows")).collect()
    assert len(exact) == len(got)
    for r in exact:
        est, rows = got[r.d]
        assert rows == r.rows
        assert abs(est - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_error(spark, sf01):
    base = current_kept_occurrences(tables.occurrences(spark, sf01), tables.duplicate_labels(spark, sf01))
    for r in models.approx_duration_quantiles_job(spark, sf01).collect():
        vals = [x[0] for x in base.where((F.col("Direction") == r.Direction) & F.col("MaxDurationMinutes").isNotNull())
                .select("MaxDurationMinutes").collect()]
        assert len(vals) == r.rows
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)


def test_heavy_locations_complete_and_close(spark, odd):
    occ = tables.occurrences(spark, odd)
    total = occ.count()
    exact = {tuple(r[:3]): r.n / total for r in occ.where(F.col("FromIntersectionName").isNotNull()
                                                           & F.col("ToIntersectionName").isNotNull()
                                                           & F.col("Direction").isNotNull())
             .groupBy(*LOCATION_COLUMNS).agg(F.count("*").alias("n")).collect()}
    got = {tuple(r[:3]): r.est_share for r in models.approx_heavy_locations_job(spark, odd).collect()}
    for loc, share in exact.items():
        if share >= 0.01:
            assert loc in got and abs(got[loc] - share) <= 0.2 * share
        if share < 0.008:
            assert loc not in got


def test_label_model_held_out_auc(spark, sf01):
    occ, labels = tables.occurrences(spark, sf01), tables.duplicate_labels(spark, sf01)
    scored = md.duplicate_label_model(occ, labels)
    assert scored.count() == occ.where(F.col("Id").isNotNull()).select("Id").distinct().count()
    assert scored.where((F.col("p_duplicate") < 0) | (F.col("p_duplicate") > 1)).count() == 0
    _, held = md.training_labels(labels, dt.date(2024, 7, 1))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_duplicate", labelCol="label").evaluate(
        scored.join(held, "Id"))
    assert auc >= 0.85


def test_label_model_computes_its_features_once(spark, sf001):
    """One pass finds the latest versions, one counts the rows of each location; training and scoring add none."""
    read = spark.sparkContext.accumulator(0)

    def seen(direction):
        read.add(1)
        return direction

    occ = tables.occurrences(spark, sf001)
    counted = occ.withColumn("Direction", F.udf(seen, "string").asNondeterministic()("Direction"))
    md.duplicate_label_model(counted, tables.duplicate_labels(spark, sf001)).collect()
    assert 0 < read.value <= 2 * occ.count()


def test_held_out_labels_never_train(spark, sf01):
    train, held = md.training_labels(tables.duplicate_labels(spark, sf01), dt.date(2024, 7, 1))
    assert train.join(held, "Id").count() == 0


def test_hotspots_cover_every_point(spark, odd):
    hs = models.hotspot_clusters_job(spark, odd)
    base = current_kept_occurrences(tables.occurrences(spark, odd), tables.duplicate_labels(spark, odd)).where(
        F.col("ToPointLat").isNotNull() & F.col("ToPointLon").isNotNull())
    assert hs.agg(F.sum("occurrences")).first()[0] == base.count()


def test_forecast_covers_next_week(spark, odd):
    fc = models.impact_forecast_job(spark, odd)
    per = fc.groupBy("corridor").agg(F.count("*").alias("n"), F.countDistinct("DateET").alias("d")).collect()
    assert per and all(r.n == 7 * 24 and r.d == 7 for r in per)
    assert fc.where(F.col("forecast_impact") < 0).count() == 0


def test_forecast_backtest_shape(spark, sf01):
    bt = models.forecast_backtest_job(spark, sf01).collect()
    assert bt and all(r.hours == 7 * 24 for r in bt)
    assert all(r.mae >= 0 and r.zero_forecast_mae >= 0 for r in bt)
