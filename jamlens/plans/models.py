"""Approximate summaries, the duplicate-label model, hotspots and the impact forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamlens.operators import hotspots as hs
from jamlens.operators import model as md
from jamlens.operators import sketches as sk
from jamlens.plans import tables


def approx_daily_distinct_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date, an estimate of distinct active locations (HyperLogLog) and the rows used."""
    return sk.approx_daily_distinct_locations(tables.occurrences(spark, tables_dir))


def approx_duration_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 durations per travel direction of current kept occurrences."""
    return sk.approx_duration_quantiles(tables.occurrences(spark, tables_dir),
                                        tables.duplicate_labels(spark, tables_dir))


def approx_heavy_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations holding at least one percent of all occurrence rows, with their share."""
    return sk.approx_heavy_locations(tables.occurrences(spark, tables_dir))


def duplicate_label_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each occurrence id is a duplicate to drop, learned from reviews."""
    return md.duplicate_label_model(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


def hotspot_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geographic hotspots of current queue heads with their centre, count, impact and radius."""
    return hs.hotspot_clusters(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


def impact_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's date x hour impact per corridor from the recent weeks of its history."""
    return hs.impact_forecast(tables.bottlenecks_wide(spark, tables_dir), tables.corridors(spark, tables_dir))


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the seasonal forecast on each corridor's last week, against a zero forecast."""
    return hs.forecast_backtest(tables.bottlenecks_wide(spark, tables_dir), tables.corridors(spark, tables_dir))
