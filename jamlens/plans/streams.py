"""Streaming jobs over a data folder's occurrence table, each with a fresh checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamlens.plans import tables
from jamlens.sinks.warehouse import run_folder
from jamlens.streaming import jobs as st


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.occurrence_stream(spark, tables_dir, "occurrences*.parquet")


def streaming_hourly_impact_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Both date x hour summaries kept current while occurrence rows stream in."""
    root = run_folder(spark, "streaming-hourly", warehouse)
    return st.streaming_hourly_impact(_stream(spark, tables_dir), tables.duplicate_labels(spark, tables_dir),
                                      f"{root}/hourly_counts", f"{root}/hourly_impact", f"{root}/_checkpoint")


def streaming_latest_occurrences_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """A table of the latest version of every id, upserted as reports stream in."""
    root = run_folder(spark, "streaming-latest", warehouse)
    return st.streaming_latest_occurrences(_stream(spark, tables_dir), f"{root}/latest_occurrences",
                                           f"{root}/_checkpoint")


def streaming_report_quality_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per-report quality counts kept current while occurrence rows stream in."""
    root = run_folder(spark, "streaming-quality", warehouse)
    return st.streaming_report_quality(_stream(spark, tables_dir), f"{root}/row_counts", f"{root}/_checkpoint")


# Reference SQL (DuckDB) stating what the jobs above return once every row has arrived.
def _streaming_summaries_sql() -> str:
    from jamlens.plans.facts import WIDE_OCCURRENCES_SQL
    from jamlens.plans.summaries import SUMMARIES_SQL

    source = f"FROM ({WIDE_OCCURRENCES_SQL}) w WHERE w.StartDateET IS NOT NULL GROUP BY 1"
    return SUMMARIES_SQL.replace("FROM bottlenecks_wide GROUP BY 1", source)


STREAMING_SUMMARIES_SQL = _streaming_summaries_sql()
