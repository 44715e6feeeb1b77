"""Reading the named input tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Each reader selects the columns the jobs use, so the scan reads only those
(column pruning) and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamlens.schemas import (
    CORRIDOR_SCHEMA,
    LABEL_SCHEMA,
    RAW_OCCURRENCE_COLUMNS,
    SEGMENT_SCHEMA,
    WIDE_COLUMNS,
)


def table_path(folder: str, name: str) -> str:
    """Path of a named table's Parquet dataset in a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of a data folder, all columns."""
    return spark.read.parquet(table_path(folder, name))


def occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Raw vendor occurrence rows with their report archive name."""
    return read_table(spark, folder, "occurrences").select(*RAW_OCCURRENCE_COLUMNS)


def duplicate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows: the occurrence columns, the verdict and the file they came from."""
    return read_table(spark, folder, "duplicate_labels").select(*LABEL_SCHEMA.names)


def bottlenecks_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded 46-column wide fact."""
    return read_table(spark, folder, "bottlenecks_wide").select(*WIDE_COLUMNS)


def segments(spark: SparkSession, folder: str) -> DataFrame:
    """The versioned road-segment crosswalk."""
    return read_table(spark, folder, "segments").select(*SEGMENT_SCHEMA.names)


def corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Corridors the dashboards report on, with milepost ranges and audit boxes."""
    return read_table(spark, folder, "corridors").select(*CORRIDOR_SCHEMA.names)


def landed_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of landed files in the ``binaryFile`` layout: path, modificationTime, length, content."""
    return read_table(spark, folder, name).select("path", "modificationTime", "length", "content")


def archives(spark: SparkSession, folder: str) -> DataFrame:
    """Landed report archives."""
    return landed_files(spark, folder, "archives")


def legacy_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the legacy spreadsheet's three sheets."""
    return read_table(spark, folder, "legacy_workbook")
