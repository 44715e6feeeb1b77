"""Readers for delimited files and warehouse tables.

CSV files bind columns by their header names: Spark's CSV reader binds by
position across files, so files are grouped by header line and each group is
read with its own header before the groups are unioned by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from jamlens.schemas import LABEL_SCHEMA, OCCURRENCE_SCHEMA


def file_path(meta: str = "_metadata.file_path") -> F.Column:
    """The source file's path as plain text (the metadata column is URI-encoded)."""
    return F.url_decode(F.replace(F.col(meta), F.lit("+"), F.lit("%2B")))


def _csv(spark: SparkSession):
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def list_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Paths of the files under ``folder`` ending in ``suffix`` (file-system listing only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        p = it.next().getPath().toString()
        if p.lower().endswith(suffix):
            out.append(p)
    return sorted(out)


def _header_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, read through the file system (not the whole file)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return (line or "").lstrip("﻿")
    finally:
        stream.close()


def read_csv_by_header(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All files as text columns named by their own headers, unioned by name.

    Adds ``source_file``. Columns missing from some layouts are null there.
    """
    groups: dict[str, list[str]] = {}
    for p in paths:
        groups.setdefault(_header_line(spark, p), []).append(p)
    frames = [_csv(spark).csv(group).withColumn("source_file", file_path())
              for _, group in sorted(groups.items())]
    if not frames:
        raise ValueError("no files to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def typed_value(text: F.Column, kind: DataType) -> F.Column:
    """Text as ``kind``, null where it isn't one; ``30.0`` is the whole number 30."""
    value = text.try_cast(kind)
    if isinstance(kind, IntegralType):
        number = text.try_cast("double")
        value = F.coalesce(value, F.when(number == F.floor(number), number.cast("string").try_cast("decimal(38,0)").try_cast(kind)))
    return value


def typed(df: DataFrame, schema, extra: Sequence[str] = ()) -> DataFrame:
    """Select the schema's columns by name with its types (missing ones null), plus ``extra``."""
    cols = [(typed_value(F.col(f.name), f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields]
    return df.select(*cols, *[c for c in extra if c in df.columns])


def read_occurrence_csv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Vendor occurrence CSV files (header, quoted commas) as typed rows with ``source_file``."""
    from jamlens.sources.csv_records import csv_records, pieces_of_files

    files = [paths] if isinstance(paths, str) else list(paths)
    rows = csv_records(pieces_of_files(spark, files), OCCURRENCE_SCHEMA.names).rows
    return typed(rows.withColumnRenamed("path", "source_file"), OCCURRENCE_SCHEMA, ["source_file"])


def read_label_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Every review CSV in ``folder``: the occurrence columns and ``label``, plus ``label_file``
    and ``row_index`` (the files' unnamed index column)."""
    from jamlens.sources.csv_records import csv_records, pieces_of_files

    raw = csv_records(pieces_of_files(spark, list_files(spark, folder)), ["", *OCCURRENCE_SCHEMA.names, "label"]).rows
    raw = raw.withColumnRenamed("", "row_index").withColumn("label_file", F.element_at(F.split(F.col("path"), "/"), -1))
    return typed(raw, LABEL_SCHEMA)


def read_table(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """A warehouse table by catalog name (``fmt='table'``), a file dataset by path, or a
    JDBC table (``fmt='jdbc'`` with url, dbtable and, for parallel reads,
    partitionColumn, lowerBound, upperBound and numPartitions)."""
    if fmt == "table":
        return spark.table(source)
    if fmt == "jdbc":
        return spark.read.format("jdbc").options(dbtable=source, **options).load()
    return spark.read.format(fmt).options(**options).load(source)
