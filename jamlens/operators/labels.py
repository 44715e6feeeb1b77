"""Duplicate reviews: the block list and what it removes.

Reviewers label occurrence rows ``Yes`` (keep) or ``No`` (a duplicate to
drop). One exact ``No`` in any review file puts the id on the block list;
other texts (``no``, ``No ``, null) are not verdicts. Removing is an anti
join on the exact id text, so a null id in the labels never removes anything
and repeated rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.functions.text import DROP_LABEL, KEEP_LABEL


def labelled_duplicate_ids(labels: DataFrame) -> DataFrame:
    """Distinct non-null ids with at least one label exactly ``No``."""
    return (
        labels.where((F.col("label") == DROP_LABEL) & F.col("Id").isNotNull())
        .select("Id")
        .distinct()
    )


def drop_labelled_duplicates(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``Id`` is not on the block list; everything else unchanged.

    Written as a left anti join against the distinct block list: AQE turns it
    into a broadcast join when the list is measured small at run time and
    splits skewed id partitions otherwise.
    """
    return df.join(labelled_duplicate_ids(labels), on="Id", how="left_anti").select(*df.columns)


def flag_labelled(df: DataFrame, labels: DataFrame, name: str = "labelled_no") -> DataFrame:
    """Add a boolean column telling whether the row's id is on the block list."""
    ids = labelled_duplicate_ids(labels).withColumn(name, F.lit(True))
    return (
        df.join(ids, on="Id", how="left")
        .withColumn(name, F.coalesce(F.col(name), F.lit(False)))
        .select(*df.columns, name)
    )


def dedup_stats(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Per report: rows read, kept and removed by the block list."""
    flagged = flag_labelled(occurrences.select("report_file", "Id"), labels)
    return (
        flagged.groupBy("report_file")
        .agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("labelled_no")).alias("rows_removed"),
        )
        .select(
            "report_file",
            "rows_in",
            (F.col("rows_in") - F.col("rows_removed")).alias("rows_kept"),
            "rows_removed",
        )
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Ids labelled both exactly ``Yes`` and exactly ``No``, for a second review."""
    verdicts = labels.where(F.col("Id").isNotNull() & F.col("label").isin(DROP_LABEL, KEEP_LABEL))
    return (
        verdicts.groupBy("Id")
        .agg(
            F.count_if(F.col("label") == DROP_LABEL).alias("no_rows"),
            F.count_if(F.col("label") == KEEP_LABEL).alias("yes_rows"),
            F.countDistinct("label_file").alias("files"),
        )
        .where((F.col("no_rows") > 0) & (F.col("yes_rows") > 0))
    )


def label_coverage(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Per report: distinct ids, how many were reviewed, how many marked ``No``."""
    per_id = (
        labels.where(F.col("Id").isNotNull())
        .groupBy("Id")
        .agg(F.max(F.col("label") == DROP_LABEL).alias("any_no"))
        .withColumn("any_no", F.coalesce(F.col("any_no"), F.lit(False)))
    )
    ids = occurrences.select("report_file", "Id").distinct()
    joined = ids.join(per_id, on="Id", how="left")
    return (
        joined.groupBy("report_file")
        .agg(
            F.count("Id").alias("ids"),
            F.count_if(F.col("any_no").isNotNull()).alias("labelled_ids"),
            F.count_if(F.coalesce(F.col("any_no"), F.lit(False))).alias("no_ids"),
        )
        .withColumn("coverage", F.try_divide(F.col("labelled_ids").cast("double"), F.col("ids")))
        .select("report_file", "ids", "labelled_ids", "no_ids", "coverage")
    )
