"""Jobs that turn raw occurrences into wide fact rows and apply duplicate reviews.

Each ``*_job(spark, tables_dir)`` reads the named tables of a data folder and
returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamlens.operators import labels as lab
from jamlens.operators import occurrences as occ
from jamlens.plans import sqltext as _q
from jamlens.plans import tables
from jamlens.schemas import HOUR_COLUMNS, LOCAL_ZONE


def wide_occurrences(occurrences: DataFrame, labels: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Raw occurrences to the 46-column wide fact: block list, local times, impact, hours.

    The anti join runs first so dropped rows are never enriched; the rest is
    one projection fused with the scan.
    """
    return lab.drop_labelled_duplicates(occurrences, labels).transform(occ.to_wide, zone)


def allocate_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact and its 24 local-hour shares for every raw occurrence row (no label filter)."""
    df = tables.occurrences(spark, tables_dir).transform(occ.enrich)
    return df.select("report_file", "Id", "TotalImpactFactor", *HOUR_COLUMNS)


def localize_occurrences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC and US Eastern times with local clock parts for every raw occurrence row."""
    df = tables.occurrences(spark, tables_dir).transform(occ.localize)
    return df.select("report_file", "Id", *occ.LOCAL_COLUMNS)


def wide_occurrences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide fact rows of all raw occurrences not on the duplicate block list."""
    return wide_occurrences(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


def conform_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide occurrence rows coerced to the warehouse fact's types and widths."""
    return wide_occurrences_job(spark, tables_dir).transform(occ.conform)


def labelled_duplicate_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate block list: ids any review labels exactly ``No``."""
    return lab.labelled_duplicate_ids(tables.duplicate_labels(spark, tables_dir))


def drop_labelled_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw occurrences without the rows whose id is on the block list."""
    return lab.drop_labelled_duplicates(tables.occurrences(spark, tables_dir),
                                        tables.duplicate_labels(spark, tables_dir))


def dedup_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: rows read, kept and removed by the block list."""
    return lab.dedup_stats(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


def label_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids reviewers labelled both keep and drop."""
    return lab.label_conflicts(tables.duplicate_labels(spark, tables_dir))


def label_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: distinct ids, reviewed ids and ids marked as duplicates."""
    return lab.label_coverage(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return.

ALLOCATED_HOURS_SQL = (
    "SELECT report_file, Id, TotalImpactFactor, " + ", ".join(f"Hour{h}" for h in range(24))
    + f" FROM ({_q.allocated_sql('occurrences')}) a"
)
LOCALIZED_OCCURRENCES_SQL = (
    "SELECT report_file, Id, StartDateUTC, EndDateUTC, StartDateET, EndDateET, StartHourET, StartMinuteET, "
    f"EndHourET, EndMinuteET FROM ({_q.localized_sql('occurrences')}) a"
)
WIDE_OCCURRENCES_SQL = f"SELECT {_q.WIDE_COLUMN_LIST} FROM ({_q.allocated_sql('(' + _q.KEPT_OCCURRENCES_SQL + ')')}) a"
CONFORMED_WIDE_SQL = WIDE_OCCURRENCES_SQL.replace(
    "SELECT BottleneckSummaryIndex, Id,", "SELECT BottleneckSummaryIndex, substr(Id, 1, 36) AS Id,", 1
).replace(
    "FromIntersectionName, ToIntersectionName, Direction,",
    "substr(FromIntersectionName, 1, 50) AS FromIntersectionName, substr(ToIntersectionName, 1, 50) AS "
    "ToIntersectionName, substr(Direction, 1, 15) AS Direction,", 1)
BLOCK_LIST_SQL = _q.BLOCK_LIST_SQL
KEPT_OCCURRENCES_SQL = _q.KEPT_OCCURRENCES_SQL
DEDUP_STATS_SQL = f"""
SELECT report_file, count(*) AS rows_in, count(*) - count(b.Id) AS rows_kept, count(b.Id) AS rows_removed
FROM occurrences o LEFT JOIN ({_q.BLOCK_LIST_SQL}) b USING (Id) GROUP BY report_file"""
LABEL_CONFLICTS_SQL = """
SELECT Id, count(*) FILTER (WHERE label = 'No') AS no_rows, count(*) FILTER (WHERE label = 'Yes') AS yes_rows,
       count(DISTINCT label_file) AS files
FROM duplicate_labels WHERE Id IS NOT NULL AND label IN ('Yes', 'No') GROUP BY Id
HAVING count(*) FILTER (WHERE label = 'No') > 0 AND count(*) FILTER (WHERE label = 'Yes') > 0"""
LABEL_COVERAGE_SQL = """
WITH per_id AS (SELECT Id, bool_or(coalesce(label = 'No', false)) AS any_no FROM duplicate_labels
                WHERE Id IS NOT NULL GROUP BY Id),
     ids AS (SELECT DISTINCT report_file, Id FROM occurrences)
SELECT report_file, count(ids.Id) AS ids, count(per_id.Id) AS labelled_ids,
       count(*) FILTER (WHERE per_id.any_no) AS no_ids,
       CASE WHEN count(ids.Id) = 0 THEN NULL ELSE count(per_id.Id) / count(ids.Id) END AS coverage
FROM ids LEFT JOIN per_id ON ids.Id = per_id.Id GROUP BY report_file"""
