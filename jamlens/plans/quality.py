"""Jobs that check raw occurrences before and after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.operators import quality as qa
from jamlens.operators import reconcile as rec
from jamlens.plans import sqltext, tables
from jamlens.plans.defaults import MANUAL_END, MANUAL_START, RUN_DATE
from jamlens.sinks.warehouse import replace_table, warehouse_root


def latest_occurrences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of every occurrence id."""
    return qa.latest_occurrences(tables.occurrences(spark, tables_dir))


def repeated_occurrence_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once, with their report and version counts."""
    return qa.repeated_occurrence_ids(tables.occurrences(spark, tables_dir))


def report_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report, counts of repeats, bad times, zero durations, midnight crossings and missing names."""
    return qa.report_quality(tables.occurrences(spark, tables_dir))


def late_occurrences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose local start date lies outside the window named by their report."""
    return qa.late_occurrences(tables.occurrences(spark, tables_dir))


def duration_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose vendor minutes differ from the elapsed time by more than a minute."""
    return qa.duration_mismatch(tables.occurrences(spark, tables_dir))


def quarantine_bad_occurrences_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Check every raw row in one pass and write it to the checked table, partitioned by
    ``quarantined``: valid rows go on unchanged, failing rows carry their first reason.
    Returns the quarantined rows."""
    path = f"{warehouse_root(spark, warehouse)}/occurrences_checked"
    checked = replace_table(qa.tag_quarantined(tables.occurrences(spark, tables_dir)), path, partition_by=["quarantined"])
    return checked.where(F.col("quarantined").cast("boolean")).select("report_file", "Id", "StartDate", "EndDate", "reason")


def reconcile_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose loaded rows are missing, outdated, wrongly kept or without a source."""
    return rec.reconcile_fact(tables.bottlenecks_wide(spark, tables_dir), tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


def impact_settling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's impact as it was known after every report that had rows of it."""
    return rec.impact_settling(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


def occurrences_in_window_job(spark: SparkSession, tables_dir: str, start: str = MANUAL_START,
                              end: str = MANUAL_END) -> DataFrame:
    """Rows started within a manual window of local dates, both ends inclusive."""
    return qa.occurrences_in_window(tables.occurrences(spark, tables_dir), start, end)


def weekly_window_occurrences_job(spark: SparkSession, tables_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """Rows of the weekly run: local start dates nine to three days before the run date."""
    return qa.weekly_window_occurrences(tables.occurrences(spark, tables_dir), as_of)


# Reference SQL (DuckDB) stating what the jobs above return.
_UTC_S = sqltext.utc_sql("StartDate")
_UTC_E = sqltext.utc_sql("EndDate")
_LOCAL_S = sqltext.local_sql(_UTC_S)
_LOCAL_E = sqltext.local_sql(_UTC_E)
_ALL15 = ("BottleneckSummaryIndex, Id, StartDate, EndDate, FromIntersectionName, ToIntersectionName, Direction, "
          "MaxDurationMinutes, StartSegmentOffsetMiles, EndSegmentOffsetMiles, MaxLengthMiles, FromPointLat, "
          "FromPointLon, ToPointLat, ToPointLon")
REPEATED_OCCURRENCE_IDS_SQL = f"""
SELECT Id, count(*) AS rows, count(DISTINCT report_file) AS reports,
       count(DISTINCT ({_ALL15})) AS versions, count(DISTINCT ({_ALL15})) > 1 AS revised
FROM occurrences WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1"""
REPORT_QUALITY_SQL = f"""
SELECT report_file, count(*) AS rows, count(DISTINCT Id) AS distinct_ids,
       count(*) - count(DISTINCT ({_ALL15})) AS repeat_rows,
       count(*) FILTER (WHERE ({_UTC_S}) IS NULL OR ({_UTC_E}) IS NULL) AS bad_time_rows,
       count(*) FILTER (WHERE MaxDurationMinutes = 0) AS zero_duration_rows,
       count(*) FILTER (WHERE ({_UTC_S}) IS NOT NULL AND ({_UTC_E}) IS NOT NULL
                        AND hour({_LOCAL_E}) < hour({_LOCAL_S})) AS midnight_rows,
       count(*) FILTER (WHERE FromIntersectionName IS NULL OR ToIntersectionName IS NULL) AS null_name_rows
FROM occurrences GROUP BY report_file"""
DURATION_MISMATCH_SQL = f"""
SELECT report_file, Id, MaxDurationMinutes, e AS elapsed_minutes, MaxDurationMinutes - e AS diff FROM (
  SELECT *, epoch_us(({_UTC_E}) - ({_UTC_S}))::DOUBLE / 60000000.0 AS e FROM occurrences
  WHERE ({_UTC_S}) IS NOT NULL AND ({_UTC_E}) IS NOT NULL AND MaxDurationMinutes IS NOT NULL) x
WHERE abs(MaxDurationMinutes - e) > 1"""
QUARANTINE_SQL = f"""
SELECT report_file, Id, StartDate, EndDate, reason FROM (
  SELECT *, CASE WHEN Id IS NULL OR trim(Id, ' ') = '' THEN 'bad_id'
                 WHEN ({_UTC_S}) IS NULL THEN 'bad_start' WHEN ({_UTC_E}) IS NULL THEN 'bad_end'
                 WHEN ({_UTC_E}) < ({_UTC_S}) THEN 'end_before_start'
                 WHEN MaxLengthMiles IS NULL OR MaxLengthMiles < 0 THEN 'bad_length'
                 WHEN MaxDurationMinutes IS NULL OR MaxDurationMinutes < 0 THEN 'bad_duration' END AS reason
  FROM occurrences) x WHERE reason IS NOT NULL"""
OCCURRENCES_IN_WINDOW_SQL = f"""
SELECT report_file, Id, StartDate, {_LOCAL_S} AS StartDateET FROM occurrences
WHERE ({_UTC_S}) >= timezone('UTC', timezone('America/New_York', TIMESTAMP '{MANUAL_START} 00:00:00'))
  AND ({_UTC_S}) < timezone('UTC', timezone('America/New_York', TIMESTAMP '2024-06-01 00:00:00'))"""
WEEKLY_WINDOW_SQL = f"""
SELECT report_file, Id, {_LOCAL_S} AS StartDateET, DATE '2024-06-02' AS window_start, DATE '2024-06-08' AS window_end
FROM occurrences WHERE CAST({_LOCAL_S} AS DATE) BETWEEN DATE '2024-06-02' AND DATE '2024-06-08'"""
LATE_OCCURRENCES_SQL = f"""
SELECT report_file, Id, StartDateET, window_start, window_end,
       CASE WHEN d < window_start THEN 'before' ELSE 'after' END AS position,
       CAST(CASE WHEN d < window_start THEN window_start - d ELSE d - window_end END AS INTEGER) AS days_outside
FROM (SELECT report_file, Id, {_LOCAL_S} AS StartDateET, CAST({_LOCAL_S} AS DATE) AS d,
             try_cast(regexp_extract(report_file, 'bottlenecks_(\\d{{4}}-\\d{{2}}-\\d{{2}})_(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS window_start,
             try_cast(regexp_extract(report_file, 'bottlenecks_(\\d{{4}}-\\d{{2}}-\\d{{2}})_(\\d{{4}}-\\d{{2}}-\\d{{2}})', 2) AS DATE) AS window_end
      FROM occurrences) x
WHERE StartDateET IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
  AND (d < window_start OR d > window_end)"""
_LATEST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "report_file", "MaxDurationMinutes", "EndDate", "BottleneckSummaryIndex", "StartDate", "FromIntersectionName",
    "ToIntersectionName", "Direction", "StartSegmentOffsetMiles", "EndSegmentOffsetMiles", "MaxLengthMiles",
    "FromPointLat", "FromPointLon", "ToPointLat", "ToPointLon"])
LATEST_OCCURRENCES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY {_LATEST_ORDER}) AS rn
                            FROM occurrences WHERE Id IS NOT NULL) x WHERE rn = 1"""
CURRENT_KEPT_SQL = (f"SELECT * FROM ({LATEST_OCCURRENCES_SQL}) l WHERE Id NOT IN "
                    "(SELECT DISTINCT Id FROM duplicate_labels WHERE label = 'No' AND Id IS NOT NULL)")
_HOURS = " + ".join(f"coalesce(Hour{h}, 0.0)" for h in range(24))
RECONCILED_SQL = f"""
WITH f AS (SELECT Id, count(*) AS fact_rows, sum({_HOURS}) AS booked FROM bottlenecks_wide GROUP BY Id),
     s AS (SELECT *, {_HOURS} AS due FROM ({sqltext.allocated_sql(f"({LATEST_OCCURRENCES_SQL})")}) a),
     old AS (SELECT DISTINCT w.Id FROM bottlenecks_wide w JOIN s ON w.Id = s.Id
             WHERE (w.EndDateUTC, w.MaxDurationMinutes, w.MaxLengthMiles) IS DISTINCT FROM (s.EndDateUTC, s.MaxDurationMinutes, s.MaxLengthMiles)),
     b AS ({sqltext.BLOCK_LIST_SQL})
SELECT * FROM (
  SELECT coalesce(f.Id, s.Id) AS Id,
         CASE WHEN b.Id IS NOT NULL THEN CASE WHEN f.Id IS NOT NULL THEN 'blocked' END WHEN f.Id IS NULL THEN 'missing'
              WHEN s.Id IS NULL THEN 'unsourced' WHEN old.Id IS NOT NULL THEN 'outdated' END AS issue,
         coalesce(fact_rows, 0) AS fact_rows, coalesce(booked, 0.0) AS booked, CASE WHEN b.Id IS NOT NULL THEN 0.0 ELSE due END AS expected
  FROM f FULL JOIN s ON f.Id = s.Id LEFT JOIN b ON b.Id = coalesce(f.Id, s.Id) LEFT JOIN old ON old.Id = f.Id) x WHERE issue IS NOT NULL"""
_WINDOW = r"'bottlenecks_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})'"
SETTLING_SQL = f"""
WITH r AS (SELECT *, CAST(StartDateET AS DATE) AS DateET, {_HOURS} AS i, try_cast(regexp_extract(report_file, {_WINDOW}, 2) AS DATE) AS issued
           FROM ({sqltext.allocated_sql(f"({sqltext.KEPT_OCCURRENCES_SQL})")}) a WHERE try_cast(regexp_extract(report_file, {_WINDOW}, 1) AS DATE) IS NOT NULL),
     t AS (SELECT DISTINCT issued AS known_on FROM r WHERE issued IS NOT NULL),
     k AS (SELECT * FROM t JOIN r ON issued <= known_on WHERE Id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY known_on, Id ORDER BY {_LATEST_ORDER}) = 1),
     d AS (SELECT DISTINCT DateET, issued FROM r WHERE DateET IS NOT NULL AND issued IS NOT NULL),
     g AS (SELECT d.DateET, d.issued, count(k.Id) AS occurrences, coalesce(sum(k.i), 0.0) AS impact
           FROM d LEFT JOIN k ON k.known_on = d.issued AND k.DateET = d.DateET GROUP BY ALL)
SELECT *, lag(impact) OVER (PARTITION BY DateET ORDER BY issued) AS previous_impact FROM g"""
