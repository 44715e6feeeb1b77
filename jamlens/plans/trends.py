"""Trend, profile and ranking reports for the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamlens.operators import trends as tr
from jamlens.operators.quality import current_kept_occurrences
from jamlens.operators.spillback import queue_spillback
from jamlens.plans import sqltext, tables
from jamlens.plans.quality import CURRENT_KEPT_SQL


def corridor_hourly_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both date x hour summaries split by corridor."""
    return tr.corridor_hourly_impact(tables.bottlenecks_wide(spark, tables_dir), tables.corridors(spark, tables_dir))


def direction_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked rows and impact per travel direction and local clock hour."""
    return tr.direction_hour_profile(tables.bottlenecks_wide(spark, tables_dir))


def weekday_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily impact per ISO weekday and local clock hour."""
    return tr.weekday_hour_profile(tables.bottlenecks_wide(spark, tables_dir))


def monthly_impact_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fact rows, distinct ids, booked impact and scored impact."""
    return tr.monthly_impact_totals(tables.bottlenecks_wide(spark, tables_dir))


def peak_hour_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date, the hour with the most impact and its share of the day."""
    return tr.peak_hour_per_day(tables.bottlenecks_wide(spark, tables_dir))


def rolling_7day_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date, its impact and the trailing seven-day sum."""
    return tr.rolling_7day_impact(tables.bottlenecks_wide(spark, tables_dir))


def daily_impact_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date, the change in impact from the previous date with data."""
    return tr.daily_impact_change(tables.bottlenecks_wide(spark, tables_dir))


def anomalous_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose impact is three or more standard deviations from their weekday's mean."""
    return tr.anomalous_days(tables.bottlenecks_wide(spark, tables_dir))


def top_bottleneck_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 locations with the most impact over all current occurrences."""
    return tr.top_bottleneck_locations(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


def monthly_location_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the five locations with the most impact, ranked."""
    return tr.monthly_location_rank(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return.
_HOUR_SUM = " + ".join(f"coalesce(Hour{h}, 0.0)" for h in range(24))
_DAYS = f"SELECT CAST(StartDateET AS DATE) AS DateET, sum({_HOUR_SUM}) AS day_impact FROM bottlenecks_wide GROUP BY 1"
_IN_BOX = ("x.Direction = c.audit_direction AND x.ToPointLat BETWEEN c.min_lat AND c.max_lat "
           "AND x.ToPointLon BETWEEN c.min_lon AND c.max_lon")
_LONG = " UNION ALL ".join(
    f"SELECT c.corridor, CAST(x.StartDateET AS DATE) AS DateET, {h} AS Hour, "
    f"CASE WHEN x.Hour{h} IS NOT NULL AND x.Hour{h} <> 0 THEN 1 ELSE 0 END AS n, coalesce(x.Hour{h}, 0.0) AS v "
    f"FROM bottlenecks_wide x JOIN corridors c ON {_IN_BOX}" for h in range(24))
CORRIDOR_HOURLY_IMPACT_SQL = f"""
WITH l AS ({_LONG}), g AS (SELECT corridor, DateET, Hour, CAST(sum(n) AS INTEGER) AS Count, sum(v) AS ImpactFactor
                          FROM l GROUP BY 1, 2, 3)
SELECT corridor, DateET, Hour, CAST(sum(Count) OVER (PARTITION BY corridor, DateET) AS INTEGER) AS TotalCount, Count,
       sum(ImpactFactor) OVER (PARTITION BY corridor, DateET) AS TotalImpactFactor, ImpactFactor FROM g"""
_DLONG = " UNION ALL ".join(
    f"SELECT Direction, {h} AS Hour, CASE WHEN Hour{h} IS NOT NULL AND Hour{h} <> 0 THEN 1 ELSE 0 END AS n, "
    f"coalesce(Hour{h}, 0.0) AS v FROM bottlenecks_wide" for h in range(24))
DIRECTION_HOUR_PROFILE_SQL = f"SELECT Direction, Hour, sum(n) AS occurrence_hours, sum(v) AS impact FROM ({_DLONG}) l GROUP BY 1, 2"
_WLONG = " UNION ALL ".join(
    f"SELECT CAST(StartDateET AS DATE) AS DateET, {h} AS Hour, coalesce(Hour{h}, 0.0) AS v FROM bottlenecks_wide"
    for h in range(24))
WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH d AS (SELECT DateET, Hour, sum(v) AS v FROM ({_WLONG}) l GROUP BY 1, 2)
SELECT CAST(isodow(DateET) AS INTEGER) AS weekday, Hour, count(*) AS days, sum(v) / count(*) AS avg_impact
FROM d GROUP BY 1, 2"""
MONTHLY_IMPACT_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', CAST(StartDateET AS DATE)) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT Id) AS distinct_ids, sum({_HOUR_SUM}) AS booked_impact,
       sum(coalesce(TotalImpactFactor, 0.0)) AS scored_impact
FROM bottlenecks_wide GROUP BY 1"""
PEAK_HOUR_SQL = f"""
WITH d AS (SELECT DateET, Hour, sum(v) AS v FROM ({_WLONG}) l GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY DateET ORDER BY v DESC, Hour) AS rn,
                  sum(v) OVER (PARTITION BY DateET) AS day_impact,
                  bool_and(v = 0) OVER (PARTITION BY DateET) AS all_zero FROM d)
SELECT DateET, CASE WHEN all_zero THEN NULL ELSE Hour END AS peak_hour,
       CASE WHEN all_zero THEN 0.0 ELSE v END AS peak_impact, day_impact,
       CASE WHEN day_impact = 0 THEN NULL ELSE (CASE WHEN all_zero THEN 0.0 ELSE v END) / day_impact END AS peak_share
FROM r WHERE rn = 1"""
ROLLING_7DAY_SQL = f"""
WITH d AS ({_DAYS})
SELECT a.DateET, a.day_impact, sum(b.day_impact) AS impact_7d, CAST(count(*) AS INTEGER) AS days_present
FROM d a JOIN d b ON b.DateET BETWEEN a.DateET - 6 AND a.DateET GROUP BY 1, 2"""
DAILY_IMPACT_CHANGE_SQL = f"""
WITH d AS ({_DAYS})
SELECT DateET, day_impact, lag(DateET) OVER (ORDER BY DateET) AS prev_date,
       lag(day_impact) OVER (ORDER BY DateET) AS prev_impact,
       day_impact - lag(day_impact) OVER (ORDER BY DateET) AS change FROM d"""
ANOMALOUS_DAYS_SQL = f"""
WITH d AS (SELECT *, CAST(isodow(DateET) AS INTEGER) AS weekday FROM ({_DAYS}) x),
     s AS (SELECT weekday, avg(day_impact) AS mean, stddev_pop(day_impact) AS sd FROM d GROUP BY 1)
SELECT DateET, weekday, day_impact, mean, sd, (day_impact - mean) / sd AS z
FROM d JOIN s USING (weekday) WHERE sd <> 0 AND abs((day_impact - mean) / sd) >= 3"""

_LOCATED = f"""
SELECT *, CAST(MaxDurationMinutes AS DOUBLE) * MaxLengthMiles AS TotalImpactFactor,
       {sqltext.local_sql(sqltext.utc_sql('StartDate'))} AS start_local
FROM ({CURRENT_KEPT_SQL}) k
WHERE FromIntersectionName IS NOT NULL AND ToIntersectionName IS NOT NULL AND Direction IS NOT NULL"""
TOP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY impact DESC, FromIntersectionName, ToIntersectionName, Direction) AS INTEGER)
       AS rank, * FROM (
  SELECT FromIntersectionName, ToIntersectionName, Direction, count(*) AS occurrences,
         sum(coalesce(TotalImpactFactor, 0.0)) AS impact FROM ({_LOCATED}) x GROUP BY 1, 2, 3) g
ORDER BY impact DESC, FromIntersectionName, ToIntersectionName, Direction LIMIT 20"""
MONTHLY_LOCATION_RANK_SQL = f"""
SELECT month, rank, FromIntersectionName, ToIntersectionName, Direction, occurrences, impact FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY impact DESC, FromIntersectionName,
                 ToIntersectionName, Direction) AS INTEGER) AS rank FROM (
    SELECT CAST(date_trunc('month', CAST(start_local AS DATE)) AS DATE) AS month, FromIntersectionName,
           ToIntersectionName, Direction, count(*) AS occurrences, sum(coalesce(TotalImpactFactor, 0.0)) AS impact
    FROM ({_LOCATED}) x WHERE start_local IS NOT NULL GROUP BY 1, 2, 3, 4) g) r WHERE rank <= 5"""


def corridor_before_after_job(spark: SparkSession, tables_dir: str, opening: str = "2024-04-01") -> DataFrame:
    """Each corridor's typical congestion by local hour before and after a new lane opens."""
    base = current_kept_occurrences(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))
    return tr.corridor_before_after(base, tables.corridors(spark, tables_dir), opening)


def recurring_congestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each location is congested at each weekday and local hour."""
    return tr.recurring_congestion(current_kept_occurrences(tables.occurrences(spark, tables_dir),
                                                            tables.duplicate_labels(spark, tables_dir)))


def queue_spillback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of locations where queues at the first are followed by congestion upstream at the second."""
    return queue_spillback(current_kept_occurrences(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir)))


_APART = ("2 * 3958.7613 * asin(sqrt(pow(sin(radians(b.ToPointLat - a.FromPointLat) / 2), 2) + cos(radians(a.FromPointLat))"
          " * cos(radians(b.ToPointLat)) * pow(sin(radians(b.ToPointLon - a.FromPointLon) / 2), 2)))")
QUEUE_SPILLBACK_SQL = f"""
WITH k AS (SELECT *, {sqltext.utc_sql('StartDate')} AS s, {sqltext.utc_sql('EndDate')} AS e FROM ({CURRENT_KEPT_SQL}) x
           WHERE FromIntersectionName IS NOT NULL AND ToIntersectionName IS NOT NULL AND Direction IS NOT NULL),
     r AS (SELECT * FROM k WHERE e >= s),
     f AS (SELECT a.Direction, a.FromIntersectionName, a.ToIntersectionName, b.FromIntersectionName AS NextFromIntersectionName,
                  b.ToIntersectionName AS NextToIntersectionName, a.Id, date_diff('microsecond', any_value(a.s), min(b.s)) / 6e7 AS lag
           FROM r a JOIN r b ON a.Direction = b.Direction AND b.s > a.s AND b.s <= a.e AND {_APART} <= 2
             AND (a.FromIntersectionName <> b.FromIntersectionName OR a.ToIntersectionName <> b.ToIntersectionName) GROUP BY ALL),
     n AS (SELECT Direction, FromIntersectionName, ToIntersectionName, count(*) AS occurrences FROM r GROUP BY ALL)
SELECT Direction, FromIntersectionName, ToIntersectionName, NextFromIntersectionName, NextToIntersectionName, occurrences,
       count(*) AS followed, count(*) / occurrences AS share, avg(lag) AS lag_minutes
FROM f JOIN n USING (Direction, FromIntersectionName, ToIntersectionName) GROUP BY 1, 2, 3, 4, 5, 6"""
