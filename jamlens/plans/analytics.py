"""Interval and duplicate analytics over the current occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.operators import duplicates as dup
from jamlens.operators import intervals as iv
from jamlens.operators.quality import current_kept_occurrences, latest_occurrences
from jamlens.plans import sqltext, tables


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_kept_occurrences(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir))


def exact_hour_allocation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact split over the real local date-hours each current occurrence covers."""
    return iv.exact_hour_allocation(_current(spark, tables_dir))


def max_concurrent_bottlenecks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date, the most bottlenecks active at once at that day's start instants."""
    return iv.max_concurrent_bottlenecks(_current(spark, tables_dir))


def bottleneck_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion episodes: a location's occurrences chained while each starts within 15 minutes."""
    return iv.bottleneck_episodes(_current(spark, tables_dir))


def duplicate_candidate_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of occurrence ids at the same location with nearly the same start and end."""
    return dup.duplicate_candidate_pairs(latest_occurrences(tables.occurrences(spark, tables_dir)))


def duplicate_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of ids linked by chains of duplicate candidate pairs."""
    return dup.duplicate_clusters(duplicate_candidate_pairs_job(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return.
def _current_sql() -> str:
    from jamlens.plans.quality import CURRENT_KEPT_SQL

    return CURRENT_KEPT_SQL


def _latest_sql() -> str:
    from jamlens.plans.quality import LATEST_OCCURRENCES_SQL

    return LATEST_OCCURRENCES_SQL


def _timed(src: str) -> str:
    start, end = sqltext.utc_sql("StartDate"), sqltext.utc_sql("EndDate")
    return f"SELECT *, epoch_us({start}) AS s_us, epoch_us({end}) AS e_us FROM ({src}) q"


DUPLICATE_PAIRS_SQL = f"""
WITH t AS ({_timed(_latest_sql())})
SELECT a.Id AS id_a, b.Id AS id_b, CAST(abs(a.s_us - b.s_us) // 1000 AS BIGINT) AS start_gap_ms,
       CAST(abs(a.e_us - b.e_us) // 1000 AS BIGINT) AS end_gap_ms
FROM t a JOIN t b ON a.FromIntersectionName = b.FromIntersectionName AND a.ToIntersectionName = b.ToIntersectionName
  AND a.Direction = b.Direction AND a.Id < b.Id
WHERE a.s_us IS NOT NULL AND a.e_us IS NOT NULL AND b.s_us IS NOT NULL AND b.e_us IS NOT NULL
  AND abs(a.s_us - b.s_us) <= 120000000 AND abs(a.e_us - b.e_us) <= 180000000"""
MAX_CONCURRENT_SQL = f"""
WITH t AS ({_timed(_current_sql())}), r AS (SELECT * FROM t WHERE s_us IS NOT NULL AND e_us IS NOT NULL),
p AS (SELECT DISTINCT p.s_us AS ts,
             (SELECT count(*) FROM r WHERE r.s_us <= p.s_us AND p.s_us < r.e_us) AS active FROM r p),
d AS (SELECT CAST(timezone('America/New_York', timezone('UTC', make_timestamp(ts))) AS DATE) AS DateET, ts, active FROM p)
SELECT DateET, max(active) AS max_active, make_timestamp(arg_min(ts, -active * 1e15 + ts)) AS at_utc
FROM d GROUP BY DateET"""
EXACT_HOUR_SQL = f"""
WITH t AS (SELECT *, CAST(MaxDurationMinutes AS DOUBLE) * MaxLengthMiles AS T FROM ({_timed(_current_sql())}) x
           WHERE s_us IS NOT NULL AND e_us IS NOT NULL AND e_us > s_us AND MaxDurationMinutes IS NOT NULL
             AND MaxLengthMiles IS NOT NULL),
s AS (SELECT Id, s_us, e_us, T, slot * 3600000000 AS a FROM t,
             LATERAL (SELECT unnest(generate_series(s_us // 3600000000, (e_us - 1) // 3600000000)) AS slot) g),
c AS (SELECT Id, timezone('America/New_York', timezone('UTC', make_timestamp(a))) AS lt,
             T * (least(e_us, a + 3600000000) - greatest(s_us, a))::DOUBLE / (e_us - s_us)::DOUBLE AS share
      FROM s WHERE least(e_us, a + 3600000000) - greatest(s_us, a) > 0)
SELECT Id, CAST(lt AS DATE) AS DateET, hour(lt) AS Hour, sum(share) AS ImpactFactor FROM c GROUP BY 1, 2, 3"""


def unreviewed_duplicate_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy occurrence ids no reviewer has seen yet, for the next review batch."""
    return dup.unreviewed_duplicate_candidates(latest_occurrences(tables.occurrences(spark, tables_dir)),
                                               tables.duplicate_labels(spark, tables_dir))


UNREVIEWED_CANDIDATES_SQL = f"""
WITH p AS ({DUPLICATE_PAIRS_SQL}),
e AS (SELECT id_a AS Id, start_gap_ms, end_gap_ms FROM p UNION ALL SELECT id_b, start_gap_ms, end_gap_ms FROM p)
SELECT Id, count(*) AS near_copies, min(start_gap_ms) AS nearest_start_gap_ms, min(end_gap_ms) AS nearest_end_gap_ms
FROM e WHERE Id NOT IN (SELECT Id FROM duplicate_labels WHERE Id IS NOT NULL) GROUP BY Id"""


def corridor_exact_hourly_impact(occurrences: DataFrame, labels: DataFrame, corridors: DataFrame) -> DataFrame:
    """Per corridor, local date and hour: the time-proportional impact of the current
    kept occurrences whose queue head lies in the corridor's audit box and direction.

    Unlike the hour rule, nothing is lost across midnight, so corridor totals
    equal the scored impact of their occurrences.
    """
    from jamlens.operators.dimensions import points_in_boxes

    base = current_kept_occurrences(occurrences, labels)
    cells = iv.exact_hour_allocation(base)
    assigned = points_in_boxes(base.select("Id", "Direction", "ToPointLat", "ToPointLon"), corridors).select(
        "corridor", "Id")
    return cells.join(assigned, "Id").groupBy("corridor", "DateET", "Hour").agg(
        F.sum("ImpactFactor").alias("ImpactFactor"), F.countDistinct("Id").alias("occurrences"))


def corridor_exact_hourly_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-proportional date x hour impact per corridor."""
    return corridor_exact_hourly_impact(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir),
                                        tables.corridors(spark, tables_dir))


def _corridor_exact_sql() -> str:
    box = ("x.Direction = c.audit_direction AND x.ToPointLat BETWEEN c.min_lat AND c.max_lat "
           "AND x.ToPointLon BETWEEN c.min_lon AND c.max_lon")
    return f"""
WITH e AS ({EXACT_HOUR_SQL}),
a AS (SELECT c.corridor, x.Id FROM ({_current_sql()}) x JOIN corridors c ON {box})
SELECT a.corridor, e.DateET, e.Hour, sum(e.ImpactFactor) AS ImpactFactor, count(DISTINCT e.Id) AS occurrences
FROM e JOIN a ON e.Id = a.Id GROUP BY 1, 2, 3"""


CORRIDOR_EXACT_HOURLY_SQL = _corridor_exact_sql()
