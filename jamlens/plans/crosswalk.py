"""Jobs over the road-segment crosswalk and the corridors the dashboards cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.operators import segments as seg
from jamlens.operators.dimensions import points_in_boxes
from jamlens.operators.quality import current_kept_occurrences, weekly_window
from jamlens.plans import tables
from jamlens.plans.defaults import MANUAL_END, MANUAL_START, RUN_DATE
from jamlens.sinks.warehouse import materialize, replace_table, warehouse_root
from jamlens.sources import archives as ar


def valid_segments_as_of_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Crosswalk rows in force on ``as_of``."""
    return seg.valid_segments_as_of(tables.segments(spark, tables_dir), as_of)


def valid_map_versions_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-01") -> DataFrame:
    """Distinct map versions with any row in force on ``as_of``."""
    return seg.valid_map_versions(tables.segments(spark, tables_dir), as_of)


def latest_map_version_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-01") -> DataFrame:
    """The current map version on ``as_of``; the job fails when none is in force."""
    return seg.latest_map_version(tables.segments(spark, tables_dir), as_of)


def current_corridor_segments_job(spark: SparkSession, tables_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """Every corridor's segments in the version current on ``as_of``."""
    return seg.current_corridor_segments(tables.segments(spark, tables_dir), tables.corridors(spark, tables_dir),
                                         as_of)


def report_requests_job(spark: SparkSession, tables_dir: str, start: str = MANUAL_START, end: str = MANUAL_END,
                        as_of: str = RUN_DATE, warehouse: str | None = None) -> DataFrame:
    """One vendor report request per corridor; nothing is sent.

    Corridors the current map version gives no segment are written to the
    ``corridors_without_segments`` table, so they can be fixed before the next run.
    """
    segments, corridors = tables.segments(spark, tables_dir), tables.corridors(spark, tables_dir)
    requests = seg.report_requests(segments, corridors, start, end, as_of)
    replace_table(seg.corridors_without_segments(segments, corridors, as_of),
                  f"{warehouse_root(spark, warehouse)}/corridors_without_segments")
    return requests


def weekly_report_requests_job(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-13",
                               warehouse: str | None = None) -> DataFrame:
    """The weekly run's report requests: local dates nine to three days before the run date."""
    first, last = weekly_window(run_date)
    return report_requests_job(spark, tables_dir, first, last, run_date, warehouse)


def request_missing_reports_job(spark: SparkSession, tables_dir: str, run_date: str = "2025-01-15", warehouse: str | None = None) -> DataFrame:
    """Report requests for the dates that no usable archive covers; nothing is sent.

    Unusable files go to the skip list, corridors without segments to their table.
    """
    segments, corridors, root = tables.segments(spark, tables_dir), tables.corridors(spark, tables_dir), warehouse_root(spark, warehouse)
    files = materialize(ar.archive_inventory(tables.archives(spark, tables_dir)))
    replace_table(files.where(F.col("status") != ar.OK), f"{root}/unusable_archives")
    replace_table(seg.corridors_without_segments(segments, corridors, run_date), f"{root}/corridors_without_segments")
    return seg.missing_report_requests(files, segments, corridors, run_date)


def segment_version_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments added, removed or changed between consecutive map versions."""
    return seg.segment_version_changes(tables.segments(spark, tables_dir))


def segment_milepost_quarantine_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the crosswalk rows with unreadable mileposts to the quarantine table and return them."""
    path = f"{warehouse_root(spark, warehouse)}/segment_milepost_quarantine"
    return replace_table(seg.segment_milepost_quarantine(tables.segments(spark, tables_dir)), path)


def corridor_length_by_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corridor and version: selected segments and the miles they cover."""
    return seg.corridor_length_by_version(tables.segments(spark, tables_dir), tables.corridors(spark, tables_dir))


def segment_lifespans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment id's history across map versions."""
    return seg.segment_lifespans(tables.segments(spark, tables_dir))


def duplicate_audit(labels: DataFrame, corridors: DataFrame) -> DataFrame:
    """Label rows marking a duplicate whose queue head lies in a corridor's audit box and direction."""
    no_rows = labels.where((F.col("label") == "No") & F.col("Id").isNotNull())
    return points_in_boxes(no_rows, corridors).select("corridor", "label_file", "row_index", "Id")


def duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corridor, the duplicate-label rows whose queue head lies in its audit box and direction."""
    return duplicate_audit(tables.duplicate_labels(spark, tables_dir), tables.corridors(spark, tables_dir))


def occurrence_corridor_assignment(occurrences: DataFrame, labels: DataFrame, corridors: DataFrame) -> DataFrame:
    """Each current, kept occurrence paired with every corridor whose audit box holds its queue head."""
    base = current_kept_occurrences(occurrences, labels)
    return points_in_boxes(base, corridors).select("corridor", "Id", "report_file")


def occurrence_corridor_assignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current kept occurrences paired with every corridor whose audit box holds the queue head."""
    return occurrence_corridor_assignment(tables.occurrences(spark, tables_dir),
                                          tables.duplicate_labels(spark, tables_dir),
                                          tables.corridors(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return.
def _valid(as_of: str) -> str:
    return f"valid_from <= DATE '{as_of}' AND (valid_to IS NULL OR valid_to >= DATE '{as_of}')"


def _mile(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST(trim({c}, ' ') AS DOUBLE) END")


VALID_SEGMENTS_SQL = f"SELECT * FROM segments WHERE {_valid('2024-06-30')}"
VALID_MAP_VERSIONS_SQL = f"SELECT DISTINCT map_version FROM segments WHERE {_valid('2025-06-01')}"
LATEST_MAP_VERSION_SQL = f"SELECT max(map_version) AS map_version FROM segments WHERE {_valid('2025-06-01')}"
_SEGMENT_MILES = f"SELECT *, {_mile('begin_mile')} AS \"begin\", {_mile('end_mile')} AS \"end\" FROM segments"
_CORRIDOR_RULE = ("s.route_id = c.route_id AND s.station_direction = c.station_direction AND "
                  "(s.\"begin\" BETWEEN c.lo_mile AND c.hi_mile OR s.\"end\" BETWEEN c.lo_mile AND c.hi_mile)")
CURRENT_CORRIDOR_SEGMENTS_SQL = f"""
SELECT c.corridor, s.segment_id, s.map_version, s."begin", s."end"
FROM ({_SEGMENT_MILES}) s JOIN corridors c ON {_CORRIDOR_RULE}
WHERE s.map_version = (SELECT max(map_version) FROM segments WHERE {_valid(RUN_DATE)})"""
SEGMENT_MILEPOST_QUARANTINE_SQL = f"""
SELECT segment_id, map_version, begin_mile, end_mile,
       CASE WHEN "begin" IS NULL AND "end" IS NULL THEN 'both' WHEN "begin" IS NULL THEN 'begin' ELSE 'end' END AS bad_end
FROM ({_SEGMENT_MILES}) s WHERE "begin" IS NULL OR "end" IS NULL"""
CORRIDOR_LENGTH_BY_VERSION_SQL = f"""
SELECT c.corridor, s.map_version, count(DISTINCT s.segment_id) AS segments,
       sum(coalesce(abs(s."end" - s."begin"), 0.0)) AS miles
FROM (SELECT *, {_mile('begin_mile')} AS "begin", {_mile('end_mile')} AS "end" FROM (SELECT DISTINCT * FROM segments)) s
JOIN corridors c ON {_CORRIDOR_RULE} GROUP BY 1, 2"""
SEGMENT_LIFESPANS_SQL = """
SELECT segment_id, min(map_version) AS first_version, max(map_version) AS last_version,
       count(DISTINCT map_version) AS versions, min(valid_from) AS valid_from,
       CASE WHEN count(*) FILTER (WHERE valid_to IS NULL) > 0 THEN NULL ELSE max(valid_to) END AS valid_to
FROM segments GROUP BY segment_id"""
_IN_BOX = ("x.Direction = c.audit_direction AND x.ToPointLat BETWEEN c.min_lat AND c.max_lat "
           "AND x.ToPointLon BETWEEN c.min_lon AND c.max_lon")
DUPLICATE_AUDIT_SQL = f"""
SELECT c.corridor, x.label_file, x.row_index, x.Id FROM duplicate_labels x JOIN corridors c ON {_IN_BOX}
WHERE x.label = 'No' AND x.Id IS NOT NULL"""


def corridor_missed_segments_job(spark: SparkSession, tables_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """Current segments overlapping a corridor's range that the endpoint rule does not select."""
    return seg.corridor_missed_segments(tables.segments(spark, tables_dir), tables.corridors(spark, tables_dir), as_of)


CORRIDOR_MISSED_SEGMENTS_SQL = f"""
SELECT c.corridor, s.segment_id, s.map_version, s."begin", s."end"
FROM ({_SEGMENT_MILES}) s JOIN corridors c ON s.route_id = c.route_id AND s.station_direction = c.station_direction
WHERE s.map_version = (SELECT max(map_version) FROM segments WHERE {_valid(RUN_DATE)})
  AND least(s."begin", s."end") <= c.hi_mile AND greatest(s."begin", s."end") >= c.lo_mile
  AND NOT coalesce(s."begin" BETWEEN c.lo_mile AND c.hi_mile OR s."end" BETWEEN c.lo_mile AND c.hi_mile, false)"""


def _current_kept_sql() -> str:
    from jamlens.plans.quality import CURRENT_KEPT_SQL

    return CURRENT_KEPT_SQL


OCCURRENCE_CORRIDOR_ASSIGNMENT_SQL = f"""
SELECT c.corridor, x.Id, x.report_file FROM ({_current_kept_sql()}) x JOIN corridors c ON {_IN_BOX}"""


def segment_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping segment pairs within a map version, route and station direction."""
    return seg.segment_overlaps(tables.segments(spark, tables_dir))


SEGMENT_OVERLAPS_SQL = f"""
WITH s AS (SELECT DISTINCT map_version, route_id, station_direction, segment_id,
                  least("begin", "end") AS lo, greatest("begin", "end") AS hi
           FROM ({_SEGMENT_MILES.replace('FROM segments', 'FROM (SELECT DISTINCT * FROM segments)')}) x
           WHERE "begin" IS NOT NULL AND "end" IS NOT NULL)
SELECT DISTINCT a.map_version, a.route_id, a.station_direction, a.segment_id AS segment_a, b.segment_id AS segment_b,
       least(a.hi, b.hi) - greatest(a.lo, b.lo) AS overlap_miles
FROM s a JOIN s b ON a.map_version = b.map_version AND a.route_id = b.route_id
  AND a.station_direction = b.station_direction AND a.segment_id < b.segment_id
WHERE least(a.hi, b.hi) - greatest(a.lo, b.lo) > 0"""


def translate_segment_ids_job(spark: SparkSession, tables_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """Segment ids of every other map version translated to the current one by the road they cover."""
    return seg.translate_segment_ids(tables.segments(spark, tables_dir), as_of)


# Cuts each route at every milepost that any row names; a piece between two cuts is covered whole or not at all.
TRANSLATED_SEGMENT_IDS_SQL = f"""
WITH v AS (SELECT max(map_version) AS current FROM segments WHERE {_valid(RUN_DATE)}),
     s AS (SELECT DISTINCT map_version, segment_id, route_id, station_direction, least("begin", "end") AS lo, greatest("begin", "end") AS hi
           FROM ({_SEGMENT_MILES}) x WHERE "begin" IS NOT NULL AND "end" IS NOT NULL),
     cuts AS (SELECT DISTINCT route_id, station_direction, unnest([lo, hi]) AS a FROM s),
     pieces AS (SELECT *, lead(a) OVER (PARTITION BY route_id, station_direction ORDER BY a) AS b FROM cuts),
     road AS (SELECT DISTINCT map_version, segment_id, route_id, station_direction, a, b
              FROM s JOIN pieces p USING (route_id, station_direction) WHERE p.a >= s.lo AND p.b <= s.hi),
     miles AS (SELECT map_version, segment_id, sum(b - a) AS miles FROM road GROUP BY 1, 2),
     shared AS (SELECT o.map_version, o.segment_id, n.segment_id AS current_id, sum(o.b - o.a) AS overlap_miles
                FROM road o JOIN road n USING (route_id, station_direction, a)
                WHERE o.map_version <> (SELECT current FROM v) AND n.map_version = (SELECT current FROM v) GROUP BY 1, 2, 3)
SELECT map_version, segment_id, current_id, coalesce(overlap_miles, 0.0) AS overlap_miles, coalesce(overlap_miles, 0.0) / miles AS share
FROM (SELECT DISTINCT map_version, segment_id FROM segments WHERE map_version <> (SELECT current FROM v)) e
LEFT JOIN miles USING (map_version, segment_id) LEFT JOIN shared USING (map_version, segment_id)"""
