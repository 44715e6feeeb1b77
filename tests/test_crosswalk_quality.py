"""Crosswalk, corridor and occurrence-quality jobs against DuckDB SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from sql_compare import assert_matches_sql
from pyspark.sql import functions as F

from jamlens.operators import quality as qa
from jamlens.plans import crosswalk as cw
from jamlens.plans import quality as q
from jamlens.plans import tables
from jamlens.schemas import CORRIDOR_SCHEMA, SEGMENT_SCHEMA

CASES = [
    (cw.valid_segments_as_of_job, cw.VALID_SEGMENTS_SQL),
    (cw.valid_map_versions_job, cw.VALID_MAP_VERSIONS_SQL),
    (cw.latest_map_version_job, cw.LATEST_MAP_VERSION_SQL),
    (cw.current_corridor_segments_job, cw.CURRENT_CORRIDOR_SEGMENTS_SQL),
    (cw.segment_milepost_quarantine_job, cw.SEGMENT_MILEPOST_QUARANTINE_SQL),
    (cw.corridor_length_by_version_job, cw.CORRIDOR_LENGTH_BY_VERSION_SQL),
    (cw.segment_lifespans_job, cw.SEGMENT_LIFESPANS_SQL),
    (cw.duplicate_audit_job, cw.DUPLICATE_AUDIT_SQL),
    (q.repeated_occurrence_ids_job, q.REPEATED_OCCURRENCE_IDS_SQL),
    (q.report_quality_job, q.REPORT_QUALITY_SQL),
    (q.duration_mismatch_job, q.DURATION_MISMATCH_SQL),
    (q.quarantine_bad_occurrences_job, q.QUARANTINE_SQL),
    (q.occurrences_in_window_job, q.OCCURRENCES_IN_WINDOW_SQL),
    (q.weekly_window_occurrences_job, q.WEEKLY_WINDOW_SQL),
    (q.late_occurrences_job, q.LATE_OCCURRENCES_SQL),
    (cw.corridor_missed_segments_job, cw.CORRIDOR_MISSED_SEGMENTS_SQL),
    (cw.occurrence_corridor_assignment_job, cw.OCCURRENCE_CORRIDOR_ASSIGNMENT_SQL),
    (cw.segment_overlaps_job, cw.SEGMENT_OVERLAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def _segments(spark, rows):
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def test_report_requests_shape(spark, sf01):
    df = cw.report_requests_job(spark, sf01)
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.startDate == "2024-03-01T00:00:00-05:00"
        assert r.endDate == "2024-06-01T00:00:00-04:00"
        assert r.unit == "IMPERIAL" and r.reportName == r.corridor + "_bottlenecks"
        assert list(r.segmentIds) == sorted(r.segmentIds)
        assert r.mapVersion == "2302"


def test_bad_window_parameters_fail(spark, sf01):
    with pytest.raises(ValueError):
        q.occurrences_in_window_job(spark, sf01, start="2024-05-31", end="2024-03-01")
    with pytest.raises(ValueError):
        q.occurrences_in_window_job(spark, sf01, start="03/01/2024", end="2024-05-31")


def test_weekly_window_bounds():
    assert qa.weekly_window("2024-06-11") == (dt.date(2024, 6, 2), dt.date(2024, 6, 8))


def test_latest_occurrences_picks_latest_report(spark, odd):
    df = q.latest_occurrences_job(spark, odd)
    assert df.count() == df.select("Id").distinct().count()
    occ = spark.read.parquet(f"{odd}/occurrences.parquet").where(F.col("Id").isNotNull())
    top = occ.groupBy("Id").agg(F.max("report_file").alias("m"))
    joined = df.join(top, "Id").where(F.col("report_file") != F.col("m"))
    assert joined.count() == 0


def test_quarantine_partitions_input(spark, odd, tmp_path):
    valid, bad = qa.split_valid(spark.read.parquet(f"{odd}/occurrences.parquet"))
    assert valid.count() + bad.count() == spark.read.parquet(f"{odd}/occurrences.parquet").count()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_version_changes_equal_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables_dir}/segments.parquet").collect()
    content = {}
    for r in rows:
        key = (r.map_version, r.segment_id)
        t = (r.route_id, r.station_direction, r.begin_mile.strip(" ") if r.begin_mile is not None else None,
             r.end_mile.strip(" ") if r.end_mile is not None else None)
        content.setdefault(key, set()).add(t)
    versions = sorted({r.map_version for r in rows})
    want = set()
    for v1, v2 in zip(versions, versions[1:]):
        ids = {k[1] for k in content if k[0] in (v1, v2)}
        for i in ids:
            a, b = content.get((v1, i)), content.get((v2, i))
            if a is None:
                want.add((v1, v2, i, "added"))
            elif b is None:
                want.add((v1, v2, i, "removed"))
            elif a != b:
                want.add((v1, v2, i, "changed"))
    got = {tuple(r) for r in cw.segment_version_changes_job(spark, tables_dir).collect()}
    assert got == want


def test_box_edges_count_and_from_point_plays_no_part(spark):
    from jamlens.operators.dimensions import points_in_boxes

    box = spark.createDataFrame([("c", "R", "Downstation", 0.0, 1.0, "Northbound", 39.0, 40.0, -85.0, -84.0)],
                                CORRIDOR_SCHEMA)
    pts = spark.createDataFrame([
        ("on south edge", "Northbound", 39.0, -84.5, 0.0, 0.0),
        ("on north edge", "Northbound", 40.0, -84.5, 0.0, 0.0),
        ("on west edge", "Northbound", 39.5, -85.0, 0.0, 0.0),
        ("on east edge", "Northbound", 39.5, -84.0, 0.0, 0.0),
        ("only from inside", "Northbound", 41.0, -84.5, 39.5, -84.5),
        ("wrong direction", "Southbound", 39.5, -84.5, 0.0, 0.0),
        ("direction with space", "Northbound ", 39.5, -84.5, 0.0, 0.0),
        ("null lat", "Northbound", None, -84.5, 0.0, 0.0),
    ], "Id string, Direction string, ToPointLat double, ToPointLon double, FromPointLat double, FromPointLon double")
    for max_rows in (100, 0):
        got = sorted(r.Id for r in points_in_boxes(pts, box, max_rows=max_rows).collect())
        assert got == ["on east edge", "on north edge", "on south edge", "on west edge"]


def test_window_overlap_option(spark):
    from jamlens.schemas import RAW_OCCURRENCE_SCHEMA

    def occ(i, start, end):
        return ("r", i, f"id{i}", start, end, "A", "B", "Northbound", 10, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0)

    rows = spark.createDataFrame([
        occ(1, "2024-03-01T04:30:00Z", "2024-03-01T05:30:00Z"),   # starts 23:30 local on Feb 29, ends inside
        occ(2, "2024-03-01T05:00:00Z", "2024-03-01T05:10:00Z"),   # starts at local midnight
        occ(3, "2024-06-01T03:59:59Z", "2024-06-01T04:30:00Z"),   # starts 23:59:59 local on May 31
        occ(4, "2024-06-01T04:00:00Z", "2024-06-01T04:30:00Z"),   # starts at local midnight after the window
        occ(5, "2024-02-29T04:00:00Z", None),                    # no end, starts before
    ], RAW_OCCURRENCE_SCHEMA)
    plain = sorted(r.Id for r in qa.occurrences_in_window(rows, "2024-03-01", "2024-05-31").collect())
    both = sorted(r.Id for r in qa.occurrences_in_window(rows, "2024-03-01", "2024-05-31", overlap=True).collect())
    assert plain == ["id2", "id3"]
    assert both == ["id1", "id2", "id3"]
