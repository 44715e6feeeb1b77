"""Queues followed by congestion upstream, and segment ids translated between map versions."""

from __future__ import annotations

import datetime as dt

import pytest
from sql_compare import assert_matches_sql
from jamlens.operators.spillback import queue_spillback
from jamlens.plans import crosswalk, trends
from jamlens.schemas import RAW_OCCURRENCE_SCHEMA, SEGMENT_SCHEMA


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_both_jobs_match_their_reference_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(trends.queue_spillback_job(spark, path), trends.QUEUE_SPILLBACK_SQL, path)
    assert_matches_sql(crosswalk.translate_segment_ids_job(spark, path), crosswalk.TRANSLATED_SEGMENT_IDS_SQL, path)


def occurrence(id_, name, start, end, tail, head, direction="Northbound"):
    given = dict(Id=id_, FromIntersectionName=name, ToIntersectionName="x", Direction=direction, StartDate=start, EndDate=end,
                 FromPointLat=tail[0], FromPointLon=tail[1], ToPointLat=head[0], ToPointLon=head[1], report_file="r")
    return tuple(given.get(c) for c in RAW_OCCURRENCE_SCHEMA.names)


def test_followers_are_counted_once_across_the_date_line_and_for_endless_queues(spark):
    tail, near, far = (10.0, 179.999), (10.0, -179.999), (10.0, -179.9)
    rows = [  # made up for the test
        occurrence("a1", "A", "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z", tail, far),
        occurrence("a2", "A", "2024-01-01T05:00:00Z", "9999-01-01T00:00:00Z", tail, far),
        occurrence("a3", "A", "2030-01-01T00:00:00Z", "2030-01-01T00:00:00Z", tail, far),
        occurrence("a4", "A", "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z", (None, None), far),
        occurrence("b1", "B", "2024-01-01T01:00:00Z", "2024-01-01T02:00:00Z", far, near),  # at a1's end: follows
        occurrence("b2", "B", "2024-01-01T00:30:00Z", "2024-01-01T02:00:00Z", far, near),
        occurrence("b3", "B", "2024-01-01T05:00:00Z", "2024-01-01T06:00:00Z", far, near),  # at a2's start: doesn't
        occurrence("b4", "B", "2024-01-01T06:30:00Z", "2024-01-01T06:30:00Z", far, near),
        occurrence("c1", "C", "2024-01-01T00:10:00Z", "2024-01-01T00:20:00Z", far, near, "Southbound"),
        occurrence("c2", "C", "2024-01-01T00:10:00Z", "2023-01-01T00:20:00Z", far, near),  # ends before it starts
        occurrence("d1", None, "2024-01-01T00:10:00Z", "2024-01-01T00:20:00Z", far, near),
    ]
    got = queue_spillback(spark.createDataFrame(rows, RAW_OCCURRENCE_SCHEMA)).where("FromIntersectionName = 'A'").collect()
    assert [(r.NextFromIntersectionName, r.occurrences, r.followed, r.share, r.lag_minutes) for r in got] == [("B", 4, 2, 0.5, 60.0)]
    assert queue_spillback(spark.createDataFrame([], RAW_OCCURRENCE_SCHEMA)).count() == 0


def segment(version, id_, begin, end, route="R", since="2024-01-01"):
    given = dict(map_version=version, segment_id=id_, route_id=route, station_direction="Upstation", begin_mile=begin, end_mile=end,
                 valid_from=dt.date.fromisoformat(since), valid_to=None)
    return tuple(given[c] for c in SEGMENT_SCHEMA.names)
