"""Loading survives what vendor files really hold, and reports state what they should on small made-up rows."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jamlens.functions.times import parse_iso_date
from jamlens.operators import trends as tr
from jamlens.operators import transport as tp
from jamlens.operators.duplicates import connected_components
from jamlens.operators.hotspots import impact_forecast
from jamlens.plans import crosswalk, summaries
from jamlens.sinks.warehouse import read_current
from jamlens.schemas import RAW_OCCURRENCE_SCHEMA, WIDE_SCHEMA

HEAD = ("BottleneckSummaryIndex,Id,StartDate,EndDate,FromIntersectionName,ToIntersectionName,Direction,MaxDurationMinutes,"
        "StartSegmentOffsetMiles,EndSegmentOffsetMiles,MaxLengthMiles,FromPointLat,FromPointLon,ToPointLat,ToPointLon")
LABELS = "Id string, label string"


def archive(spark, *lines, path="a.zip"):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("BottleneckOccurrences.csv", "\n".join([HEAD, *lines]))
    return spark.createDataFrame([(path, dt.datetime(2024, 1, 1), 1, bytearray(out.getvalue()))],
                                 "path string, modificationTime timestamp, length bigint, content binary")


def line(ident, index="1", start="2024-01-10T12:00:00Z", minutes="30"):
    return f"{index},{ident},{start},2024-01-10T12:30:00Z,a,b,Northbound,{minutes},0,0,2,40,-75,40,-75"


def occurrence(ident, start, end, place="a", minutes=60, lat=40.0):
    return (None, "r.zip", 1, ident, start, end, place, "b", "Northbound", minutes, 0.0, 0.0, 1.0, lat, -75.0, lat, -75.0)


def occurrences(spark, *rows):
    names = ["_", "report_file", "BottleneckSummaryIndex", "Id", "StartDate", "EndDate", "FromIntersectionName", "ToIntersectionName", "Direction",
             "MaxDurationMinutes", "StartSegmentOffsetMiles", "EndSegmentOffsetMiles", "MaxLengthMiles", "FromPointLat", "FromPointLon", "ToPointLat", "ToPointLon"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in RAW_OCCURRENCE_SCHEMA.fields) for r in rows], RAW_OCCURRENCE_SCHEMA)


def test_staged_files_bind_by_header_and_standard_quotes(spark, tmp_path):
    (tmp_path / "one.csv").write_text('Id,ToIntersectionName,FromIntersectionName\n1,"to ""B"", x",from\n')
    (tmp_path / "two.csv").write_text("FromIntersectionName,Id\nfrom 2,2\n")
    rows = tp.parse_staged(tp.read_staged_csv(spark, str(tmp_path))).select("report", "Id", "FromIntersectionName", "ToIntersectionName")
    assert sorted(map(tuple, rows.collect())) == [("one", "1", "from", 'to "B", x'), ("two", "2", "from 2", None)]
    written = spark.createDataFrame([("r 1", 'a "b", c')], "report string, Id string")
    tp.write_staged_csv(written, str(tmp_path / "out"))
    assert (tmp_path / "out" / "r 1.csv").read_text() == 'Id\n"a ""b"", c"\n'


def test_a_cut_off_json_array_fails(spark):
    whole = spark.createDataFrame([('[{"Id":"1"},{"Id":"2","extra":1}]',), ("[]",), (None,)], "batch string")
    assert sorted(r["Id"] for r in tp.json_records_to_wide(whole).collect()) == ["1", "2"]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        tp.json_records_to_wide(spark.createDataFrame([('[{"Id":"1"},{"Id":',)], "batch string")).collect()


def test_a_failed_refresh_leaves_both_summaries(spark, tmp_path, monkeypatch):
    fact = spark.createDataFrame([], WIDE_SCHEMA)
    counts, impact = f"{tmp_path}/c", f"{tmp_path}/i"
    summaries.refresh_summaries(fact, counts, impact)
    monkeypatch.setattr(summaries.summ, "impact_table", lambda t: t.select(F.raise_error(F.lit("stop"))).union(spark.range(1).select(F.raise_error(F.lit("stop")))))
    before = sorted(p.name for p in (tmp_path / "c").iterdir())
    with pytest.raises(PySparkException):
        summaries.refresh_summaries(fact, counts, impact)
    assert sorted(p.name for p in (tmp_path / "c").iterdir()) == before and read_current(spark, impact).count() == 0


def test_long_chains_are_one_component(spark):
    edges = [(f"n{i:04}", f"n{i + 1:04}") for i in range(300)] + [("x", "x"), ("z", "y"), (None, "y")]
    got = connected_components(spark.createDataFrame(edges, "id_a string, id_b string").repartition(4)).collect()
    assert sorted(map(tuple, got)) == [(f"n{i:04}", "n0000") for i in range(301)] + [("x", "x"), ("y", "y"), ("z", "y")]


@pytest.mark.parametrize("text", ["2024-W10-1", "20240310", "2024-3-10", " 2024-03-1", "2024-02-30"])
def test_only_plain_dates_are_dates(text):
    with pytest.raises(ValueError):
        parse_iso_date(text)


def test_weekly_requests_cover_the_clock_change(spark, sf001):
    rows = crosswalk.weekly_report_requests_job(spark, sf001).collect()
    assert rows and {(r["startDate"], r["endDate"]) for r in rows} == {("2024-03-04T00:00:00-05:00", "2024-03-11T00:00:00-04:00")}


CORRIDORS = "corridor string, audit_direction string, min_lat double, max_lat double, min_lon double, max_lon double"


def test_every_corridor_is_forecast_for_the_same_week(spark, sf01):
    from jamlens.plans import tables

    rows = impact_forecast(tables.bottlenecks_wide(spark, sf01), tables.corridors(spark, sf01)).collect()
    weeks = {c: {r["DateET"] for r in rows if r["corridor"] == c} for c in {r["corridor"] for r in rows}}
    assert len(weeks) == 7 and len(rows) == 7 * 7 * 24 and len({frozenset(w) for w in weeks.values()}) == 1


def test_before_and_after_an_opening(spark):
    """Local noon is 16:00 or 17:00 UTC: one hour of 60 on 30 and 31 March, two such on 2 April."""
    base = occurrences(spark, occurrence("1", "2024-03-30T16:00:00Z", "2024-03-30T16:59:00Z"), occurrence("2", "2024-03-31T16:00:00Z", "2024-03-31T16:59:00Z"),
                       occurrence("3", "2024-04-02T16:00:00Z", "2024-04-02T16:59:00Z"), occurrence("4", "2024-04-02T16:00:00Z", "2024-04-02T16:59:00Z"),
                       occurrence("5", "2024-04-04T16:00:00Z", "2024-04-04T16:59:00Z", lat=10.0))
    corridors = spark.createDataFrame([("c", "Northbound", 39.0, 41.0, -76.0, -74.0), ("none", "Southbound", 0.0, 1.0, 0.0, 1.0)], CORRIDORS)
    got = {(r["corridor"], r["Hour"]): tuple(r)[2:] for r in tr.corridor_before_after(base, corridors, "2024-04-01").collect()}
    assert len(got) == 48
    assert got["c", 12] == (60.0, 30.0, 1.0, 0.5, -0.5)
    assert got["none", 12] == (0.0, 0.0, 0.0, 0.0, None)
    late = {tuple(r)[2:] for r in tr.corridor_before_after(base, corridors, "2025-01-01").where("corridor = 'c' and Hour = 12").collect()}
    assert {x[1] for x in late} == {None}


def test_recurring_congestion(spark):
    """Two Mondays and one Tuesday at noon; overlapping rows count once."""
    base = occurrences(spark, occurrence("1", "2024-01-08T17:00:00Z", "2024-01-08T18:00:00Z"), occurrence("2", "2024-01-08T17:10:00Z", "2024-01-08T17:10:00Z"),
                       occurrence("3", "2024-01-15T17:30:00Z", "2024-01-15T18:01:00Z"), occurrence("4", "2024-01-16T17:00:00Z", "2024-01-16T17:20:00Z", "z"),
                       occurrence("5", "2024-01-16T17:00:00Z", None), occurrence("6", "2024-01-16T17:00:00Z", "2024-01-16T16:00:00Z"))
    rows = sorted((r["FromIntersectionName"], r["weekday"], r["Hour"], r["active_days"], r["days"], r["share"]) for r in tr.recurring_congestion(base).collect())
    assert rows == [("a", 1, 12, 2, 2, 1.0), ("a", 1, 13, 1, 2, 0.5), ("z", 2, 12, 1, 2, 0.5)]
