"""Hand-worked cases of the hour allocation and its edge rules."""

from __future__ import annotations

import datetime as dt

import pytest

from jamlens.operators import occurrences as occ
from jamlens.schemas import HOUR_COLUMNS, OCCURRENCE_SCHEMA

# (case, start UTC, end UTC, duration minutes, {local hour: value}); length 2.0 miles.
CASES = [
    ("one hour", "2024-01-10T13:10:00.000Z", "2024-01-10T13:40:00.000Z", 30, {8: 60}),
    ("two hours", "2024-01-10T12:45:00.000Z", "2024-01-10T13:15:00.000Z", 30, {7: 30, 8: 30}),
    ("full middle hour", "2024-01-10T11:50:00.000Z", "2024-01-10T13:20:00.000Z", 90, {6: 20, 7: 120, 8: 40}),
    ("across midnight", "2024-01-11T04:30:00.000Z", "2024-01-11T05:30:00.000Z", 60, {}),
    ("whole day", "2024-01-10T13:10:00.000Z", "2024-01-11T13:20:00.000Z", 1450, {8: 2900}),
    ("under-allocates", "2024-01-10T12:50:00.000Z", "2024-01-10T13:10:50.000Z", 21, {7: 20, 8: 20}),
    ("over-allocates", "2024-01-10T12:50:50.000Z", "2024-01-10T13:10:00.000Z", 19, {7: 20, 8: 20}),
    ("ends in minute 0", "2024-01-10T12:40:00.000Z", "2024-01-10T13:00:20.000Z", 20, {7: 40}),
    ("spring forward", "2024-03-10T06:50:00.000Z", "2024-03-10T07:10:00.000Z", 20, {1: 20, 2: 120, 3: 20}),
    ("fall back", "2024-11-03T04:50:00.000Z", "2024-11-03T07:10:00.000Z", 140, {0: 20, 1: 120, 2: 20}),
    ("zero duration", "2024-01-10T12:59:50.000Z", "2024-01-10T13:00:10.000Z", 0, {}),
    ("missing end", "2024-01-10T12:59:50.000Z", None, 30, {}),
    ("unparseable start", "03/04/2024 08:15", "2024-01-10T13:00:10Z", 30, {}),
    ("impossible date", "2024-02-30T10:00:00Z", "2024-02-30T11:00:00Z", 60, {}),
    ("no fraction", "2024-01-10T13:10:00Z", "2024-01-10T13:40:00Z", 30, {8: 60}),
]


def _row(i, start, end, minutes, miles=2.0):
    return (i, f"id-{i}", start, end, "A St", "B Ave", "Northbound", minutes, 0.0, 0.0, miles, 39.0, -84.0, 39.0, -84.0)


@pytest.fixture(scope="module")
def allocated(spark):
    rows = [_row(i, c[1], c[2], c[3]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, OCCURRENCE_SCHEMA)
    out = {r["Id"]: r for r in df.transform(occ.enrich).collect()}
    return out


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_hand_worked_case(allocated, i):
    expected = CASES[i][4]
    row = allocated[f"id-{i}"]
    for h, c in enumerate(HOUR_COLUMNS):
        assert row[c] == pytest.approx(expected.get(h, 0.0), abs=1e-9), (CASES[i][0], h)


def test_local_times_and_cut_seconds(allocated):
    row = allocated["id-9"]  # fall back: 04:50Z is 00:50 EDT, 07:10Z is 02:10 EST
    assert row["StartDateET"] == dt.datetime(2024, 11, 3, 0, 50)
    assert row["EndDateET"] == dt.datetime(2024, 11, 3, 2, 10)
    row = allocated["id-6"]
    assert row["StartDateUTC"] == dt.datetime(2024, 1, 10, 12, 50, 50)
    assert allocated["id-12"]["StartDateET"] is None
    assert allocated["id-13"]["StartDateUTC"] is None


def test_fraction_kept_in_local_time_but_cut_in_utc(spark):
    df = spark.createDataFrame([_row(1, "2024-02-01T13:04:21.562Z", "2024-02-01T13:30:00Z", 26)], OCCURRENCE_SCHEMA)
    r = df.transform(occ.localize).first()
    assert r["StartDateUTC"] == dt.datetime(2024, 2, 1, 13, 4, 21)
    assert r["StartDateET"] == dt.datetime(2024, 2, 1, 8, 4, 21, 562000)


def test_null_impact_books_nothing(spark):
    df = spark.createDataFrame([_row(1, "2024-01-10T13:10:00Z", "2024-01-10T15:40:00Z", 150, None)],
                               OCCURRENCE_SCHEMA)
    r = df.transform(occ.enrich).first()
    assert r["TotalImpactFactor"] is None
    assert all(r[c] == 0.0 for c in HOUR_COLUMNS)


def test_conform_cuts_text_and_is_idempotent(spark):
    name = "O'Neil Rd, Exit 41 / Côte Blanche Ave / " + "x" * 30  # made-up 70-character name
    df = spark.createDataFrame([_row(1, "2024-01-10T13:10:00Z", "2024-01-10T13:40:00Z", 30)], OCCURRENCE_SCHEMA)
    df = df.withColumn("FromIntersectionName", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(name))
    once = df.transform(occ.to_wide).transform(occ.conform)
    twice = once.transform(occ.conform)
    a, b = once.first(), twice.first()
    assert a["FromIntersectionName"] == name[:50]
    assert a == b
