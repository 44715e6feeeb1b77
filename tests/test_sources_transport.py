"""Report archives, staged CSV and JSON transport: decoding checked against a
plain-Python decoder and exact round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from jamlens.operators import transport as tp
from jamlens.plans import facts, tables, transport

HEADER = ["BottleneckSummaryIndex", "Id", "StartDate", "EndDate", "FromIntersectionName", "ToIntersectionName",
          "Direction", "MaxDurationMinutes", "StartSegmentOffsetMiles", "EndSegmentOffsetMiles", "MaxLengthMiles",
          "FromPointLat", "FromPointLon", "ToPointLat", "ToPointLon"]

# Made-up occurrence lines for the tests; columns are shuffled in one archive on purpose.
LINES = [
    ["1", "a-1", "2024-01-10T13:10:00.000Z", "2024-01-10T13:40:00Z", "Main St, Exit 4", " O'Hara Ave ", "Northbound",
     "30", "0.1", "0.2", "2.0", "39.1", "-84.1", "39.2", "-84.2"],
    ["2", "a-2", "2024-01-10T14:10:00.000Z", "", "Côte Blanche Rd", "", "Southbound", "", "", "0.2", "1.5", "39.1",
     "-84.1", "39.2", "-84.2"],
    ["3", "a-3", "bad", "2024-01-10T15:40:00Z", 'Quote "x" Rd', "Line\nBreak St", "Eastbound", "12", "0", "0", "0.5",
     "1", "2", "3", "4"],
]


def _csv_bytes(header, lines, newline="\n"):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=newline)
    w.writerow(header)
    for line in lines:
        w.writerow(line)
    return buf.getvalue().encode("utf-8")


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def landed(spark):
    order = [HEADER[i] for i in (1, 0, 2, 3, 5, 4, 6, 7, 8, 9, 10, 11, 12, 13, 14)]
    shuffled = [[line[HEADER.index(c)] for c in order] for line in LINES]
    good = _zip({"BottleneckOccurrences.csv": _csv_bytes(HEADER, LINES), "README.txt": b"extra"})
    crlf = _zip({"BottleneckOccurrences.csv": _csv_bytes(order, shuffled, "\r\n")})
    files = [
        ("r/bottlenecks_2024-01-07_2024-01-13_x.zip", good),
        ("r/bottlenecks_2024-01-07_2024-01-13_x (1).zip", good),
        ("r/crlf.zip", crlf),
        ("r/other_member.zip", _zip({"BottleneckOccurrences_v2.csv": _csv_bytes(HEADER, LINES)})),
        ("r/truncated.zip", good[: len(good) // 2]),  # deliberately cut in half for the test
        ("r/notes.txt", b"not an archive"),
    ]
    t = dt.datetime(2024, 1, 14, 5, 0)
    return spark.createDataFrame([(p, t, len(b), bytearray(b)) for p, b in files],
                                 "path string, modificationTime timestamp, length bigint, content binary")


def _expected_rows(path):
    out = []
    for line in LINES:
        row = [path]
        for name, value in zip(HEADER, line):
            if value == "":
                row.append(None)
            elif name in ("BottleneckSummaryIndex", "MaxDurationMinutes"):
                row.append(int(value))
            elif name in HEADER[8:]:
                row.append(float(value))
            else:
                row.append(value)
        out.append(tuple(row))
    return out


def test_staged_csv_round_trip_equals_conformed_rows(spark, odd):
    folder = tempfile.mkdtemp(prefix="staged-")
    staged = transport.stage_wide_csv(tables.occurrences(spark, odd), tables.duplicate_labels(spark, odd),
                                      os.path.join(folder, "csv"))
    assert staged.where(~F.col("StartDateET").rlike(r"[-+]0[45]:00$")).where(
        F.col("StartDateET").isNotNull()).count() == 0
    loaded = transport.load_staged_wide_csv(spark, os.path.join(folder, "csv"), os.path.join(folder, "fact"))
    conformed = facts.conform_wide_job(spark, odd)
    assert loaded.exceptAll(conformed).count() == 0 and conformed.exceptAll(loaded).count() == 0
    again = transport.load_staged_wide_csv(spark, os.path.join(folder, "csv"), os.path.join(folder, "fact"))
    assert again.count() == 0
    assert spark.read.parquet(os.path.join(folder, "fact")).count() == conformed.count()
    # Without the ledger a file loads again, but its rows replace themselves.
    replay = transport.load_staged_wide_csv(spark, os.path.join(folder, "csv"), os.path.join(folder, "fact"),
                                            ledger_path=os.path.join(folder, "other-ledger"))
    assert spark.read.parquet(os.path.join(folder, "fact")).count() == replay.count() == conformed.count()


def test_offset_text_on_both_sides_of_clock_change(spark):
    df = spark.createDataFrame([("2024-03-10T06:59:59Z",), ("2024-03-10T07:00:00.25Z",)], "s string")
    from jamlens.functions.times import to_local, utc_instant, with_offset_text

    out = [r[0] for r in df.select(with_offset_text(to_local(utc_instant("s")), utc_instant("s"))).collect()]
    assert out == ["2024-03-10 01:59:59-05:00", "2024-03-10 03:00:00.250000-04:00"]


def test_json_records_round_trip(spark, odd):
    fact = tables.bottlenecks_wide(spark, odd)
    records = tp.wide_to_json_records(fact)
    batches = records.select(F.concat(F.lit("["), F.col("record"), F.lit("]")).alias("batch"))
    back = tp.json_records_to_wide(batches)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_json_keys_unknown_and_missing(spark):
    text = '[{"Id": "x", "Hour7": 1.5, "Extra": 3, "StartDateUTC": "2024-01-01T00:00:00.500000"}]'
    row = tp.json_records_to_wide(spark.createDataFrame([(text,)], "batch string")).first()
    assert row.Id == "x" and row.Hour7 == 1.5 and row.Hour8 is None
    assert row.StartDateUTC == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)


def test_workbook_backfill_long_data(spark, odd):
    from sql_compare import assert_matches_sql

    assert_matches_sql(transport.workbook_backfill_job(spark, odd), transport.WORKBOOK_LONG_DATA_SQL, odd)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_staged_rows_match_sql(spark, request, folder):
    from sql_compare import assert_matches_sql

    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(transport.stage_wide_csv_job(spark, tables_dir), transport.STAGED_ROWS_SQL, tables_dir)


def test_damaged_json_records_are_set_aside(spark, sf001):
    from jamlens.plans.transport import load_json_records
    from jamlens.sinks.warehouse import read_current

    fact = tables.bottlenecks_wide(spark, sf001).limit(20)
    good = [r["record"] for r in tp.wide_to_json_records(fact).collect()]
    texts = [f"[{','.join(good[:10])}]", f"[{','.join([*good[10:], '7', '{\"Id\":\"x\",\"MaxDurationMinutes\":\"soon\",\"Other\":1}'])}]",
             f"[{good[0]},{good[1][:40]}", "", None, "[]", "{}"]
    root = tempfile.mkdtemp(prefix="json-")
    rows = load_json_records(spark.createDataFrame([(t,) for t in texts], "batch string"), f"{root}/damaged")
    want = tp.json_records_to_wide(spark.createDataFrame([(f"[{','.join(good)}]",)], "batch string"))
    assert rows.columns == want.columns and sorted(map(str, rows.collect())) == sorted(map(str, want.collect()))
    damaged = sorted((r["problem"], (r["text"] or "")[:9]) for r in read_current(spark, f"{root}/damaged").collect())
    print(damaged)
    assert [p for p, _ in damaged].count("not a record") >= 1 and ("unreadable MaxDurationMinutes", '{"Id":"x"') in damaged
    assert ("not a JSON array", texts[2][:9]) in damaged and ("not a JSON array", "") in damaged
