"""Loading report CSVs, and rebuilding the fact from all sources. All rows are made up."""

from __future__ import annotations

import csv
import io
import os

import pyarrow as pa
import pytest
from sql_compare import duck_for
from jamlens.operators import summaries as summ
from jamlens.plans import tables
from jamlens.schemas import OCCURRENCE_COLUMNS, RAW_OCCURRENCE_SCHEMA, WIDE_COLUMNS
from jamlens.sinks import warehouse
from jamlens.sinks.warehouse import publication, read_current, replace_table
from jamlens.sources.csv_records import pieces_of_content

ROW = {"BottleneckSummaryIndex": "7.0", "StartDate": "2024-01-10T12:00:00.000Z", "EndDate": "2024-01-10T12:30:00Z", "FromIntersectionName": '"A, ""x""\nB"',
       "ToIntersectionName": "b", "Direction": "Northbound", "MaxDurationMinutes": "30.0", "StartSegmentOffsetMiles": "0", "EndSegmentOffsetMiles": "0",
       "MaxLengthMiles": "2.5", "FromPointLat": "40", "FromPointLon": "-75", "ToPointLat": "40", "ToPointLon": ""}


def report(*ids, columns=OCCURRENCE_COLUMNS, end="\n", **values) -> bytes:
    row = ROW | values
    return end.join([",".join(columns), *(",".join((row | {"Id": i}).get(c, "note") for c in columns) for i in ids)]).encode() + end.encode()


def pieces(spark, files: dict[str, bytes]):
    return pieces_of_content(spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary"), 700)


def raw(spark, *rows):
    """Raw occurrence rows of (report file, id, minutes)."""
    other = {"StartDate": ROW["StartDate"], "EndDate": ROW["EndDate"], "BottleneckSummaryIndex": 1}
    value = lambda f, given: given.get(f.name, "b" if f.dataType.simpleString() == "string" else 1.0)
    given = [other | dict(zip(("report_file", "Id", "MaxDurationMinutes"), r)) for r in rows]
    return spark.createDataFrame([tuple(value(f, g) for f in RAW_OCCURRENCE_SCHEMA.fields) for g in given], RAW_OCCURRENCE_SCHEMA)


def test_tables_change_together_or_not_at_all(spark, tmp_path, monkeypatch):
    paths = [f"{tmp_path}/{c}" for c in "abc"]
    values = lambda: [read_current(spark, p).first()[0] for p in paths]

    def publish(value, fail_at=None):
        with publication(spark) as put:
            for k, p in enumerate(paths):
                if k == fail_at:
                    raise RuntimeError("lost")
                put(spark.range(value, value + 1), p)

    publish(1)
    for step in range(3):
        with pytest.raises(RuntimeError, match="lost"):
            publish(2, step)
        assert values() == [1, 1, 1]
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="mark"):
        real = warehouse._fs

        def no_mark(session, path):
            if "_published/" in path:
                raise RuntimeError("mark")
            return real(session, path)

        m.setattr(warehouse, "_fs", no_mark)
        publish(2)
    assert values() == [1, 1, 1]
    for value in range(3, 20):
        publish(value)
    assert values() == [19, 19, 19]
    assert len([p for p in (tmp_path / "a").iterdir() if p.is_dir()]) == warehouse.KEPT_VERSIONS
    with pytest.raises(ValueError), publication(spark) as put:
        put(spark.range(1), f"{tmp_path}/a")
        put(spark.range(1), f"{tmp_path}/deeper/a")
    assert replace_table(spark.range(0), paths[0]).count() == 0 and read_current(spark, paths[0]).count() == 0


def csv_table(folder: str, name: str, columns: list[str], first: str) -> pa.Table:
    """All records of a table's CSV files that have ``columns``, read by Python's csv module."""
    found = []
    for path, content in duck_for(folder).execute(f"SELECT path, content FROM read_parquet('{os.path.join(folder, name)}.parquet')").fetchall():
        for r in csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline="")):
            if set(columns) <= set(r):
                found.append({first: path.rpartition("/")[2]} | {c: r[c] or None for c in columns})
    return pa.Table.from_pylist(found)


def typed_sql(table: str, first: str) -> str:
    kinds = {"int": "CAST(CAST({0} AS DOUBLE) AS INTEGER)", "double": "CAST({0} AS DOUBLE)", "string": "{0}"}
    return f"SELECT {first}, " + ", ".join(f"{kinds[f.dataType.simpleString()].format(f.name)} AS {f.name}" for f in RAW_OCCURRENCE_SCHEMA.fields[1:]) + f" FROM {table}"
