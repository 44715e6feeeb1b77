"""CSV readers that bind by header, and the workbook reader on a workbook built by the test."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from jamlens.operators.reshape import rename_hour_headers
from jamlens.sinks.warehouse import read_current
from jamlens.sources import files as fl
from jamlens.sources import workbook as wb


def test_label_files_with_different_layouts_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="labels-")
    # Made-up review files: the second has its columns in another order.
    with open(os.path.join(folder, "STATEWIDE BN Occurrences 2024-01-02 b1.csv"), "w") as fh:
        fh.write(',Id,Direction,FromIntersectionName,label\n0,a,Northbound,"Main St, Exit 4",No\n1,b,Southbound,X,Yes\n')
    with open(os.path.join(folder, "STATEWIDE BN Occurrences 2024-01-03 b1.csv"), "w") as fh:
        fh.write(',label,Id,Direction\n0,Yes,c,Eastbound\n1,No ,d,Westbound\n')
    got = {r.Id: r for r in fl.read_label_csvs(spark, folder).collect()}
    assert got["a"].label == "No" and got["a"].FromIntersectionName == "Main St, Exit 4"
    assert got["c"].label == "Yes" and got["c"].Direction == "Eastbound"
    assert got["d"].label == "No " and got["d"].row_index == 1
    assert got["c"].label_file == "STATEWIDE BN Occurrences 2024-01-03 b1.csv"


def test_occurrence_csv_types_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="occ-csv-")
    path = os.path.join(folder, "BottleneckOccurrences.csv")
    with open(path, "w") as fh:
        fh.write("Id,StartDate,MaxDurationMinutes,MaxLengthMiles,FromIntersectionName\n"
                 'x,2024-01-10T13:10:00.000Z,30,2.5,"A St, Exit 1"\n')
    r = fl.read_occurrence_csv(spark, path).first()
    assert (r.Id, r.MaxDurationMinutes, r.MaxLengthMiles, r.FromIntersectionName) == ("x", 30, 2.5, "A St, Exit 1")
    assert r.BottleneckSummaryIndex is None


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    shared: list[str] = []

    def cell(ref, v):
        if isinstance(v, str):
            if v not in shared:
                shared.append(v)
            return f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    def col(i):
        s = ""
        i += 1
        while i:
            i, rem = divmod(i - 1, 26)
            s = chr(65 + rem) + s
        return s

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {}
    entries, rels = [], []
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = "".join(
            f'<row r="{r + 1}">' + "".join(cell(f"{col(c)}{r + 1}", v) for c, v in enumerate(row) if v is not None)
            + "</row>" for r, row in enumerate(rows))
        parts[f"xl/worksheets/sheet{n}.xml"] = f'<worksheet xmlns="{main}"><sheetData>{xml_rows}</sheetData></worksheet>'
        entries.append(f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>')
        rels.append(f'<Relationship Id="rId{n}" Type="{rel}/worksheet" Target="worksheets/sheet{n}.xml"/>')
    parts["xl/workbook.xml"] = f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{"".join(entries)}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(rels) + "</Relationships>")
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in parts.items():
            zf.writestr(k, v)
    return buf.getvalue()


def test_workbook_sheet_with_day_fraction_hour_headers(spark):
    header = ["Date", "Location"] + [h / 24 for h in range(24)]
    data = [[45306, "Main St"] + [float(h) for h in range(24)], [45307, "Oak Ave"] + [0.0] * 23 + [None]]
    content = _xlsx({"Data": [header] + data, "Count": [["Date"], [45306]]})
    files = spark.createDataFrame([("book.xlsx", bytearray(content))], "path string, content binary")
    sheet = wb.read_workbook_sheet(files, "Data")
    sheet = rename_hour_headers(sheet)
    rows = {r.Location: r for r in sheet.withColumn("Date", wb.serial_date("Date")).collect()}
    assert rows["Main St"].Date == dt.date(2024, 1, 15)
    assert float(rows["Main St"]["7"]) == 7.0 and rows["Oak Ave"]["23"] is None
    assert set(str(h) for h in range(24)) <= set(sheet.columns)
    assert sheet.where(F.col("row_number") == 2).count() == 1


def test_workbook_file_to_backfill_tables(spark):
    from jamlens.plans.transport import workbook_backfill

    header = ["Date", "Location", "Direction"] + [h / 24 for h in range(24)]
    data = [[45306, "Main St", "Northbound"] + [float(h) for h in range(24)]]
    count = [["Date", "Location"] + [h / 24 for h in range(24)], [45306, "Main St"] + [1.0] * 24]
    impact = [["Date", "Location"] + [h / 24 for h in range(24)], [45306, "Main St"] + [2.5] * 24]
    content = _xlsx({"Data": [header] + data, "Count": count, "ImpactFactor": impact})
    files = spark.createDataFrame([("legacy.xlsx", bytearray(content))], "path string, content binary")
    rows = wb.read_workbook(files)
    root = tempfile.mkdtemp(prefix="backfill-")
    long = workbook_backfill(rows.drop("path"), root)
    got = {r.Hour: r.ImpactFactor for r in long.collect()}
    assert got == {h: float(h) for h in range(24)}
    counts = read_current(spark, f"{root}/legacy_count_long")
    assert counts.count() == 24 and {r.Count for r in counts.collect()} == {1.0}
    assert read_current(spark, f"{root}/legacy_data").first().Date == dt.date(2024, 1, 15)


def test_read_table_by_path_and_by_name(spark, odd):
    path = os.path.join(odd, "corridors.parquet")
    by_path = fl.read_table(spark, path)
    spark.read.parquet(path).createOrReplaceTempView("corridors_view")
    by_name = fl.read_table(spark, "corridors_view", fmt="table")
    assert sorted(by_path.collect()) == sorted(by_name.collect())
    assert by_path.count() > 0


def test_workbook_files_load_without_the_damaged_ones(spark):
    from jamlens.plans.transport import load_workbook_files

    fractions, labels = [h / 24 for h in range(24)], [f"{h:02d}:00:00" for h in range(24)]
    row = [45306, "A, \"B\"", None] + [float(h) for h in range(23)]  # the last hour is blank
    first = _xlsx({"Data": [["Date", "Location", "Direction"] + fractions, row], "Count": [["Date"] + fractions, [45306] + [1] * 24],
                   "ImpactFactor": [["Date"] + fractions, [45306] + [2.5] * 24]})
    second = _xlsx({"Notes": [["kept by hand"]], "ImpactFactor": [["Date"] + labels, [45307] + [3] * 24],
                    "Data": [["Direction", "Date"] + labels, ["Northbound", 45307] + [0] * 24, [None, 45308] + [7] * 24]})
    damaged = bytearray(first)
    damaged[len(damaged) // 3] ^= 255
    files = [("a.xlsx", bytearray(first)), ("b.xlsx", bytearray(second)), ("cut.xlsx", bytearray(first[:900])), ("damaged.xlsx", damaged), ("null.xlsx", None)]
    root = tempfile.mkdtemp(prefix="workbooks-")
    long = load_workbook_files(spark.createDataFrame(files, "path string, content binary"), root).collect()
    assert len(long) == 3 * 24 and {r["path"] for r in long} == {"a.xlsx", "b.xlsx"}
    a = {r["Hour"]: r for r in long if r["path"] == "a.xlsx"}
    assert (a[7]["Date"], a[7]["Location"], a[7]["Direction"], a[7]["ImpactFactor"], a[23]["ImpactFactor"]) == (dt.date(2024, 1, 15), 'A, "B"', None, 7.0, None)
    assert {(r["row_number"], r["ImpactFactor"]) for r in long if r["path"] == "b.xlsx"} == {(2, 0.0), (3, 7.0)}
    assert {r["path"] for r in read_current(spark, f"{root}/skipped_workbooks").collect()} == {"cut.xlsx", "damaged.xlsx", "null.xlsx"}
    assert read_current(spark, f"{root}/legacy_count_long").count() == 24 and read_current(spark, f"{root}/legacy_impact_long").count() == 48
    assert read_current(spark, f"{root}/legacy_data").count() == 3
