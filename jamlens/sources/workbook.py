"""Reading sheets of ``.xlsx`` workbooks without a spreadsheet library.

An ``.xlsx`` file is a ZIP of XML parts. Each executor opens its own workbooks
(``binaryFile`` rows) with ``mapInArrow`` and reads a sheet row by row with a pull
parser, so a sheet is never held as a whole. A file is read to its end once before
any of its rows counts: one that is cut off or damaged anywhere gives no rows but
one with the ``error``.

Columns are named by the header row. Header cells stored as day fractions
(0.2916... for 07:00) are named ``HH:00:00``; other numbers stay as their text, and
:func:`serial_date` reads a date serial.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamlens.schemas import HOURS

ROW_SCHEMA = "path string, sheet string, row_number int, cells map<string,string>, error string"
BATCH_ROWS = 2000


def _row_reader():
    """Build ``rows(content, sheets, header_row)``: (sheet, row number, {header: text}) of every data row."""

    def rows(content, wanted, header_row):
        import io
        import posixpath
        import re
        import xml.etree.ElementTree as ET
        import zipfile

        def elements(part, name):
            """The elements called ``name``, each dropped after its turn."""
            root = None
            for event, element in ET.iterparse(part, events=("start", "end")):
                if root is None:
                    root = element
                if event == "end" and element.tag.rpartition("}")[2] == name:
                    yield element
                    if name in ("row", "si"):
                        element.clear()
                        for parent in root.iter():  # rows lie in sheetData, strings in the root
                            if parent.tag.rpartition("}")[2] in ("sheetData", "sst"):
                                parent.clear()
                                break

        def texts(element):
            return "".join(t.text or "" for t in element.iter() if t.tag.rpartition("}")[2] == "t")

        def value(cell, shared):
            kind, parts = cell.get("t", "n"), {c.tag.rpartition("}")[2]: c for c in cell}
            if kind == "inlineStr":
                return texts(parts["is"]) if "is" in parts else None
            if "v" not in parts:
                return None
            text = parts["v"].text or ""
            return shared[int(text)] if kind == "s" else {"1": "TRUE", "0": "FALSE"}.get(text) if kind == "b" else text if text or kind == "str" else None

        def column(cell, before):
            letters = re.match("[A-Z]*", cell.get("r", "")).group()
            number = 0
            for letter in letters:
                number = number * 26 + ord(letter) - 64
            return number or before + 1

        def title(cell, text):
            if cell.get("t", "n") == "n" and 0 <= float(text) < 1:
                return f"{round(float(text) * 24) % 24:02d}:00:00"
            return text

        with zipfile.ZipFile(io.BytesIO(content)) as book:
            members = set(book.namelist())
            shared = []
            if "xl/sharedStrings.xml" in members:
                with book.open("xl/sharedStrings.xml") as part:
                    shared = [texts(s) for s in elements(part, "si")]
            with book.open("xl/_rels/workbook.xml.rels") as part:
                targets = {r.get("Id"): posixpath.normpath(posixpath.join("/xl", r.get("Target")))[1:] for r in elements(part, "Relationship")}
            with book.open("xl/workbook.xml") as part:
                sheets = [(s.get("name"), next(v for k, v in s.items() if k.endswith("}id"))) for s in elements(part, "sheet")]
            for name, link in sheets:
                if wanted and name not in wanted:
                    continue
                with book.open(targets[link]) as part:
                    titles, number = {}, 0
                    for row in elements(part, "row"):
                        number = int(row.get("r", number + 1))
                        found, at = {}, 0
                        for cell in row:
                            at = column(cell, at)
                            text = value(cell, shared)
                            if text is None:
                                continue
                            if number == header_row:
                                titles[at] = title(cell, text)
                            elif at in titles:
                                found.setdefault(titles[at], text)
                        if number > header_row and found:
                            yield name, number, found

    return rows


def read_sheet_rows(files: DataFrame, sheets: list[str] | None = None, header_row: int = 1) -> DataFrame:
    """Every data row of the named sheets (all sheets when None), its ``cells`` by header.

    Blank cells are missing from ``cells``, and rows without any value are left out. A file
    that can't be read to its end gives one row with its ``error`` and no others.
    """
    reader, wanted = _row_reader(), list(sheets or [])

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("row_number", pa.int32()),
                            ("cells", pa.map_(pa.string(), pa.string())), ("error", pa.string())])

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    for _ in reader(content or b"", wanted, header_row):
                        pass
                except Exception as exc:
                    yield packed([(path, None, None, None, f"{type(exc).__name__}: {exc}")])
                    continue
                rows = []
                for sheet, number, cells in reader(content, wanted, header_row):
                    rows.append((path, sheet, number, list(cells.items()), None))
                    if len(rows) == BATCH_ROWS:
                        yield packed(rows)
                        rows = []
                if rows:
                    yield packed(rows)

    return files.select("path", "content").mapInArrow(decode, ROW_SCHEMA)


def read_workbook_sheet(files: DataFrame, sheet: str, header_row: int = 1) -> DataFrame:
    """One row per data row of ``sheet`` in every readable workbook: ``path``, ``row_number`` and a
    text column per header cell."""
    rows = read_sheet_rows(files, [sheet], header_row).where("error is null")
    names = [r[0] for r in rows.select(F.explode(F.map_keys("cells"))).distinct().orderBy("col").collect()]
    return rows.select("path", "row_number", *[F.col("cells")[n].alias(n) for n in names])


def serial_date(value: Column | str) -> Column:
    """A spreadsheet date serial (days since 1899-12-30), or a date as text, as a date."""
    v = F.col(value) if isinstance(value, str) else value
    days = F.floor(v.try_cast("double")).cast("int")
    return F.coalesce(F.date_add(F.lit("1899-12-30").cast("date"), days), v.try_cast("date"))


def sheet_table(rows: DataFrame, date_column: str = "Date", text_columns: tuple[str, ...] = ("Location", "Direction")) -> DataFrame:
    """Rows of :func:`read_sheet_rows` in the layout the workbook backfill takes.

    ``path``, ``sheet``, ``row_number``, the date, the text columns, and ``h00`` to ``h23``
    as numbers; what a sheet lacks is null.
    """
    cell = F.col("cells")
    return rows.where("error is null").select(
        "path", "sheet", "row_number", serial_date(cell[date_column]).alias(date_column), *[cell[c].alias(c) for c in text_columns],
        *[cell[f"{h:02d}:00:00"].try_cast("double").alias(f"h{h:02d}") for h in HOURS])


def read_workbook(files: DataFrame, sheets: tuple[str, ...] = ("Data", "Count", "ImpactFactor"), **columns) -> DataFrame:
    """The named sheets of every readable workbook as one frame, laid out by :func:`sheet_table`."""
    return sheet_table(read_sheet_rows(files, list(sheets)), **columns)
