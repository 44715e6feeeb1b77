"""Records of CSV files, with every file read by as many tasks as it has pieces.

A piece of a quoted CSV may start anywhere, also inside a quoted field that holds line
breaks. What tells is the number of quotes before it: odd means inside. Each piece is
therefore read under both assumptions, keeping only where its first and last record
end, and a running sum of the quotes then says which one holds. Records that lie whole
in a piece are parsed there; those that reach over its end are joined from their parts.

Columns bind by each file's own header. The worker functions are shipped by value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamlens.sinks.warehouse import materialize
from jamlens.sources.files import file_path

#: Bytes of a piece; a file's header must fit into its first one.
PIECE_BYTES = 8_000_000


class CsvRecords(NamedTuple):
    """``rows``: path and text columns of every record; ``files``: path and header of every file."""

    rows: DataFrame
    files: DataFrame


def pieces_of_content(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Pieces (path, at, data) of files that are given as rows with their content."""
    last = F.floor((F.greatest(F.length("content"), F.lit(1)) - 1) / piece_bytes).cast("int")
    numbered = files.where("content is not null").select("path", "content", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    start = F.col("k") * piece_bytes
    return numbered.select("path", start.cast("long").alias("at"), F.substring("content", start + 1, F.lit(piece_bytes)).alias("data")).repartition("path", "at")


def pieces_of_files(spark: SparkSession, paths: Sequence[str], piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Pieces (path, at, data) of files of any size, read where Spark splits them."""

    def joined(batches: Iterator) -> Iterator:
        import pyarrow as pa

        key, at, held, size = None, 0, [], 0

        def piece():
            return pa.RecordBatch.from_pydict({"path": [key[0]], "at": [at], "data": [b"".join(held)]},
                                              schema=pa.schema([("path", pa.string()), ("at", pa.int64()), ("data", pa.binary())]))

        for batch in batches:
            for path, block, line in zip(*(c.to_pylist() for c in batch.columns)):
                if (path, block) != key or size >= piece_bytes:
                    if held:
                        yield piece()
                    at, held, size = (at + size if (path, block) == key else block), [], 0
                    key = (path, block)
                held += [line, b"\n"]
                size += len(line) + 1
        if held:
            yield piece()

    lines = spark.read.option("lineSep", "\n").text(list(paths))
    return (lines.select(file_path().alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
            .mapInArrow(joined, "path string, at long, data binary"))


_ENDS = "struct<first:int,last:int,head:binary,tail:binary>"


def _surveyed(batches: Iterator) -> Iterator:
    """Adds the number of quotes, the header of a file's first piece, and the record ends for a start outside and inside quotes."""
    import csv
    import io

    import numpy as np
    import pyarrow as pa

    ends = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("head", pa.binary()), ("tail", pa.binary())])
    for batch in batches:
        for row in range(batch.num_rows):
            at, data = batch.column(1)[row].as_py(), batch.column(2)[row].as_py()
            code = np.frombuffer(data, np.uint8)
            quotes = np.cumsum(code == 34, dtype=np.uint8) & 1
            breaks = np.flatnonzero(code == 10)
            found = []
            for inside in (0, 1):
                own = breaks[quotes[breaks] == inside] + 1
                first, last = (int(own[0]), int(own[-1])) if len(own) else (None, None)
                found.append({"first": first, "last": last, "head": data[:first], "tail": data[last or 0:]})
            header = None
            if at == 0:
                text = data[:found[0]["first"]].decode("utf-8-sig", "replace")
                header = next(csv.reader(io.StringIO(text, newline="")), [])
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(row, 1).columns, pa.array([int(quotes[-1]) if len(quotes) else 0], pa.int32()), pa.array([header], pa.list_(pa.string())),
                 *(pa.array([f], ends) for f in found)], names=["path", "at", "data", "quotes", "header", "outside", "inside"])


def _parser(columns: Sequence[str]):
    def run(batches: Iterator) -> Iterator:
        import csv
        import io

        import pyarrow as pa
        import pyarrow.csv as pc

        def parsed(header: list[str], skip: bool, data: bytes) -> tuple[int, list]:
            names = [n if n in columns and n not in header[:i] else f"#{i}" for i, n in enumerate(header)]
            try:
                table = pc.read_csv(
                    io.BytesIO(data), pc.ReadOptions(column_names=names, skip_rows_after_names=int(skip), use_threads=False), pc.ParseOptions(newlines_in_values=True),
                    pc.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), strings_can_be_null=True, null_values=[""]))
                return len(table), [table[c].combine_chunks() if c in names else pa.nulls(len(table), pa.string()) for c in columns]
            except pa.ArrowInvalid:  # lines with too few or too many fields, or damaged text
                rows = [r for r in csv.reader(io.StringIO(data.decode("utf-8", "replace"), newline="")) if r][int(skip):]
                cell = lambda row, i: row[i] or None if i < len(row) else None
                return len(rows), [pa.array([cell(r, names.index(c)) if c in names else None for r in rows], pa.string()) for c in columns]

        for batch in batches:
            for path, header, skip, data in zip(*(c.to_pylist() for c in batch.columns)):
                if header:
                    n, cells = parsed(header, skip, data)
                    cells = [c if isinstance(c, pa.Array) else pa.concat_arrays(c.chunks) for c in cells]
                    yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), *cells], names=["path", *columns])

    return run


def csv_records(pieces: DataFrame, columns: Sequence[str]) -> CsvRecords:
    """Every record of the files that ``pieces`` make up.

    Quoted fields may hold commas, line breaks and doubled quotes; a byte-order mark and
    either kind of line end are fine. Columns that a file lacks are null, its further
    columns are ignored, and empty fields are null; text isn't trimmed.
    """
    surveyed = materialize(pieces.select("path", "at", "data").mapInArrow(
        _surveyed, f"path string, at long, data binary, quotes int, header array<string>, outside {_ENDS}, inside {_ENDS}"))
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.when(F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 0, F.col("outside")).otherwise(F.col("inside"))
    marked = surveyed.select("path", "at", F.first("header", True).over(until).alias("header"), ends.alias("ends"), "quotes")
    marked = marked.select("path", "at", "header", "ends.*").withColumn("starts", F.col("last").isNotNull() | (F.col("at") == 0))
    marked = materialize(marked.withColumn("owner", F.last(F.when(F.col("starts"), F.col("at")), True).over(before)))

    begin = F.when(F.col("at") == 0, F.lit(0)).otherwise(F.col("first"))
    whole = (surveyed.select("path", "at", "data").join(marked.where("last is not null").select("path", "at", "header", "first", "last"), ["path", "at"])
             .select("path", "header", (F.col("at") == 0).alias("skip"), F.substring("data", begin + 1, F.col("last") - begin).alias("data")))
    tails = marked.where("starts").select("path", F.col("at").alias("owner"), "at", "header", F.col("tail").alias("part"), F.col("last").isNull().alias("skip"))
    heads = marked.where("at > 0").select("path", "owner", "at", "header", F.col("head").alias("part"), F.lit(False).alias("skip"))
    joined = tails.unionByName(heads).groupBy("path", "owner").agg(
        F.first("header").alias("header"), F.max("skip").alias("skip"), F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"))
    joined = joined.select("path", "header", "skip", F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["part"])).alias("data"))
    rows = whole.unionByName(joined).where(F.length("data") > 0)
    schema = "path string, " + ", ".join(f"`{c}` string" for c in columns)
    return CsvRecords(rows.mapInArrow(_parser(columns), schema), marked.where("at = 0").select("path", "header"))
