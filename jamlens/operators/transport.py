"""Moving wide fact rows between stores: staged CSV files and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from jamlens.functions.times import strip_offset, wall_text, with_offset_text
from jamlens.operators import occurrences as occ
from jamlens.schemas import WIDE_COLUMNS, WIDE_SCHEMA
from jamlens.sources.files import list_files, read_csv_by_header

LOCAL_TIME_COLUMNS = ("StartDateET", "EndDateET")
UTC_TIME_COLUMNS = ("StartDateUTC", "EndDateUTC")


def report_stem(report_file) -> F.Column:
    """Archive name without its ``.zip`` ending."""
    c = F.col(report_file) if isinstance(report_file, str) else report_file
    return F.regexp_replace(c, r"\.zip$", "")


def staged_text(wide: DataFrame) -> DataFrame:
    """Wide rows with local times as text carrying their UTC offset (``...-05:00``).

    UTC times become ``yyyy-MM-dd HH:mm:ss`` text; other columns are unchanged.
    The offset is the difference between local and UTC wall time, so it is
    right on both sides of a clock change.
    """
    start_utc_exact = F.col("_start_utc")
    end_utc_exact = F.col("_end_utc")
    return wide.withColumns({
        "StartDateET": with_offset_text("StartDateET", start_utc_exact),
        "EndDateET": with_offset_text("EndDateET", end_utc_exact),
        "StartDateUTC": wall_text("StartDateUTC"),
        "EndDateUTC": wall_text("EndDateUTC"),
    }).drop("_start_utc", "_end_utc")


def stage_rows(occurrences_kept: DataFrame) -> DataFrame:
    """Kept raw rows to staged text rows: ``report`` stem plus the 46 columns as staged."""
    from jamlens.functions.times import utc_instant

    wide = occurrences_kept.withColumns({"_start_utc": utc_instant("StartDate"), "_end_utc": utc_instant("EndDate")})
    wide = wide.transform(occ.enrich).select(report_stem("report_file").alias("report"), *WIDE_COLUMNS,
                                             "_start_utc", "_end_utc")
    return staged_text(wide)


def write_staged_csv(staged: DataFrame, folder: str) -> str:
    """One CSV file per report, ``<folder>/<stem>.csv``, with a header and no index.

    Rows are hash-partitioned by report first so each report is written by one
    task into one file; the files are then renamed to their stems (a metadata
    operation per report) and the writer's scratch folder is removed.
    """
    import re
    import uuid

    from jamlens.sinks.warehouse import list_paths, remove_own_folder, rename

    spark = staged.sparkSession
    scratch = f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex[:12]}"
    (staged.repartition("report").write.partitionBy("report")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(scratch))
    for path in list_paths(spark, scratch):
        m = re.search(r"/report=([^/]+)/part-[^/]*\.csv$", path)
        if not m:
            continue
        stem = re.sub(r"%([0-9A-Fa-f]{2})", lambda x: chr(int(x.group(1), 16)), m.group(1))
        rename(spark, path, f"{folder.rstrip('/')}/{stem}.csv")
    remove_own_folder(spark, scratch)
    return folder


def read_staged_csv(spark, folder: str, files: list[str] | None = None) -> DataFrame:
    """Read staged CSV files (all of ``folder``, or just ``files``) as text, binding
    columns by their header names; ``report`` is the file's stem."""
    raw = read_csv_by_header(spark, list_files(spark, folder) if files is None else files)
    return raw.withColumn("report", F.regexp_replace(F.element_at(F.split("source_file", "/"), -1), r"\.csv$", ""))


def parse_staged(raw: DataFrame) -> DataFrame:
    """Staged text to typed wide rows: offsets stripped, wall-clock time kept unshifted."""
    cols = []
    for field in WIDE_SCHEMA.fields:
        name = field.name
        if name not in raw.columns:
            c = F.lit(None).cast(field.dataType)
        elif name in LOCAL_TIME_COLUMNS:
            c = strip_offset(F.col(name))
        elif isinstance(field.dataType, TimestampNTZType):
            c = F.col(name).try_cast("timestamp_ntz")
        else:
            c = F.col(name).try_cast(field.dataType)
        cols.append(c.alias(name))
    extra = [c for c in ("report", "source_file") if c in raw.columns]
    return raw.select(*cols, *extra)


def json_ready(wide: DataFrame) -> DataFrame:
    """Timestamps as ``yyyy-MM-ddTHH:mm:ss`` text (``.ffffff`` only when non-zero); rest unchanged."""
    return wide.withColumns({c: wall_text(c, "T") for c, t in zip(WIDE_SCHEMA.names, WIDE_SCHEMA.fields)
                             if isinstance(t.dataType, TimestampNTZType)})


def wide_to_json_records(wide: DataFrame) -> DataFrame:
    """One JSON object per row with all 46 keys; nulls kept as JSON null."""
    ready = json_ready(wide.select(*WIDE_COLUMNS))
    return ready.select("Id", F.to_json(F.struct(*WIDE_COLUMNS), {"ignoreNullFields": "false"}).alias("record"))


def _json_schema() -> StructType:
    fields = []
    for f in WIDE_SCHEMA.fields:
        t = f.dataType
        if isinstance(t, TimestampNTZType):
            t = StringType()
        fields.append(StructField(f.name, t))
    return StructType(fields)


def json_records_to_wide(batches: DataFrame, column: str = "batch") -> DataFrame:
    """Parse JSON array texts of wide records into typed, conformed fact rows.

    Values bind by key; unknown keys are ignored and missing keys are null. A
    text that isn't a whole JSON array of records makes the job fail, so that no
    record is lost unseen.
    """
    parsed = batches.select(F.explode(F.from_json(F.col(column), ArrayType(_json_schema()), {"mode": "FAILFAST"})).alias("r"))
    cols = []
    for f in WIDE_SCHEMA.fields:
        c = F.col(f"r.{f.name}")
        if isinstance(f.dataType, TimestampNTZType):
            c = c.try_cast("timestamp_ntz")
        elif isinstance(f.dataType, (IntegerType, DoubleType)):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return parsed.select(*cols).transform(occ.conform)


def sort_json_records(batches: DataFrame, column: str = "batch") -> DataFrame:
    """Parse JSON array texts record by record: typed, conformed fact rows, and what can't be read.

    Rows have the 46 fact columns and ``problem``, null for a good record. Otherwise it
    is ``not a JSON array``, ``not a record`` or ``unreadable <keys>``, the fact columns
    are null, and ``text`` holds the record or, for the first, the whole text. A null text
    has no records. Values bind by key; unknown keys are ignored and missing keys are null.
    """
    read = batches.where(F.col(column).isNotNull()).select(F.col(column).alias("text"), F.from_json(column, "array<variant>").alias("records"))
    records = read.select(F.when(F.col("records").isNull(), F.col("text")).alias("text"), F.explode_outer("records").alias("record"), F.col("records").isNull().alias("whole"))
    records = records.where("whole or record is not null")
    kinds = {f.name: f.dataType for f in WIDE_SCHEMA.fields}

    def value(name: str) -> Column:
        text = isinstance(kinds[name], (StringType, TimestampNTZType))
        got = F.try_variant_get("record", f"$.{name}", "string" if text else kinds[name].simpleString())
        return got.try_cast("timestamp_ntz") if isinstance(kinds[name], TimestampNTZType) else got

    given = {c: F.try_variant_get("record", f"$.{c}", "string").isNotNull() for c in WIDE_COLUMNS}
    is_record = F.schema_of_variant("record").startswith("OBJECT")
    bad = F.concat_ws(", ", *[F.when(given[c] & F.col(f"`{c}`").isNull(), F.lit(c)) for c in WIDE_COLUMNS])
    typed = records.select("*", is_record.alias("is_record"), *[value(c).alias(c) for c in WIDE_COLUMNS])
    problem = F.when(F.col("whole"), F.lit("not a JSON array")).when(~F.col("is_record"), F.lit("not a record")).when(bad != "", F.concat(F.lit("unreadable "), bad))
    judged = typed.withColumn("problem", problem)
    good = F.col("problem").isNull()
    text = F.when(~good, F.coalesce("text", F.to_json("record")))
    return judged.select(*[F.when(good, F.col(c)).alias(c) for c in WIDE_COLUMNS], "problem", text.alias("text")).transform(occ.conform, ("problem", "text"))
