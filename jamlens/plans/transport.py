"""Staging wide rows as CSV, loading staged files, JSON transport and the workbook backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.operators import labels as lab
from jamlens.operators import occurrences as occ
from jamlens.operators import transport as tp
from jamlens.operators.reshape import hours_to_long, rename_hour_headers
from jamlens.plans import tables
from jamlens.schemas import HOURS, WIDE_SCHEMA
from jamlens.sinks import fact as fact_store
from jamlens.sinks.warehouse import append_table, materialize, path_exists, publication, replace_table, run_folder, warehouse_root
from jamlens.sources.files import list_files
from jamlens.sources.workbook import read_sheet_rows, sheet_table


def stage_wide_csv(occurrences: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Write each report's wide rows to its own CSV file; return what was staged.

    Returned rows: report stem, Id and the local times as written, with offset.
    """
    staged = tp.stage_rows(lab.drop_labelled_duplicates(occurrences, labels))
    tp.write_staged_csv(staged, folder)
    return tp.read_staged_csv(occurrences.sparkSession, folder).select("report", "Id", "StartDateET", "EndDateET")


def stage_wide_csv_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage the kept wide rows as one CSV per report in a new folder; return what was staged."""
    folder = run_folder(spark, "staged-wide-csv", warehouse)
    return stage_wide_csv(tables.occurrences(spark, tables_dir), tables.duplicate_labels(spark, tables_dir), folder)


def load_staged_wide_csv(spark: SparkSession, staged_folder: str, fact_path: str,
                         ledger_path: str | None = None) -> DataFrame:
    """Append the conformed rows of every staged file not loaded before; return the rows appended.

    Loaded files are marked in a ledger table (``<fact>.loaded_files`` unless
    given): later runs skip them. Each file is also its own load, keyed by its
    path, so even a file loaded again after a lost ledger write replaces its
    rows instead of adding them twice.
    """
    ledger = ledger_path or f"{fact_path.rstrip('/')}.loaded_files"
    listed = list_files(spark, staged_folder, ".csv")
    done: set[str] = set()
    if path_exists(spark, ledger):
        done = {r.path for r in spark.read.parquet(ledger).select("path").collect()}
    new = [p for p in listed if p not in done]
    if not new:
        return spark.createDataFrame([], WIDE_SCHEMA)
    raw = tp.read_staged_csv(spark, staged_folder, new)
    rows = tp.parse_staged(raw).withColumn(fact_store.LOAD_ID, fact_store.load_id_of("source_file", "csv"))
    conformed = rows.transform(occ.conform, (fact_store.LOAD_ID,))
    load_ids = spark.createDataFrame([(p,) for p in new], "path string").select(fact_store.load_id_of("path", "csv").alias(fact_store.LOAD_ID))
    fact_store.write_loads(conformed, fact_path, load_ids)
    marks = spark.createDataFrame([(p,) for p in new], "path string").withColumn("loaded_at", F.current_timestamp())
    append_table(marks, ledger)
    return fact_store.read_loads(spark, fact_path, load_ids)


def wide_to_json_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wide fact row as one JSON record."""
    return tp.wide_to_json_records(tables.bottlenecks_wide(spark, tables_dir))


def load_json_records(batches: DataFrame, damaged_path: str) -> DataFrame:
    """Typed fact rows of every readable JSON record; the others are listed at ``damaged_path`` with their problem."""
    read = materialize(tp.sort_json_records(batches))
    replace_table(read.where("problem is not null").select("problem", "text"), damaged_path)
    return read.where("problem is null").select(*WIDE_SCHEMA.names)


def workbook_backfill(workbook: DataFrame, root: str) -> DataFrame:
    """Load the legacy workbook's sheets into four tables; return the long Data table.

    Tables (replaced whole, in one step): ``legacy_data`` (wide), ``legacy_data_long``,
    ``legacy_count_long`` (value ``Count``) and ``legacy_impact_long`` (value
    ``ImpactFactor``). Hour headers ``h00``..``h23`` become ``0``..``23``.
    """
    with publication(workbook.sparkSession) as put:
        return put_workbook(workbook, root, put)


def put_workbook(workbook: DataFrame, root: str, put: Callable[..., DataFrame]) -> DataFrame:
    """Write the four tables of :func:`workbook_backfill` with ``put``; return the long Data table."""
    renamed = rename_hour_headers(workbook)
    hours = [str(h) for h in HOURS]
    ids = [c for c in renamed.columns if c not in (*hours, "sheet")]
    sheet = lambda name: renamed.where(F.col("sheet") == name).drop("sheet")
    data = put(sheet("Data"), f"{root}/legacy_data")
    put(hours_to_long(sheet("Count"), hours, "Count", ids), f"{root}/legacy_count_long")
    put(hours_to_long(sheet("ImpactFactor"), hours, "ImpactFactor", ids), f"{root}/legacy_impact_long")
    return put(hours_to_long(data, hours, "ImpactFactor", ids), f"{root}/legacy_data_long")


def workbook_backfill_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the legacy workbook into its four tables; return the long Data table."""
    out = workbook_backfill(tables.legacy_workbook(spark, tables_dir), warehouse_root(spark, warehouse))
    return out.select("row_number", "Date", "Location", "Direction", "Hour", "ImpactFactor")


def load_workbook_files(files: DataFrame, root: str) -> DataFrame:
    """Load the sheets of every readable workbook file into the four tables of the backfill.

    Files that can't be read are listed in ``skipped_workbooks`` with the reason. All five
    tables are replaced in one step. Returns the long Data table.
    """
    rows = materialize(read_sheet_rows(files, ["Data", "Count", "ImpactFactor"]))
    with publication(files.sparkSession) as put:
        put(rows.where("error is not null").select("path", F.col("error").alias("reason")), f"{root}/skipped_workbooks")
        return put_workbook(sheet_table(rows), root, put)


def load_workbook_files_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load all workbook files into their four tables; return the long Data table."""
    out = load_workbook_files(tables.landed_files(spark, tables_dir, "workbooks"), f"{warehouse_root(spark, warehouse)}/workbook_files")
    return out.select("path", "row_number", "Date", "Location", "Direction", "Hour", "ImpactFactor")


# Reference SQL (DuckDB) stating what the jobs above return.
WORKBOOK_LONG_DATA_SQL = " UNION ALL ".join(
    f"SELECT row_number, Date, Location, Direction, {h} AS Hour, h{h:02d} AS ImpactFactor "
    f"FROM legacy_workbook WHERE sheet = 'Data'" for h in HOURS)


def _staged_sql() -> str:
    from jamlens.plans import sqltext
    from jamlens.plans.facts import KEPT_OCCURRENCES_SQL

    def text(local: str, utc: str) -> str:
        hours = f"((epoch_us({local}) - epoch_us({utc})) // 3600000000)"
        frac = f"(epoch_us({local}) % 1000000)"
        return (f"CASE WHEN {local} IS NULL THEN NULL ELSE strftime({local}, '%Y-%m-%d %H:%M:%S') "
                f"|| CASE WHEN {frac} <> 0 THEN '.' || lpad(CAST({frac} AS VARCHAR), 6, '0') ELSE '' END "
                f"|| CASE WHEN {hours} < 0 THEN '-' ELSE '+' END || lpad(CAST(abs({hours}) AS VARCHAR), 2, '0') "
                f"|| ':00' END")

    su, eu = sqltext.utc_sql("StartDate"), sqltext.utc_sql("EndDate")
    sl, el = sqltext.local_sql(su), sqltext.local_sql(eu)
    return (f"SELECT regexp_replace(report_file, '\\.zip$', '') AS report, Id, {text(sl, su)} AS StartDateET, "
            f"{text(el, eu)} AS EndDateET FROM ({KEPT_OCCURRENCES_SQL}) k")


STAGED_ROWS_SQL = _staged_sql()
