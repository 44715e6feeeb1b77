"""Jobs that summarise the wide fact by local date and clock hour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jamlens.operators import reshape
from jamlens.operators import summaries as summ
from jamlens.plans import tables
from jamlens.sinks.warehouse import current_path, publication, read_current, replace_table, warehouse_root

COUNT_TABLE = "hourly_counts"
IMPACT_TABLE = "hourly_impact"


def refresh_summaries(fact: DataFrame, counts_path: str, impact_path: str) -> DataFrame:
    """Rebuild both summary tables from the whole fact, replacing each only when complete.

    Both tables come from one aggregation, so the fact is scanned once.
    """
    return publish_summaries(summ.summaries_long(fact), counts_path, impact_path)


def publish_summaries(long: DataFrame, counts_path: str, impact_path: str) -> DataFrame:
    """Write the joined summaries and both tables cut from them; readers see all three change in one step."""
    with publication(long.sparkSession) as put:
        return put_summaries(long, counts_path, impact_path, put)


def put_summaries(long: DataFrame, counts_path: str, impact_path: str, put: Callable[..., DataFrame]) -> DataFrame:
    """Write the joined summaries with ``put``, then both tables from that copy; returns the copy."""
    combined = put(long, counts_path + ".combined")
    put(summ.count_table(combined), counts_path)
    put(summ.impact_table(combined), impact_path)
    return combined


def refresh_summaries_for_dates(fact: DataFrame, new_rows: DataFrame, counts_path: str,
                                impact_path: str) -> DataFrame:
    """Bring both summary tables up to date after ``new_rows`` were added to ``fact``.

    Only the local dates the new rows touch are recomputed, from the fact rows
    of those dates: a range filter on ``StartDateET`` reaches the Parquet scan
    (row groups of other weeks are skipped) and a semi join keeps the exact
    dates. Other dates keep their summary rows. Falls back to a full rebuild
    when no summary exists yet.
    """
    import datetime as _dt

    from pyspark.sql import functions as F

    from jamlens.operators.dimensions import is_small

    spark = fact.sparkSession
    combined_path = counts_path + ".combined"
    if current_path(spark, combined_path) is None:
        return refresh_summaries(fact, counts_path, impact_path)
    touched = summ.local_date(new_rows).select("DateET").where(F.col("DateET").isNotNull()).distinct()
    lo, hi = touched.agg(F.min("DateET"), F.max("DateET")).first()
    if is_small(touched):
        touched = F.broadcast(touched)
    if lo is None:
        return read_current(spark, combined_path)
    start = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
    stop = F.lit(f"{(hi + _dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    window = fact.where((F.col("StartDateET") >= start) & (F.col("StartDateET") < stop))
    window = summ.local_date(window).join(touched, "DateET", "left_semi").drop("DateET")
    fresh = summ.summaries_long(window)
    kept = read_current(spark, combined_path).join(touched, "DateET", "left_anti")
    return publish_summaries(kept.unionByName(fresh), counts_path, impact_path)


def daily_hour_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per local date: rows booking non-zero impact in each hour."""
    return summ.daily_hour_counts(tables.bottlenecks_wide(spark, tables_dir))


def daily_hour_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per local date: impact booked to each hour."""
    return summ.daily_hour_impact(tables.bottlenecks_wide(spark, tables_dir))


def hourly_counts_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the hourly count table with the date x hour counts of the fact and return it."""
    path = f"{warehouse_root(spark, warehouse)}/{COUNT_TABLE}"
    return replace_table(summ.hourly_counts(tables.bottlenecks_wide(spark, tables_dir)), path)


def hourly_impact_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the hourly impact table with the date x hour impact of the fact and return it."""
    path = f"{warehouse_root(spark, warehouse)}/{IMPACT_TABLE}"
    return replace_table(summ.hourly_impact(tables.bottlenecks_wide(spark, tables_dir)), path)


def hourly_impact_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly impact summary as a lazy plan, without writing it."""
    return summ.hourly_impact(tables.bottlenecks_wide(spark, tables_dir))


def refresh_summaries_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild both summary tables from the whole fact; return them joined by date and hour."""
    root = warehouse_root(spark, warehouse)
    return refresh_summaries(tables.bottlenecks_wide(spark, tables_dir),
                             f"{root}/{COUNT_TABLE}", f"{root}/{IMPACT_TABLE}")


def occurrence_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide fact as 24 rows per fact row, one per local clock hour."""
    return reshape.occurrence_hours(tables.bottlenecks_wide(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return.
def _daily_sql(kind: str) -> str:
    if kind == "count":
        cols = ", ".join(f"CAST(count(*) FILTER (WHERE Hour{h} IS NOT NULL AND Hour{h} <> 0) AS INTEGER) AS \"{h}\""
                         for h in range(24))
    else:
        cols = ", ".join(f"sum(coalesce(Hour{h}, 0.0)) AS \"{h}\"" for h in range(24))
    return f"SELECT CAST(StartDateET AS DATE) AS DateET, {cols} FROM bottlenecks_wide GROUP BY 1"


DAILY_HOUR_COUNTS_SQL = _daily_sql("count")
DAILY_HOUR_IMPACT_SQL = _daily_sql("impact")
_HOURS_LONG = " UNION ALL ".join(
    f"SELECT DateET, {h} AS Hour, c.\"{h}\" AS Count, i.\"{h}\" AS ImpactFactor FROM c JOIN i USING (DateET)"
    for h in range(24)
)
SUMMARIES_SQL = f"""
WITH c AS ({DAILY_HOUR_COUNTS_SQL}), i AS ({DAILY_HOUR_IMPACT_SQL}), l AS ({_HOURS_LONG})
SELECT DateET, Hour, CAST(sum(Count) OVER (PARTITION BY DateET) AS INTEGER) AS TotalCount, Count,
       sum(ImpactFactor) OVER (PARTITION BY DateET) AS TotalImpactFactor, ImpactFactor FROM l"""
HOURLY_COUNTS_SQL = f"SELECT DateET, TotalCount, Hour, Count FROM ({SUMMARIES_SQL}) s"
HOURLY_IMPACT_SQL = f"SELECT DateET, TotalImpactFactor, Hour, ImpactFactor FROM ({SUMMARIES_SQL}) s"
OCCURRENCE_HOURS_SQL = " UNION ALL ".join(
    f"SELECT Id, StartDateUTC, StartDateET, TotalImpactFactor, {h} AS Hour, Hour{h} AS ImpactFactor FROM bottlenecks_wide"
    for h in range(24)
)
