"""Approximate answers with bounded memory: distinct counts, quantiles and heavy locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.functions.times import to_local, utc_instant
from jamlens.operators.quality import current_kept_occurrences
from jamlens.schemas import LOCAL_ZONE, LOCATION_COLUMNS
from jamlens.sinks.warehouse import materialize

DIRECTIONS = ("Northbound", "Southbound", "Eastbound", "Westbound")


def _location_complete() -> F.Column:
    cond = F.lit(True)
    for c in LOCATION_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def approx_daily_distinct_locations(occurrences: DataFrame, rsd: float = 0.01, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per local start date: a HyperLogLog++ estimate of distinct locations (relative
    standard deviation ``rsd``) and the exact number of rows used."""
    t = occurrences.withColumn("DateET", F.to_date(to_local(utc_instant("StartDate"), zone))).where(
        F.col("DateET").isNotNull())
    loc = F.when(_location_complete(), F.xxhash64(*LOCATION_COLUMNS))
    return t.groupBy("DateET").agg(
        F.approx_count_distinct(loc, rsd).cast("double").alias("distinct_locations"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_duration_quantiles(occurrences: DataFrame, labels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 duration per travel direction (rank error about 1/accuracy)."""
    base = current_kept_occurrences(occurrences, labels).where(
        F.col("Direction").isin(*DIRECTIONS) & F.col("MaxDurationMinutes").isNotNull())
    q = F.percentile_approx("MaxDurationMinutes", [0.5, 0.9, 0.99], accuracy)
    agg = base.groupBy("Direction").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("Direction", "rows", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def approx_heavy_locations(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Locations holding at least ``min_share`` of all occurrence rows, with their share.

    Counts come from one partially aggregated group-by over all rows (rows
    with a null name form their own groups and count only in the total), so
    the shares are exact and the raw rows are read once; the total is a
    one-row aggregate of those counts, broadcast to them.
    """
    grouped = materialize(occurrences.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    total = grouped.agg(F.sum("n").alias("total")).withColumn("_k", F.lit(0))
    per = grouped.where(_location_complete()).withColumn("_k", F.lit(0))
    return (per.join(F.broadcast(total), "_k")
            .withColumn("est_share", F.col("n") / F.col("total"))
            .where(F.col("est_share") >= min_share)
            .select(*LOCATION_COLUMNS, "est_share"))
