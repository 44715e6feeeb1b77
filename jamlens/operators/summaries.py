"""Date-by-hour summaries of the wide fact.

Each summary is one hash aggregation keyed by the local start date (plus any
extra keys, such as a corridor): partial aggregates are built map-side, so
the single exchange carries one row per key and task, however skewed the
dates are. The long form is produced after the aggregation by ``stack``,
which keeps 24 rows per date, zeros included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamlens.schemas import HOUR_COLUMNS, HOURS


def local_date(df: DataFrame, source: str = "StartDateET") -> DataFrame:
    """Add ``DateET``: the calendar date of the local start time."""
    return df.withColumn("DateET", F.to_date(F.col(source)))


def _booked(c: str) -> Column:
    """Hour value counted as booked: non-null and not zero."""
    return F.col(c).isNotNull() & (F.col(c) != 0)


def _dated(fact: DataFrame) -> DataFrame:
    """Rows with their local date; rows without a readable start belong to no date."""
    return local_date(fact).where(F.col("DateET").isNotNull())


def hour_aggregates(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per date (and keys): ``c<h>`` rows booking hour h and ``v<h>`` summed hour h.

    One aggregation serves both the count and the impact summary.
    """
    aggs = []
    for h, c in zip(HOURS, HOUR_COLUMNS):
        aggs.append(F.count_if(_booked(c)).cast("int").alias(f"c{h}"))
        aggs.append(F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(f"v{h}"))
    return _dated(fact).groupBy(*keys, "DateET").agg(*aggs)


def _stack(df: DataFrame, prefix: str, value: str, keys: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"{h}, `{prefix}{h}`" for h in HOURS)
    return df.selectExpr(*[f"`{k}`" for k in keys], f"stack(24, {pairs}) as (Hour, {value})")


def daily_hour_counts(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One wide row per date: column ``h`` counts rows booking non-zero hour h."""
    agg = _dated(fact).groupBy(*keys, "DateET").agg(
        *[F.count_if(_booked(c)).cast("int").alias(str(h)) for h, c in zip(HOURS, HOUR_COLUMNS)]
    )
    return agg


def daily_hour_impact(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One wide row per date: column ``h`` sums hour h, null counting as 0."""
    return _dated(fact).groupBy(*keys, "DateET").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(str(h)) for h, c in zip(HOURS, HOUR_COLUMNS)]
    )


def day_total(prefix: str, hours: Sequence[int] = HOURS, integral: bool = False) -> Column:
    """Sum of the 24 per-hour aggregate columns of a row, hour 0 to 23."""
    total = F.col(f"`{prefix}{hours[0]}`")
    for h in hours[1:]:
        total = total + F.col(f"`{prefix}{h}`")
    return total.cast("int") if integral else total


def summaries_long(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Both summaries in long form from one aggregation.

    Columns: keys, DateET, Hour, TotalCount, Count, TotalImpactFactor, ImpactFactor.
    """
    agg = hour_aggregates(fact, keys)
    agg = agg.withColumns({"TotalCount": day_total("c", integral=True), "TotalImpactFactor": day_total("v")})
    pairs = ", ".join(f"{h}, `c{h}`, `v{h}`" for h in HOURS)
    return agg.selectExpr(
        *[f"`{k}`" for k in keys], "DateET", "TotalCount", "TotalImpactFactor",
        f"stack(24, {pairs}) as (Hour, Count, ImpactFactor)",
    ).select(*keys, "DateET", "Hour", "TotalCount", "Count", "TotalImpactFactor", "ImpactFactor")


def hourly_counts(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Date x hour counts of rows booking non-zero impact, with the day's total on each row."""
    wide = daily_hour_counts(fact, keys).withColumn("TotalCount", day_total("", integral=True))
    long = _stack(wide.withColumnsRenamed({str(h): f"c{h}" for h in HOURS}), "c", "Count",
                  [*keys, "DateET", "TotalCount"])
    return long.select(*keys, "DateET", "TotalCount", "Hour", "Count")


def hourly_impact(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Date x hour impact booked to each local clock hour, with the day's total on each row."""
    wide = daily_hour_impact(fact, keys).withColumn("TotalImpactFactor", day_total(""))
    long = _stack(wide.withColumnsRenamed({str(h): f"v{h}" for h in HOURS}), "v", "ImpactFactor",
                  [*keys, "DateET", "TotalImpactFactor"])
    return long.select(*keys, "DateET", "TotalImpactFactor", "Hour", "ImpactFactor")


def count_table(summary: DataFrame) -> DataFrame:
    """The count summary's warehouse columns from :func:`summaries_long`."""
    return summary.select("DateET", "TotalCount", "Hour", "Count")


def impact_table(summary: DataFrame) -> DataFrame:
    """The impact summary's warehouse columns from :func:`summaries_long`."""
    return summary.select("DateET", "TotalImpactFactor", "Hour", "ImpactFactor")


def with_day_total(long: DataFrame, value: str, total: str, keys: Sequence[str] = ("DateET",)) -> DataFrame:
    """On long (date, hour) rows, repeat the day's total of ``value`` on each row.

    The window is partitioned by date (24 rows per partition key), so it never
    gathers more than a day.
    """
    from pyspark.sql import Window

    return long.withColumn(total, F.sum(value).over(Window.partitionBy(*keys)))


def by_date(summary: DataFrame) -> DataFrame:
    """Summaries sorted by date and hour, for display; write paths leave rows unsorted."""
    return summary.orderBy("DateET", *(["Hour"] if "Hour" in summary.columns else []))
