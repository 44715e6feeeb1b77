"""Interval analytics on occurrences: exact hour shares, concurrency and episodes.

Times are exact UTC instants held as microseconds since the epoch. Work is
bucketed by time so no ordered window ever spans a whole location's or the
whole table's history: windows run inside small time buckets, and only the
per-bucket totals (one row per bucket) are combined across buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamlens.functions.times import epoch_micros, from_epoch_micros, to_local, utc_instant
from jamlens.schemas import LOCAL_ZONE, LOCATION_COLUMNS
from jamlens.sinks.warehouse import materialize

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def with_instants(df: DataFrame) -> DataFrame:
    """Add ``s_us``/``e_us``: exact start and end as epoch microseconds (null if unreadable)."""
    return df.withColumns({"s_us": epoch_micros(utc_instant("StartDate")), "e_us": epoch_micros(utc_instant("EndDate"))})


def exact_hour_allocation(base: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Split each row's impact over the local (date, hour) cells its [start, end) overlaps.

    Local clock hours of a whole-hour-offset zone are UTC hours, so each row is
    exploded over its UTC hour slots and each slot is named by the local wall
    time of its start. The two 01:00 slots of the autumn change share a cell
    and are added; the skipped spring hour never appears. Shares sum to the impact.
    """
    t = with_instants(base).withColumn(
        "T", F.col("MaxDurationMinutes").cast("double") * F.col("MaxLengthMiles"))
    t = t.where(F.col("s_us").isNotNull() & F.col("e_us").isNotNull() & (F.col("e_us") > F.col("s_us"))
                & F.col("T").isNotNull())
    first = F.floor(F.col("s_us") / HOUR_US)
    last = F.floor((F.col("e_us") - 1) / HOUR_US)
    slots = t.select("Id", "s_us", "e_us", "T", F.explode(F.sequence(first, last)).alias("slot"))
    a = F.col("slot") * F.lit(HOUR_US)
    overlap = F.least(F.col("e_us"), a + F.lit(HOUR_US)) - F.greatest(F.col("s_us"), a)
    local = to_local(from_epoch_micros(a), zone)
    cells = slots.select(
        "Id", F.to_date(local).alias("DateET"), F.hour(local).alias("Hour"),
        (F.col("T") * overlap.cast("double") / (F.col("e_us") - F.col("s_us")).cast("double")).alias("share"),
        (overlap > 0).alias("positive"),
    ).where("positive")
    return cells.groupBy("Id", "DateET", "Hour").agg(F.sum("share").alias("ImpactFactor"))


def max_concurrent_bottlenecks(base: DataFrame, zone: str = LOCAL_ZONE, bucket_minutes: int = 10) -> DataFrame:
    """Per local date: the most rows active at once at that date's start instants.

    A row is active on [start, end). The count at instant t is the running sum
    of +1 at starts and -1 at ends up to and including t. It is computed as the
    sum of all earlier time buckets' net change (one row per bucket) plus a
    running sum inside t's bucket.
    """
    t = materialize(with_instants(base).where(F.col("s_us").isNotNull() & F.col("e_us").isNotNull())
                    .select("s_us", "e_us"))
    live = t.where(F.col("e_us") > F.col("s_us"))
    events = (
        live.select(F.col("s_us").alias("t"), F.lit(1).alias("delta"), F.lit(False).alias("probe"))
        .unionByName(live.select(F.col("e_us").alias("t"), F.lit(-1).alias("delta"), F.lit(False).alias("probe")))
        .unionByName(t.select(F.col("s_us").alias("t"), F.lit(0).alias("delta"), F.lit(True).alias("probe")))
    )
    width = bucket_minutes * MINUTE_US
    events = events.withColumn("b", F.floor(F.col("t") / width))
    per_bucket = events.groupBy("b").agg(F.sum("delta").alias("net"))
    # One row per time bucket: the prefix sum over buckets is small.
    offsets = per_bucket.select(
        "b", F.coalesce(F.sum("net").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0)).alias("before"))
    inside = Window.partitionBy("b").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    active = events.withColumn("cum", F.sum("delta").over(inside)).where("probe").join(offsets, "b")
    active = active.select("t", (F.col("before") + F.col("cum")).cast("long").alias("active"))
    local = to_local(from_epoch_micros(F.col("t")), zone)
    best = active.groupBy(F.to_date(local).alias("DateET")).agg(
        F.max(F.struct(F.col("active"), (-F.col("t")).alias("neg_t"))).alias("m"))
    return best.select("DateET", F.col("m.active").alias("max_active"),
                       from_epoch_micros(-F.col("m.neg_t")).alias("at_utc"))


def bottleneck_episodes(base: DataFrame, gap_minutes: int = 15, bucket_minutes: int = 60) -> DataFrame:
    """Chain rows of each location into episodes: a row joins when it starts within
    ``gap_minutes`` of the latest end so far, else it opens a new episode.

    The latest end before a row is the larger of the running maximum inside its
    time bucket and the maximum over the location's earlier buckets; episode
    numbers are running counts of openings computed the same way.
    """
    loc = LOCATION_COLUMNS
    cond = F.col("s_us").isNotNull() & F.col("e_us").isNotNull() & (F.col("e_us") >= F.col("s_us"))
    for c in loc:
        cond = cond & F.col(c).isNotNull()
    t = with_instants(base).where(cond).withColumn(
        "T", F.coalesce(F.col("MaxDurationMinutes").cast("double") * F.col("MaxLengthMiles"), F.lit(0.0)))
    t = materialize(t.withColumn("b", F.floor(F.col("s_us") / (bucket_minutes * MINUTE_US)))
                    .select(*loc, "Id", "s_us", "e_us", "T", "b"))
    in_bucket = Window.partitionBy(*loc, "b").orderBy("s_us", "e_us", "Id")
    t = t.withColumn("prev_end_in", F.max("e_us").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    buckets = t.groupBy(*loc, "b").agg(F.max("e_us").alias("bucket_end"))
    across = Window.partitionBy(*loc).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("prev_end_before", F.max("bucket_end").over(across))
    t = t.join(buckets.select(*loc, "b", "prev_end_before"), [*loc, "b"])
    prev_end = F.greatest(F.col("prev_end_in"), F.col("prev_end_before"))
    t = t.withColumn("opens", F.when(prev_end.isNull() | (F.col("s_us") > prev_end + gap_minutes * MINUTE_US), 1)
                     .otherwise(0))
    t = t.withColumn("opens_in", F.sum("opens").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    counts = t.groupBy(*loc, "b").agg(F.sum("opens").alias("bucket_opens"))
    counts = counts.withColumn("opens_before", F.coalesce(F.sum("bucket_opens").over(across), F.lit(0)))
    t = t.join(counts.select(*loc, "b", "opens_before"), [*loc, "b"])
    t = t.withColumn("episode", F.col("opens_before") + F.col("opens_in"))
    ep = t.groupBy(*loc, "episode").agg(
        F.min("s_us").alias("s"), F.max("e_us").alias("e"), F.count(F.lit(1)).alias("occurrences"),
        F.sum("T").alias("impact"))
    return ep.select(*loc, from_epoch_micros("s").alias("episode_start"), from_epoch_micros("e").alias("episode_end"),
                     "occurrences", "impact")
