"""Trend and profile reports over the wide fact and the current occurrences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamlens.functions.times import from_epoch_micros, parse_iso_date, to_local, utc_instant
from jamlens.operators import occurrences as occ
from jamlens.operators import summaries as summ
from jamlens.operators.dimensions import points_in_boxes
from jamlens.operators.intervals import HOUR_US, with_instants
from jamlens.operators.occurrences import hour_sum, score_impact
from jamlens.operators.quality import current_kept_occurrences
from jamlens.schemas import HOUR_COLUMNS, HOURS, LOCAL_ZONE, LOCATION_COLUMNS
from jamlens.sinks.warehouse import materialize


def daily_impact(fact: DataFrame) -> DataFrame:
    """Per local date: the impact booked to all 24 hours, null as 0."""
    return summ.local_date(fact).groupBy("DateET").agg(F.sum(hour_sum()).alias("day_impact"))


def corridor_hourly_impact(fact: DataFrame, corridors: DataFrame) -> DataFrame:
    """Both date x hour summaries for every corridor whose audit box holds the queue head."""
    tagged = points_in_boxes(fact, corridors)
    return summ.summaries_long(tagged, ["corridor"])


def direction_hour_profile(fact: DataFrame) -> DataFrame:
    """Per direction (null its own group) and hour: booked rows and summed impact."""
    aggs = []
    for h, c in zip(HOURS, HOUR_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNotNull() & (F.col(c) != 0)).alias(f"c{h}"))
        aggs.append(F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(f"v{h}"))
    agg = fact.groupBy("Direction").agg(*aggs)
    pairs = ", ".join(f"{h}, `c{h}`, `v{h}`" for h in HOURS)
    return agg.selectExpr("Direction", f"stack(24, {pairs}) as (Hour, occurrence_hours, impact)")


def iso_weekday(d: Column) -> Column:
    """ISO day number, 1 = Monday ... 7 = Sunday."""
    return F.weekday(d) + 1


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Average daily impact per weekday and hour over the dates present in the fact."""
    per_day = summ.daily_hour_impact(fact).withColumn("weekday", iso_weekday(F.col("DateET")))
    agg = per_day.groupBy("weekday").agg(F.count(F.lit(1)).alias("days"),
                                         *[F.sum(F.col(f"`{h}`")).alias(f"v{h}") for h in HOURS])
    pairs = ", ".join(f"{h}, `v{h}` / days" for h in HOURS)
    return agg.selectExpr("weekday", "days", f"stack(24, {pairs}) as (Hour, avg_impact)").select(
        "weekday", "Hour", "days", "avg_impact")


def monthly_impact_totals(fact: DataFrame) -> DataFrame:
    """Per month: fact rows, distinct ids, booked and scored impact."""
    return (
        summ.local_date(fact)
        .withColumn("month", F.trunc("DateET", "month"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("Id").alias("distinct_ids"),
            F.sum(hour_sum()).alias("booked_impact"),
            F.sum(F.coalesce(F.col("TotalImpactFactor"), F.lit(0.0))).alias("scored_impact"),
        )
    )


def peak_hour_per_day(fact: DataFrame) -> DataFrame:
    """Per date: the hour with the most impact (ties to the lowest) and its share of the day."""
    per_day = summ.daily_hour_impact(fact)
    cells = F.array(*[F.struct(F.col(f"`{h}`").alias("v"), F.lit(-h).alias("neg_hour")) for h in HOURS])
    top = F.array_max(cells)
    day = summ.day_total("")
    all_zero = F.forall(cells, lambda x: x["v"] == 0)
    return per_day.select(
        "DateET",
        F.when(all_zero, F.lit(None).cast("int")).otherwise(-top["neg_hour"]).alias("peak_hour"),
        F.when(all_zero, F.lit(0.0)).otherwise(top["v"]).alias("peak_impact"),
        day.alias("day_impact"),
    ).withColumn("peak_share", F.when(F.col("day_impact") != 0, F.col("peak_impact") / F.col("day_impact")))


def rolling_7day_impact(fact: DataFrame) -> DataFrame:
    """Per present date: its impact and the trailing seven-calendar-day sum.

    Each day's total is fanned out to the six following dates and summed there,
    so the work stays a distributed aggregation rather than one ordered window.
    """
    days = materialize(daily_impact(fact))
    spread = days.select("DateET", "day_impact", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k")).select(
        F.date_add("DateET", F.col("k")).alias("DateET"), "day_impact")
    trailing = spread.groupBy("DateET").agg(F.sum("day_impact").alias("impact_7d"),
                                             F.count(F.lit(1)).cast("int").alias("days_present"))
    return days.join(trailing, "DateET", "inner").select("DateET", "day_impact", "impact_7d", "days_present")


def daily_impact_change(fact: DataFrame) -> DataFrame:
    """Per date: change in impact from the previous date with data.

    The ordered window runs over the per-date totals, one row per calendar day.
    """
    days = daily_impact(fact)
    w = Window.orderBy("DateET")
    return days.select(
        "DateET", "day_impact",
        F.lag("DateET").over(w).alias("prev_date"),
        F.lag("day_impact").over(w).alias("prev_impact"),
    ).withColumn("change", F.col("day_impact") - F.col("prev_impact"))


def anomalous_days(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Dates whose impact is at least ``threshold`` standard deviations from their weekday's mean."""
    days = materialize(daily_impact(fact).withColumn("weekday", iso_weekday(F.col("DateET"))))
    stats = days.groupBy("weekday").agg(F.avg("day_impact").alias("mean"), F.stddev_pop("day_impact").alias("sd"))
    z = F.when(F.col("sd") != 0, (F.col("day_impact") - F.col("mean")) / F.col("sd"))
    return (
        days.join(stats, "weekday")
        .withColumn("z", z)
        .where(F.abs("z") >= threshold)
        .select("DateET", "weekday", "day_impact", "mean", "sd", "z")
    )


def located_current(occurrences: DataFrame, labels: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Current kept occurrences with impact, local start and a complete location."""
    base = current_kept_occurrences(occurrences, labels).transform(score_impact)
    base = base.withColumn("start_local", to_local(utc_instant("StartDate"), zone))
    cond = F.lit(True)
    for c in LOCATION_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return base.where(cond)


def _impact_order() -> list[Column]:
    return [F.col("impact").desc(), *[F.col(c).asc() for c in LOCATION_COLUMNS]]


def top_bottleneck_locations(occurrences: DataFrame, labels: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` locations with the most impact over all history, ranked."""
    per_loc = located_current(occurrences, labels).groupBy(*LOCATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum(F.coalesce(F.col("TotalImpactFactor"), F.lit(0.0))).alias("impact"),
    )
    top = per_loc.orderBy(*_impact_order()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*_impact_order())).alias("rank"), *LOCATION_COLUMNS,
                      "occurrences", "impact")


def monthly_location_rank(occurrences: DataFrame, labels: DataFrame, n: int = 5) -> DataFrame:
    """Per month: the ``n`` locations with the most impact, ranked 1..n.

    The rank filter lets Spark keep only the top rows of each month in every
    task before the shuffle (window group limit).
    """
    base = located_current(occurrences, labels).where(F.col("start_local").isNotNull())
    per = base.withColumn("month", F.trunc(F.to_date("start_local"), "month")).groupBy("month", *LOCATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum(F.coalesce(F.col("TotalImpactFactor"), F.lit(0.0))).alias("impact"),
    )
    w = Window.partitionBy("month").orderBy(*_impact_order())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "month", "rank", *LOCATION_COLUMNS, "occurrences", "impact")


def corridor_before_after(base: DataFrame, corridors: DataFrame, opening) -> DataFrame:
    """Each corridor's average day, hour by hour, before and from an opening date on.

    ``base`` holds current occurrences; both periods reach to the first and last
    local start date in it, and every calendar day between counts. ``change`` is
    the relative change of the impact, null where there was none before.
    """
    opened = F.lit(parse_iso_date(opening, "opening"))
    wide = summ.local_date(base.transform(occ.to_wide)).where(F.col("DateET").isNotNull())
    after = F.col("DateET") >= opened
    sums = []
    for h, c in zip(HOURS, HOUR_COLUMNS):
        for period, inside in (("before", ~after), ("after", after)):
            value = F.when(inside, F.coalesce(F.col(c), F.lit(0.0)))
            sums += [F.sum(value).alias(f"{period}_v{h}"), F.count_if(value != 0).alias(f"{period}_c{h}")]
    totals = points_in_boxes(wide, corridors).groupBy("corridor").agg(*sums)
    per_hour = ", ".join(f"{h}, before_v{h}, after_v{h}, before_c{h}, after_c{h}" for h in HOURS)
    cells = (corridors.select("corridor").distinct().join(totals, "corridor", "left")
             .selectExpr("corridor", f"stack(24, {per_hour}) as (Hour, before_v, after_v, before_c, after_c)"))
    span = wide.agg(F.min("DateET").alias("first"), F.max("DateET").alias("last"))
    days = span.select(F.greatest(F.datediff(F.least(opened, F.date_add("last", 1)), "first"), F.lit(0)).alias("before_days"),
                       F.greatest(F.datediff(F.date_add("last", 1), F.greatest(opened, F.col("first"))), F.lit(0)).alias("after_days"))
    mean = lambda c, period: F.when(F.col(f"{period}_days") > 0, F.coalesce(F.col(f"{period}_{c}"), F.lit(0)) / F.col(f"{period}_days"))
    out = cells.crossJoin(F.broadcast(days)).select(  # one row of day counts
        "corridor", "Hour", mean("v", "before").alias("before_impact"), mean("v", "after").alias("after_impact"),
        mean("c", "before").alias("before_count"), mean("c", "after").alias("after_count"))
    before = F.col("before_impact")
    return out.withColumn("change", F.when(before != 0, (F.col("after_impact") - before) / before))


def recurring_congestion(base: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """How regularly each location is congested at each weekday and local hour.

    A location is active in every local clock hour that one of its occurrences
    touches. ``share`` is the part of that weekday's dates, over the whole period
    with any activity, on which it was.
    """
    t = with_instants(base).where("s_us is not null and e_us >= s_us").dropna(subset=LOCATION_COLUMNS)
    first, last = F.floor(F.col("s_us") / HOUR_US), F.floor(F.greatest(F.col("e_us") - 1, F.col("s_us")) / HOUR_US)
    local = to_local(from_epoch_micros(F.col("slot") * F.lit(HOUR_US)), zone)
    active = (t.select(*LOCATION_COLUMNS, F.explode(F.sequence(first, last)).alias("slot"))
              .select(*LOCATION_COLUMNS, F.to_date(local).alias("day"), F.hour(local).alias("Hour")).distinct())
    hours = active.groupBy(*LOCATION_COLUMNS, iso_weekday(F.col("day")).alias("weekday"), "Hour").agg(
        F.count(F.lit(1)).alias("active_days"), F.min("day").alias("first"), F.max("day").alias("last"))
    hours = materialize(hours)
    span = hours.agg(F.min("first").alias("a"), F.max("last").alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("day")).groupBy(iso_weekday(F.col("day")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"))
    return hours.join(F.broadcast(days), "weekday").select(  # seven rows
        *LOCATION_COLUMNS, "weekday", "Hour", "active_days", "days", (F.col("active_days") / F.col("days")).alias("share"))
