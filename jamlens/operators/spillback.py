"""Queues that are followed by congestion at the next location upstream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.functions import cells
from jamlens.operators.intervals import MINUTE_US, with_instants
from jamlens.schemas import LOCATION_COLUMNS
from jamlens.sinks.warehouse import materialize


def queue_spillback(base: DataFrame, miles: float = 2.0) -> DataFrame:
    """Per ordered pair of locations: how often a queue at the first is followed by one at the second.

    A row is followed by another in the same direction that starts after it, no later than
    its end, and whose queue head lies within ``miles`` of its own queue's tail. ``base`` has
    one row per ``Id``; rows without readable times, with an end before the start or without
    a full location take no part, and null coordinates match nothing.

    Rows meet by direction, stretch of time and cube of space, so a busy location is spread
    over its whole history. Each task reduces the followers it finds to the earliest per row
    and location before they are shuffled. Locations travel as digests; their names are
    joined back to the few pairs left.
    """
    usable = F.col("s_us").isNotNull() & (F.col("e_us") >= F.col("s_us"))
    usable = reduce(lambda cond, c: cond & F.col(c).isNotNull(), LOCATION_COLUMNS, usable)
    minutes = (F.col("e_us") - F.col("s_us")) / MINUTE_US
    rows = materialize(with_instants(base).where(usable).select(
        "Id", *LOCATION_COLUMNS, "s_us", "e_us", "FromPointLat", "FromPointLon", "ToPointLat", "ToPointLon",
        F.md5(F.to_json(F.array(*LOCATION_COLUMNS))).alias("place"),
        F.greatest(cells.width_level(minutes), F.lit(5)).alias("level")))  # no stretch is shorter than 32 minutes

    side = 4 * miles
    start, end = F.col("s_us") / MINUTE_US, F.col("e_us") / MINUTE_US
    tail = cells.miles_on_axes("FromPointLat", "FromPointLon")
    first = rows.where("FromPointLat is not null and FromPointLon is not null").select(
        "Id", "Direction", "place", "s_us", "e_us", "FromPointLat", "FromPointLon", "level",
        F.explode(cells.cells_of(start, end, F.col("level"))).alias("stretch"), *[x.alias(f"t{i}") for i, x in enumerate(tail)])
    reach = miles * 1.001  # rounding must not part a pair at the very limit
    for i in range(3):
        near = F.sequence(F.floor((F.col(f"t{i}") - reach) / side), F.floor((F.col(f"t{i}") + reach) / side))
        first = first.withColumn(f"t{i}", F.explode(near))

    head = cells.miles_on_axes("ToPointLat", "ToPointLon")
    then = rows.where("ToPointLat is not null and ToPointLon is not null").crossJoin(
        F.broadcast(cells.levels_in_use(rows, "level"))).select(
        "Direction", F.col("place").alias("next_place"), F.col("s_us").alias("next_us"), "ToPointLat", "ToPointLon", start.alias("minute"),
        *[F.floor(x / side).alias(f"t{i}") for i, x in enumerate(head)], F.explode("levels").alias("level"))
    then = then.withColumn("stretch", cells.cell_of(F.col("minute"), F.col("level"))).drop("minute")

    follows = ((F.col("next_us") > F.col("s_us")) & (F.col("next_us") <= F.col("e_us")) & (F.col("place") != F.col("next_place"))
               & (cells.miles_between("FromPointLat", "FromPointLon", "ToPointLat", "ToPointLon") <= miles))
    followed = first.join(then, ["Direction", "level", "stretch", "t0", "t1", "t2"]).where(follows).groupBy(
        "Id", "place", "next_place", "s_us").agg(F.min("next_us").alias("next_us"))
    pairs = followed.groupBy("place", "next_place").agg(
        F.count(F.lit(1)).alias("followed"), F.avg((F.col("next_us") - F.col("s_us")) / MINUTE_US).alias("lag_minutes"))

    places = rows.groupBy("place", *LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))
    names = places.select(F.col("place").alias("next_place"), F.col("FromIntersectionName").alias("NextFromIntersectionName"),
                          F.col("ToIntersectionName").alias("NextToIntersectionName"))
    return pairs.join(places, "place").join(names, "next_place").select(
        "Direction", "FromIntersectionName", "ToIntersectionName", "NextFromIntersectionName", "NextToIntersectionName",
        "occurrences", "followed", (F.col("followed") / F.col("occurrences")).alias("share"), "lag_minutes")
