"""Joining large fact-like frames to small dimension tables.

A dimension (corridors, a single map version) is broadcast only after its row
count has been measured under a bound; otherwise the join is left to the
planner, with a spatial equi-key that spreads the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task, in rows.
BROADCAST_MAX_ROWS = 100_000
# Latitude band width (degrees) of the join key.
LAT_BAND = 0.05


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def points_in_boxes(points: DataFrame, boxes: DataFrame, direction: str = "Direction",
                    lat: str = "ToPointLat", lon: str = "ToPointLon",
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Pair each point row with every box whose ``audit_direction`` equals its direction
    exactly and whose closed lat/lon box contains it.

    Rows with a null direction or coordinate match nothing. The join key is the
    direction and a latitude band, each box repeated over the bands it covers, so
    a point meets only the boxes near it. A measured-small box table is broadcast
    (no shuffle of the points).
    """
    inside = (
        (F.col(lat) >= F.col("min_lat")) & (F.col(lat) <= F.col("max_lat"))
        & (F.col(lon) >= F.col("min_lon")) & (F.col(lon) <= F.col("max_lon"))
    )
    p = points.where(F.col(direction).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull())
    banded = boxes.withColumn(
        "_band",
        F.explode(F.sequence(F.floor(F.col("min_lat") / LAT_BAND).cast("long"),
                             F.floor(F.col("max_lat") / LAT_BAND).cast("long"))),
    )
    if is_small(banded, max_rows):
        banded = F.broadcast(banded)
    p = p.withColumn("_band", F.floor(F.col(lat) / LAT_BAND).cast("long"))
    return (
        p.join(banded, (F.col(direction) == F.col("audit_direction")) & (p["_band"] == banded["_band"]) & inside,
               "inner")
        .drop("_band")
    )
