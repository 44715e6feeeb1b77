"""Finding likely duplicate occurrences: near-copies and their clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.operators.intervals import with_instants
from jamlens.schemas import LOCATION_COLUMNS
from jamlens.sinks.warehouse import materialize

SECOND_US = 1_000_000


def duplicate_candidate_pairs(rows: DataFrame, start_s: int = 120, end_s: int = 180,
                              location: list[str] | None = None) -> DataFrame:
    """Unordered pairs of distinct ids at the same location with starts within
    ``start_s`` seconds and ends within ``end_s`` seconds.

    Rows are bucketed by start into slots twice ``start_s`` wide, and a row in
    the later half of its slot also stands in the next one, where it meets those
    that start soon after it. So the join key is (location, slot): a busy
    location spreads over its slots and no group ever forms all pairs of a
    location. Both sides of the join are the same rows, which are shuffled once.
    """
    loc = location or LOCATION_COLUMNS
    cond = F.col("s_us").isNotNull() & F.col("e_us").isNotNull() & F.col("Id").isNotNull()
    for c in loc:
        cond = cond & F.col(c).isNotNull()
    width = start_s * SECOND_US
    slot = lambda at: F.floor(at / (2 * width))
    t = with_instants(rows).where(cond).select(*loc, "Id", "s_us", "e_us",
                                               F.explode(F.sequence(slot(F.col("s_us")), slot(F.col("s_us") + width))).alias("slot"))
    side = lambda x: t.select(*[F.col(c).alias(f"{x}_{c}") for c in loc], F.col("Id").alias(f"id_{x}"), F.col("s_us").alias(f"s{x}"),
                              F.col("e_us").alias(f"e{x}"), F.col("slot").alias(f"slot_{x}"))
    on = [F.col(f"a_{c}") == F.col(f"b_{c}") for c in loc] + [F.col("slot_a") == F.col("slot_b")]
    pairs = side("a").join(side("b"), on).where(
        (F.col("id_a") < F.col("id_b"))
        & (F.col("slot_a") == slot(F.greatest("sa", "sb")))  # two rows can share both slots
        & (F.abs(F.col("sa") - F.col("sb")) <= width)
        & (F.abs(F.col("ea") - F.col("eb")) <= end_s * SECOND_US)
    )
    return pairs.select(
        "id_a", "id_b",
        (F.abs(F.col("sa") - F.col("sb")) / 1000).cast("long").alias("start_gap_ms"),
        (F.abs(F.col("ea") - F.col("eb")) / 1000).cast("long").alias("end_gap_ms"),
    )


def connected_components(edges: DataFrame, src: str = "id_a", dst: str = "id_b") -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Each round rewires the edges twice: a node's larger neighbours are tied to
    its smallest neighbour, then its smaller neighbours are. Components shrink
    to stars around their smallest node in a number of rounds that grows with
    the logarithm of the longest chain, and the loop ends only when a round
    changes nothing. Rows with a null end are ignored; a node linked only to
    itself is returned as its own component.
    """
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna()
    nodes = materialize(given)
    links = nodes.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(smaller.unionByName(low.withColumnRenamed("m", "v")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("label"))
    every = nodes.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return every.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """Connected components of the candidate-pair graph, named by their smallest id."""
    labels = connected_components(pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("Id"), F.col("label").alias("cluster_id"),
                                              "cluster_size")


def unreviewed_duplicate_candidates(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Ids in at least one duplicate candidate pair that no review row mentions yet,
    with how many near-copies they have and how close the nearest is: the next
    batch to send to reviewers, nearest copies first."""
    pairs = duplicate_candidate_pairs(rows)
    ends = pairs.select(F.col("id_a").alias("Id"), "start_gap_ms", "end_gap_ms").unionByName(
        pairs.select(F.col("id_b").alias("Id"), "start_gap_ms", "end_gap_ms"))
    per = ends.groupBy("Id").agg(F.count(F.lit(1)).alias("near_copies"),
                                 F.min("start_gap_ms").alias("nearest_start_gap_ms"),
                                 F.min("end_gap_ms").alias("nearest_end_gap_ms"))
    reviewed = labels.where(F.col("Id").isNotNull()).select("Id").distinct()
    return per.join(reviewed, "Id", "left_anti")
