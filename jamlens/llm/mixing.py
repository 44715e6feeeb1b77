"""Interleaving sources by target weights, as Pfair scheduling shares a processor.

A source's texts are cut into blocks of equal length. With weight w, its k-th
block may start at slot ``floor(k / w)`` and is due by ``ceil((k + 1) / w)``;
each slot takes the released block that is due first. As long as no source has
run out, every source stays within one block of its target at any slot.

Weights are rounded to whole slots of a frame, after which the schedule repeats.
One frame is scheduled, and each block of the corpus then finds its slot by
arithmetic: no step runs through the blocks one by one.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jamlens.sinks.warehouse import materialize

FRAME = 10_000
BLOCK_CHARS = 65_536
#: Texts per counting bucket: a source's running length is summed bucket by bucket.
BUCKET_TEXTS = 20_000


def frame_shares(weights: dict, frame: int = FRAME) -> dict:
    """Slots per frame for each source: at least one, adding up to ``frame``."""
    total = sum(weights.values())
    free = frame - len(weights)
    exact = {s: w / total * frame for s, w in weights.items()}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    order = sorted(weights, key=lambda s: (shares[s] - exact[s], str(s)))
    while (left := frame - sum(shares.values())) != 0 and free >= 0:
        for s in (order if left > 0 else order[::-1])[:abs(left)]:
            if left > 0 or shares[s] > 1:
                shares[s] += 1 if left > 0 else -1
    return shares


def frame_schedule(shares: dict) -> list[tuple]:
    """(source, its k-th block, slot) of one frame, by earliest deadline among the released blocks."""
    frame = sum(shares.values())
    names = sorted(shares, key=str)
    waiting = [(0, i, 0) for i in range(len(names))]
    heapq.heapify(waiting)
    ready, out = [], []
    for slot in range(frame):
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * frame // shares[names[i]]), i, k))
        _, i, k = heapq.heappop(ready)
        out.append((names[i], k, slot))
        if k + 1 < shares[names[i]]:
            heapq.heappush(waiting, ((k + 1) * frame // shares[names[i]], i, k + 1))
    return out


def mixing_order(docs: DataFrame, weights: dict | None = None, smoothing: float = 0.5, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", block_chars: int = BLOCK_CHARS, frame: int = FRAME) -> DataFrame:
    """Where each text stands in the mixture: order by ``slot``, then ``place``.

    ``weights`` gives the target share of characters for each source; a source it
    lacks (null is a source too) gets the smallest weight there is. Without it, a
    source of n characters weighs ``n ** smoothing``, so that small ones are
    heard more often than their size says. Returns one row per row of ``docs``:
    ``id_col``, ``source_col``, ``n_chars``, ``block`` (of its source), ``slot`` and
    ``place`` (characters of its source before it). No text is dropped or
    repeated: once a source has run out, the others share its slots.

    A null or empty text takes no room and stands beside its neighbour. A text
    longer than a block holds its source back for as many blocks. Sources are
    data sets: their names and totals, not their texts, pass through the driver.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                    F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars")))
    buckets = max(1, -(-sized.count() // BUCKET_TEXTS))
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("id", "n_chars"), F.lit(buckets)))
    per_bucket = materialize(sized.groupBy("source", "bucket").agg(F.sum("n_chars").alias("chars")))
    totals = {r["source"]: r["chars"] for r in per_bucket.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    if weights:
        least = min((w for w in weights.values() if w > 0), default=1)
        target = {s: weights.get(s) or least for s in totals}
    else:
        target = {s: max(1, n) ** smoothing for s, n in totals.items()}
    shares = frame_shares(target, max(frame, 2 * len(target))) if target else {}
    length = sum(shares.values())
    slots = spark.createDataFrame([(s, k, slot, shares[s]) for s, k, slot in frame_schedule(shares)] if shares else [],
                                  "its_source string, kth long, slot_in_frame long, share long")

    before = per_bucket.withColumn("offset", F.sum("chars").over(Window.partitionBy("source").orderBy("bucket")) - F.col("chars"))
    order = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("id"), "id", "n_chars").rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.withColumn("within", F.sum("n_chars").over(order) - F.col("n_chars"))
              .join(before.select(F.col("source").alias("s"), F.col("bucket").alias("b"), "offset"),
                    F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
              .withColumn("place", F.col("offset") + F.col("within"))
              .withColumn("block", F.floor(F.col("place") / block_chars)))
    share = spark.createDataFrame([(s, k) for s, k in shares.items()], "s2 string, k2 long")
    return (placed.join(F.broadcast(share), F.col("source").eqNullSafe(F.col("s2")))
            .join(F.broadcast(slots), F.col("source").eqNullSafe(F.col("its_source")) & (F.col("block") % F.col("k2") == F.col("kth")))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "n_chars", "block",
                    (F.floor(F.col("block") / F.col("share")) * length + F.col("slot_in_frame")).alias("slot"), "place"))


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with all its columns, laid out in the mixture's order: its files, read by name, follow it."""
    order = mixing_order(docs, id_col=id_col, **options).groupBy(id_col).agg(F.min(F.struct("slot", "place")).alias("_at"))
    names = docs.columns
    both = docs.alias("d").join(order.alias("o"), F.col(f"d.{id_col}").eqNullSafe(F.col(f"o.{id_col}")))
    return (both.select("d.*", F.col("o._at").alias("_at")).repartitionByRange("_at").sortWithinPartitions("_at").select(*names))


def mixing_order_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture of all documents by source."""
    return mixing_order(spark.read.parquet(f"{sf_dir}/documents.parquet"))
