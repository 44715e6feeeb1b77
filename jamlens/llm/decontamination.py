"""Finding benchmark items inside training documents.

Items are grouped by size, since one MinHash sketch can't compare a short item
with a long document: for every size group the document is read in windows of
about the items' own length, so that a window which holds an item resembles it.
Sketches keep the smallest shingle hash of each of many bins. An item and a
document whose sketches agree in a bin are a candidate, and a candidate counts
when the document holds enough of the item's shingles.

Items are joined, not broadcast. Only a bit map of fixed size, marking which
shingle hashes occur in any item, goes to every task: windows without such a
shingle can match nothing and are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.llm.text import distinct, shingle_runs, shingle_sets
from jamlens.sinks.warehouse import materialize

#: Bins of a sketch.
BINS = 256
#: Items of smaller size groups, up to 31 shingles, keep them all, since the loss of one could hide the item.
BINNED_GROUP = 5
#: The bit map has 2 to this power bits (4 MB); more items than it can tell apart cost time, not results.
MAP_BITS = 25

_LONGS = pa.list_(pa.int64())


def _sketch(shingles: np.ndarray, size_group: int) -> np.ndarray:
    """The smallest hash of every bin that has one."""
    if size_group < BINNED_GROUP:
        return shingles
    least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (shingles % np.uint64(BINS)).astype(np.int64), shingles)
    return least[least != np.iinfo(np.uint64).max]


def _size_group(n: int) -> int:
    return n.bit_length() - 1


def _read_items(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_size_group(len(s)) for s in sets], pa.int32()),
                 pa.array([s.view(np.int64) for s in sets], _LONGS), pa.array([_sketch(s, _size_group(len(s))).view(np.int64) for s in sets], _LONGS)],
                names=["item_id", "size_group", "shingles", "sketch"]).filter(pa.array([len(s) > 0 for s in sets], pa.bool_()))

    return run


def _scan(words: int, marked, size_groups: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, shift = np.frombuffer(marked.value, np.uint8), np.uint64(64 - MAP_BITS)
        for batch in batches:
            ids, found, groups, sketches = [], [], [], []
            for doc_id, run_ in zip(batch.column(0).to_pylist(), shingle_runs(batch.column(1), words), strict=True):
                at = (run_ >> shift).astype(np.int64)
                hits = np.flatnonzero(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1)
                if not len(hits) or doc_id is None:
                    continue
                in_items = distinct(run_[hits])
                for g in size_groups:
                    step = 2 << g  # over the size of any item of the group, so one of the windows holds it whole
                    same = [in_items if g < BINNED_GROUP else in_items[:0]]
                    for w in np.unique(np.concatenate([hits // step, np.maximum(hits // step - 1, 0)])).tolist() if g >= BINNED_GROUP else []:
                        a, b = np.searchsorted(hits, (w * step, (w + 2) * step))
                        same.append(_sketch(run_[hits[a:b]], g))  # other shingles of the window can't push these out
                    ids.append(doc_id)
                    groups.append(g)
                    found.append(in_items.view(np.int64))
                    sketches.append(distinct(np.concatenate(same)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(groups, pa.int32()), pa.array(found, _LONGS), pa.array(sketches, _LONGS)],
                names=["doc_id", "size_group", "found", "sketch"])

    return run


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item of whose shingles it holds ``percent`` % or more.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (distinct shingles of the
    item), ``n_found`` (those the document holds) and ``containment`` (their
    ratio). Ids are integers. Null or wordless texts, on either side, and rows
    with a null id match nothing. An item shorter than a shingle is found only
    as a whole text. Of repeated rows each pair is returned once, with its
    greatest ratio.
    """
    spark = docs.sparkSession
    known = materialize(items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
                        .where("item_id is not null")
                        .mapInArrow(_read_items(words), "item_id long, size_group int, shingles array<long>, sketch array<long>"))
    bit = F.shiftrightunsigned("shingle", 64 - MAP_BITS)
    marks = (known.select(F.explode("shingles").alias("shingle")).groupBy(F.shiftright(bit, 3).alias("byte"))
             .agg(F.bit_or(F.expr("shiftleft(1, cast(shiftrightunsigned(shingle, %d) & 7 as int))" % (64 - MAP_BITS))).alias("bits"))).toArrow()
    marked = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    marked[marks["byte"].to_numpy()] = marks["bits"].to_numpy()
    groups = sorted(r[0] for r in known.select("size_group").distinct().collect())  # 31 at most
    scanned = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                          .mapInArrow(_scan(words, spark.sparkContext.broadcast(marked.tobytes()), groups),
                                      "doc_id long, size_group int, found array<long>, sketch array<long>"))
    candidates = (scanned.select("doc_id", "size_group", F.explode("sketch").alias("least"))
                  .join(known.select("item_id", "size_group", F.explode("sketch").alias("least")), ["size_group", "least"])
                  .select("doc_id", "item_id", "size_group").distinct())
    held = F.size(F.array_intersect("found", "shingles"))
    return (candidates.join(known.drop("sketch"), ["item_id", "size_group"]).join(scanned.drop("sketch"), ["doc_id", "size_group"])
            .select("doc_id", "item_id", F.size("shingles").alias("n_shingles"), held.alias("n_found"))
            .where(f"100 * n_found >= {percent} * n_shingles")
            .groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"),
                                              F.max(F.col("n_found") / F.col("n_shingles")).alias("containment"))
            .withColumnRenamed("doc_id", id_col).withColumnRenamed("item_id", item_id_col))


def benchmark_leaks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
