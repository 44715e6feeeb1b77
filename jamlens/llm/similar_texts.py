"""Exact Jaccard join of word shingles, by a grouped prefix join.

Two texts whose shingle sets have a Jaccard similarity of at least t must share
a shingle among the first ``n - ceil(t * n) + 1`` of each, in any order common
to all texts. The order here puts frequent shingles last, so that a passage
which thousands of documents quote does not bring them together.

1. Texts with equal sets become one class; classes with an equal prefix and
   equal size become one group, which is posted once under each prefix shingle.
2. Every group is compared with one other: of the groups before it by size and
   the hubs of its lists, the one that shares most of its prefix. These few
   comparisons already join most near copies.
3. Groups that still share a prefix shingle without being connected are
   expanded into their classes. A pair is formed only at shared shingles that both
   have early enough to reach the threshold from there on, and only if bit maps of
   the two prefixes leave room for enough shared shingles; it is then verified on
   whole texts.

So no link between components is lost, while copies are never multiplied into
all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jamlens.llm.text import mix, shingle_sets
from jamlens.operators.duplicates import connected_components
from jamlens.sinks.warehouse import materialize

#: Shingles are counted by the upper 32 bits of their hash, in so many ranges.
RANGE_BITS = 10
#: A shingle in more texts than this can count as frequent ...
FREQUENT = 16
#: ... and at most so many do, the most frequent ones; this bounds what is broadcast.
MOST_FREQUENT = 1 << 20

_FLUSH = 6_000_000
#: Columns that hold a prefix's bit map, 64 bits each.
_MAPS = [f"map_{k}" for k in range(8)]


def _count_shingles(words: int):
    low_bits = 32 - RANGE_BITS

    def blocks(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique((np.concatenate(found) >> np.uint64(32)).astype(np.uint32), return_counts=True)
        cuts = np.searchsorted(keys >> np.uint32(low_bits), np.arange((1 << RANGE_BITS) + 1))
        parts = [p for p in range(1 << RANGE_BITS) if cuts[p] < cuts[p + 1]]
        gap = np.diff(keys, prepend=np.uint32(0))
        gap[cuts[parts]] = keys[cuts[parts]] & np.uint32((1 << low_bits) - 1)
        planes = lambda x: x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()  # equal bytes lie together: packs well
        return pa.RecordBatch.from_pydict({
            "part": pa.array(parts, pa.int32()),
            "gaps": pa.array([planes(gap[cuts[p]:cuts[p + 1]]) for p in parts], pa.binary()),
            "counts": pa.array([planes(n[cuts[p]:cuts[p + 1]]) for p in parts], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                found.append(shingles)
                size += len(shingles)
                if size > _FLUSH:
                    yield blocks(found)
                    found, size = [], 0
        if size:
            yield blocks(found)

    return run


def _add_counts(above: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    low_bits = 32 - RANGE_BITS
    part, total = None, np.zeros(1 << low_bits, np.int64)
    read = lambda x: np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()

    def frequent() -> pa.RecordBatch:
        keys = np.flatnonzero(total > above)
        return pa.RecordBatch.from_pydict({
            "key": pa.array((part << low_bits) + keys, pa.int64()),
            "level": pa.array(np.log2(total[keys]).astype(np.int32), pa.int32())})

    for batch in batches:
        for p, gaps, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if p != part:
                if part is not None:
                    yield frequent()
                part = p
                total[:] = 0
            total[np.cumsum(read(gaps), dtype=np.int64)] += read(counts)
    if part is not None:
        yield frequent()


def frequent_shingles(texts: DataFrame, words: int = 5, above: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """(sorted upper 32 bits, frequency level) of the most frequent shingles of all texts.

    At most ``MOST_FREQUENT`` are returned: whole levels (powers of two of the
    frequency), from the highest down, as long as they fit.
    """
    levels = materialize(
        texts.mapInArrow(_count_shingles(words), "part int, gaps binary, counts binary")
        .repartition("part").sortWithinPartitions("part").mapInArrow(partial(_add_counts, above), "key long, level int"))
    least, room = 99, MOST_FREQUENT
    for level, n in sorted(levels.groupBy("level").count().collect(), reverse=True):
        if n > room:
            break
        least, room = level, room - n
    kept = levels.where(F.col("level") >= least).toArrow()
    keys, level = kept["key"].to_numpy().astype(np.uint32), kept["level"].to_numpy().astype(np.uint8)
    order = np.argsort(keys)
    return keys[order], level[order]


def _bit_map(prefix: np.ndarray) -> np.ndarray:
    """Which bits an odd number of shingles fall on: two maps differ in no more bits than their prefixes in shingles."""
    bits = 64 * len(_MAPS)
    odd = np.bincount((prefix % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1
    return np.packbits(odd).view(np.int64)


def _sign(words: int, percent: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, levels = frequent.value
        for batch in batches:
            sizes, sets, groups, prefixes, maps = [], [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                n = len(s)
                length = n - -(-percent * n // 100) + 1 if n else 0
                if n and len(keys):
                    top = (s >> np.uint64(32)).astype(np.uint32)
                    at = np.minimum(np.searchsorted(keys, top), len(keys) - 1)
                    level = np.where(keys[at] == top, levels[at], 0)
                    if level.any():
                        s = s[np.argsort(level, kind="stable")]
                prefix = s[:length]
                size = np.full(1, n, np.uint64)
                sizes.append(n)
                sets.append(int((mix(s + np.uint64(1)).sum(dtype=np.uint64) ^ mix(size))[0].astype(np.int64)))
                groups.append(int((mix(prefix).sum(dtype=np.uint64) ^ mix(size))[0].astype(np.int64)))
                prefixes.append(prefix.view(np.int64))
                maps.append(_bit_map(prefix))
            ends = np.cumsum([0, *map(len, prefixes)])
            flat = np.concatenate([np.zeros(0, np.int64), *prefixes])
            maps = np.array(maps, np.int64).reshape(-1, len(_MAPS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(sets, pa.int64()), pa.array(groups, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), *(pa.array(m) for m in maps.T)],
                names=["id", "n", "set_key", "group_key", "prefix", *_MAPS])

    return run


def _verify(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words), strict=True):
                same = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * same >= percent * (len(a) + len(b) - same) > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def _linked(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose texts reach the threshold."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = texts.join(ends, "id", "left_semi")
    both = (pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(words, percent), "a long, b long"))


def _open_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes in different components that share a prefix shingle and can reach the threshold.

    All bounds are exact and are part of the join, so what they rule out is never
    made into a row, however many texts of one family share a shingle.
    """
    x, y = (entries.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("place", "class_id", "n", "component", *_MAPS)))
            for side in "xy")
    beyond = lambda n: f"(ceil({percent} * {n} / 100) - 1)"  # shingles of a set after its prefix
    unlike = " + ".join(f"bit_count({m}_x ^ {m}_y)" for m in _MAPS)
    in_prefixes = f"floor((n_x - {beyond('n_x')} + n_y - {beyond('n_y')} - ({unlike})) / 2)"
    return (x.join(y, "shingle").where("component_x <> component_y and (n_x < n_y or n_x = n_y and class_id_x < class_id_y)")
            .where(f"100 * n_x >= {percent} * n_y")
            # the first shingle that two sets share has all the others after it, in both
            .where(f"{100 + percent} * least(n_x - place_x, n_y - place_y) >= {percent} * (n_x + n_y)")
            # beyond the prefix that ends first, they can't share more than the rest of that set
            .where(f"{100 + percent} * ({in_prefixes} + {beyond('n_y')}) >= {percent} * (n_x + n_y)")
            .select(F.col("class_id_x").alias("a"), F.col("class_id_y").alias("b")).distinct())


def similar_text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 5, percent: int = 80, frequent_above: int = FREQUENT) -> DataFrame:
    """Connected components of texts with a shingle Jaccard similarity of ``percent`` % or more.

    ``id_col`` holds integers. Returns one row per row of ``docs``:
    ``id_col``, ``n_shingles`` (distinct shingles), ``component_id`` (smallest id
    reachable by links, itself included) and ``class_id`` (smallest id with the
    very same shingle set). Null and wordless texts have no shingles and stand
    alone. Rows that repeat an id count as texts of one document. Rows with a
    null id are returned with a null component. An empty table gives no rows.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts.select("text"), words, frequent_above))
    signed = materialize(texts.mapInArrow(_sign(words, percent, frequent),
                                          "id long, n int, set_key long, group_key long, prefix array<long>, "
                                          + ", ".join(f"{m} long" for m in _MAPS)))
    full = signed.where("n > 0 and id is not null")
    classes = materialize(full.groupBy("set_key", "n").agg(F.min("id").alias("class_id"), F.min("group_key").alias("group_key"),
                                                           *(F.min(m).alias(m) for m in _MAPS)))
    groups = classes.groupBy("group_key", "n").agg(F.min("class_id").alias("group_id"))
    members = materialize(classes.join(groups, ["group_key", "n"]).select("class_id", "group_id", "n", *_MAPS))

    leaders = members.where("class_id = group_id").select(F.col("class_id").alias("id"), "n")
    posted = (full.select("id", "n", "prefix").join(leaders, ["id", "n"], "left_semi")
              .select("id", "n", F.posexplode("prefix").alias("place", "shingle")))
    by_size = Window.partitionBy("shingle").orderBy("n", "id")
    listed = materialize(posted.withColumns({"before": F.lag("id").over(by_size), "after": F.lead("id").over(by_size),
                                             "n_before": F.lag("n").over(by_size)})
                         .where("before is not null or after is not null"))

    # a text that many others were copied from has hardly a shingle of its own: it is the hub of their lists
    shared = listed.groupBy("id").agg((F.count(F.lit(1)) / F.first("n")).alias("shared"))
    hubs = (listed.join(shared, "id").groupBy("shingle").agg(F.max_by(F.struct(F.col("id").alias("b"), F.col("n").alias("n_b")),
                                                                   F.struct("shared", "id")).alias("hub")))
    near = listed.select("id", "n", F.col("before").alias("b"), F.col("n_before").alias("n_b")).where("b is not null").unionByName(
        listed.join(hubs, "shingle").select("id", "n", "hub.*"))
    nearest = (near.where(f"b <> id and 100 * least(n, n_b) >= {percent} * greatest(n, n_b)")
               .groupBy("id", "b").count().groupBy("id").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
               .select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")))
    inside = members.where("class_id <> group_id").select(F.col("class_id").alias("a"), F.col("group_id").alias("b"))
    first = _linked(texts, nearest.unionByName(inside).distinct(), words, percent)
    joined = connected_components(first, "a", "b")

    member = materialize(members.join(joined, members["class_id"] == joined["node"], "left")
                         .select("class_id", "group_id", "n", *_MAPS, F.coalesce("label", "class_id").alias("component")))
    crowd = member.groupBy("group_id").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    mixed = crowd.where("lo < hi").select("group_id")  # groups whose own members are not yet connected
    open_lists = (listed.select("shingle", F.col("id").alias("group_id")).join(crowd, "group_id")
                  .groupBy("shingle").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where("lo < hi").select("shingle"))
    entries = (listed.select("shingle", "place", F.col("id").alias("group_id")).join(open_lists, "shingle", "left_semi")
               .join(member, "group_id")
               .unionByName(member.join(mixed, "group_id", "left_semi").withColumns({"shingle": F.col("group_id"), "place": F.lit(-1)})))
    second = _linked(texts, materialize(_open_pairs(materialize(entries), percent)), words, percent)

    # rows that repeat an id with different texts keep those texts together
    of_id = full.select("id", "set_key", "n").join(classes.select("set_key", "n", "class_id"), ["set_key", "n"])
    repeated = of_id.groupBy("id").agg(F.min("class_id").alias("b"), F.collect_set("class_id").alias("every")).where("size(every) > 1")
    links = first.unionByName(second).unionByName(repeated.select(F.explode("every").alias("a"), "b"))
    final = connected_components(links, "a", "b")
    return _with_classes(signed, classes, final).select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), "component_id", "class_id")


def _with_classes(signed: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    rows = signed.select("id", "n", "set_key").join(classes.select("set_key", "n", "class_id"), ["set_key", "n"], "left")
    return rows.join(components.select(F.col("node").alias("class_id"), "label"), "class_id", "left").select(
        "id", "n", F.when(F.col("id").isNotNull(), F.coalesce("label", "class_id", "id")).alias("component_id"), F.coalesce("class_id", "id").alias("class_id"))


def similar_text_classes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy components of all documents."""
    return similar_text_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
