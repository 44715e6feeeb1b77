"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and a Hadamard transform)
turns unit vectors, and each has a signed axis nearest to it. Two rotations give a
pair of axes, the bucket under which a vector is filed. Close vectors tend to share
it; a query also opens the buckets whose axes are nearest to it together, in several
tables with rotations of their own. What it finds there is ranked by exact cosine.

The further off a vector is, the more buckets must be opened to meet it. So a query
searches half of the tables first, and the nearness of what it found there sets how many
buckets it opens in the others. How many rows there are plays no part in it.

Buckets with the same first axis are compared together, in blocks of bounded size, so
a crowded one is spread over many tasks; each block returns only its best few for
every query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jamlens.sinks.warehouse import materialize

TABLES = 16
#: Buckets that a query opens in each table of the first half.
PROBES = 150
#: In the second half it opens ``REACH * exp(-FALL * score)`` of all buckets, with the score of the k-th nearest found so far.
REACH, FALL = 0.7, 12.0
BLOCK = 4096
_PAIRS = 50_000


def _rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        x, half = x * flip, 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
    return x


def _buckets(first: np.ndarray, second: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every row as many best pairs of axes as ``wanted``, those with the greatest sum of nearness."""
    for a, b, probes in zip(first, second, wanted.tolist(), strict=True):
        most = min(len(a), probes)
        near_a, near_b = np.argsort(-a, kind="stable")[:most], np.argsort(-b, kind="stable")[:most]
        total = (a[near_a][:, None] + b[near_b]).ravel()
        best = np.argpartition(-total, probes - 1)[:probes] if probes < len(total) else np.arange(len(total))
        yield near_a[best // most], near_b[best % most]


def _file(kind: str, tables: range, probes: int | None = None):
    """Every vector under each first axis that it opens, with the second axes that it opens there.

    It opens ``probes`` buckets in each table or, without that, the share of all that its column ``share`` gives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.frombuffer(v, kind).astype(np.float64) for v in batch.column(1).to_pylist()]
            sizes = np.array([len(v) for v in data])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                vectors = np.stack([data[i] for i in rows])
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                wanted = np.full(len(rows), probes)
                for table in tables:
                    near = [np.concatenate([r, -r], 1) for r in (_rotated(vectors, 2 * table), _rotated(vectors, 2 * table + 1))]
                    if probes is None:
                        wanted = np.ceil(batch.column(2).to_numpy()[rows] * near[0].shape[1] ** 2).astype(int)
                    at, first, seconds = [], [], []
                    for row, (a, b) in zip(rows.tolist(), _buckets(*near, wanted), strict=True):
                        order = np.argsort(a, kind="stable")
                        cuts = np.flatnonzero(np.diff(a[order])) + 1
                        parts = np.split(b[order], cuts)
                        at += [row] * len(parts)
                        first += a[order][np.concatenate([[0], cuts])].tolist()
                        seconds += parts
                    take = pa.array(at)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(take), batch.column(1).take(take), pa.array(np.full(len(at), size), pa.int32()),
                         pa.array(np.full(len(at), table), pa.int32()), pa.array(first, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))],
                        names=["id", "vector", "size", "table", "first", "seconds"])

    return run


def _opened(asked: pa.ChunkedArray, filed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of every row whose second axis a query opens; ``filed`` is sorted."""
    seconds = asked.combine_chunks()
    query = np.repeat(np.arange(len(seconds)), seconds.value_lengths().to_numpy())
    axis = seconds.flatten().to_numpy()
    start, end = np.searchsorted(filed, axis), np.searchsorted(filed, axis, "right")
    n = end - start
    return np.repeat(query, n), np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)


def _best(k: int, kind: str):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(rows):
            second = rows["seconds"].combine_chunks().flatten().to_numpy()  # one for each row
            order = np.argsort(second, kind="stable")
            read = lambda t: np.stack([np.frombuffer(v, kind) for v in t["vector"].to_pylist()]).astype(np.float64)
            q, r, q_ids, r_ids = read(queries), read(rows)[order], queries["id"].to_numpy(), rows["id"].to_numpy()[order]
            q_norm, r_norm = np.sqrt((q * q).sum(1)), np.sqrt((r * r).sum(1))
            i, j = _opened(queries["seconds"], second[order])
            apart = q_ids[i] != r_ids[j]
            i, j = i[apart], j[apart]
            # Row by row, so that equal vectors get equal scores.
            score = np.concatenate([np.zeros(0), *((r[b] * q[a]).sum(1) / (r_norm[b] * q_norm[a])
                                                   for a, b in ((i[at:at + _PAIRS], j[at:at + _PAIRS]) for at in range(0, len(i), _PAIRS)))])
            order = np.lexsort((r_ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            top = np.arange(len(i)) - np.searchsorted(i, i) < k
            found = [q_ids[i[top]], r_ids[j[top]], score[top]]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    return run


def _pack(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for v in batch.column(1).to_pylist():
                x = np.array([np.nan if c is None else c for c in v or []], kind)
                packed.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "vector"])

    return run


def _search(vectors: DataFrame, queries: DataFrame, k: int, kind: str, tables: range, probes: int | None = None) -> DataFrame:
    schema = "id long, vector binary, size int, table int, first int, seconds array<int>"
    key = ["size", "table", "first"]
    filed = vectors.mapInArrow(_file(kind, tables, 1), schema)
    asked = queries.mapInArrow(_file(kind, tables, probes), schema)
    pieces = lambda d, name: d.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    blocks = materialize(pieces(filed, "row_blocks").join(pieces(asked, "query_blocks"), key))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = filed.join(blocks, key).withColumn("i", own("row_blocks")).withColumn("j", every("query_blocks"))
    asks = asked.join(blocks, key).withColumn("j", own("query_blocks")).withColumn("i", every("row_blocks"))
    block = [*key, "i", "j"]
    cut = lambda d: d.select("id", "vector", "seconds", *block).groupBy(*block)
    found = cut(asks).cogroup(cut(rows)).applyInArrow(_best(k, kind), "query_id long, vec_id long, score double")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def _ranked(found: DataFrame) -> DataFrame:
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows by cosine found for every row that ``is_query`` selects, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id. Null and zero vectors, those with a null or non-finite
    component and rows with a null id take no part; vectors of another length are
    not compared. ``probes`` is the number of buckets that a query opens in each table of the first half.
    A query that finds fewer than ``k`` rows there, or none near enough for buckets to spare work, is compared with
    all. Of rows that repeat an id, each pair keeps its best score.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    valid = source.where("id is not null")
    kind = "f4" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "f8"
    packed = materialize(valid.select("id", "vector").mapInArrow(_pack(kind), "id long, vector binary").where("vector is not null"))
    queries = packed.join(valid.where("asks").select("id").distinct(), "id", "left_semi")
    half = (tables + 1) // 2
    found = materialize(_search(packed, queries, k, kind, range(half), probes))
    share = _ranked(found).where(F.col("rank") == k).select(F.col("query_id").alias("id"), (REACH * F.exp(-FALL * F.col("score"))).alias("share"))
    asked = materialize(queries.join(share, "id", "left").select("id", "vector", F.coalesce("share", F.lit(1.0)).alias("share")))
    near = F.col("share") * max(1, tables - half) < 1
    parts = [found, _search(packed, asked.where(near), k, kind, range(half, tables))]
    if not (far := asked.where(~near)).isEmpty():
        parts.append(_search(packed, far.withColumn("share", F.lit(1.0)), k, kind, range(1)))
    found = reduce(DataFrame.unionByName, parts).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return _ranked(found).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
