"""Whitening embeddings by their leading principal components, found with Jacobi-Davidson.

The covariance matrix is never formed. It is only multiplied with a few vectors at a
time, by a pass over the centred data on the executors; the driver holds nothing larger
than these vectors. A small subspace gives the best eigenvectors so far (Rayleigh-Ritz);
each is improved by a projected correction equation, solved with a few steps of MINRES,
and the solutions widen the subspace. What has reached double precision is locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.sinks.warehouse import materialize

COMPONENTS = 4
#: Entries are rounded down to this fraction, so that equal vectors are found and sums are exact.
LEVELS = 256

#: Steps of MINRES for one correction, and the share of the residual at which it may stop.
INNER_STEPS, INNER_REST = 12, 0.02
#: The subspace is cut back when it is wider than so many times the vectors that are improved together.
WIDEST = 8
#: Rows into which the tasks' sums are added up before the driver reads them.
SUM_TASKS = 4


def _pack(levels: int):
    """Whole numbers of every finite vector, in the fewest bytes that hold them all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, sizes = [], []
            for v in batch.column(1).to_pylist():
                c = np.array([np.nan if e is None else e for e in v or []], np.float64)
                if len(c) and np.isfinite(c).all():
                    x = np.clip(np.floor(levels * c), -2.0**62, 2.0**62).astype(np.int64)
                    kind = next(k for k in (np.int16, np.int32, np.int64) if np.iinfo(k).min <= x.min() and x.max() <= np.iinfo(k).max)
                    packed.append(x.astype(kind).tobytes())
                else:
                    packed.append(None)
                sizes.append(len(c))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())], names=["id", "size", "x"])

    return run


def _matrices(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, their vectors as a matrix), for each width of the packed numbers."""
    lengths = pc.binary_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        data = b"".join(column.take(pa.array(rows)).to_pylist())
        yield rows, np.frombuffer(data, f"i{length // size}").reshape(-1, size)


def _added(rows: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``of(matrix)`` over all rows. Each task adds up its own, a few tasks add those, and the driver gets the rest."""
    spark_kind = "array<double>" if kind is np.float64 else "array<long>"

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _matrices(batch.column(0), size):
                part = of(x)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(kind)))], names=["total"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.array(t.as_py(), kind) for batch in batches for t in batch.column(0)]
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array([sum(totals).tolist()], pa.list_(pa.from_numpy_dtype(kind)))], names=["total"])

    parts = rows.select("x").mapInArrow(summed, f"total {spark_kind}").repartition(SUM_TASKS).mapInArrow(joined, f"total {spark_kind}")
    return sum(np.array(r["total"], kind) for r in parts.collect())


def _minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray) -> np.ndarray:
    """Approximate solutions of ``apply(x) = b``, column by column but with one call for all columns."""
    norm = lambda v: np.sqrt((v * v).sum(0))
    over = lambda a, d: a / np.where(d == 0, np.inf, d)  # a column that is solved adds nothing more
    x, before, v, beta = np.zeros_like(b), np.zeros_like(b), b, norm(b)
    w_old, w, rest, start = np.zeros_like(b), np.zeros_like(b), beta, beta
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        q = over(v, beta)
        image = apply(q)
        alpha = (q * image).sum(0)
        v_next = image - alpha * q - beta * before
        beta_next = norm(v_next)
        pivot = cos * alpha - cos_old * sin * beta
        length = np.hypot(pivot, beta_next)
        w_old, w = w, over(q - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w, length)
        cos_old, cos, sin_old, sin = cos, over(pivot, length), sin, over(beta_next, length)
        x = x + cos * rest * w
        rest = -sin * rest
        before, v, beta = q, v_next, beta_next
        if (np.abs(rest) <= INNER_REST * start).all():
            break
    return x


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``others``."""
    basis = np.concatenate(others, 1)
    new = new / np.maximum(np.sqrt((new * new).sum(0)), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
    left, values, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, values > 1e-10][:, :len(new) - basis.shape[1]]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their eigenvectors, as columns, of a symmetric positive matrix.

    ``product`` multiplies the matrix with the columns that it is given.
    """
    width = min(size, count + 2)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((size, width)))[0]
    image = product(basis)
    locked, values = np.zeros((size, 0)), []
    while True:
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, basis, image = ritz[::-1], basis @ turn[:, ::-1], image @ turn[:, ::-1]
        residual = image - basis * ritz
        precise = 64 * np.finfo(float).eps * np.sqrt(size) * max([*values, ritz[0]], default=0.0)
        whole = locked.shape[1] + basis.shape[1] == size
        done = 0
        while done < len(ritz) and len(values) < count and (whole or np.sqrt((residual[:, done] ** 2).sum()) <= precise):
            values.append(ritz[done])
            done += 1
        locked = np.concatenate([locked, basis[:, :done]], 1)
        if len(values) == min(count, size):
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        basis, image, residual, ritz = basis[:, done:], image[:, done:], residual[:, done:], ritz[done:]
        if basis.shape[1] > WIDEST * width:
            basis, image = basis[:, :2 * width], image[:, :2 * width]
        near = min(width, basis.shape[1])
        found = np.concatenate([locked, basis[:, :near]], 1)
        apart = lambda v: v - found @ (found.T @ v)
        corrections = _minres(lambda v: apart(product(v) - v * ritz[:near]), -apart(residual[:, :near]))
        new = _orthonormal(corrections, locked, basis)
        if not new.shape[1]:  # the corrections lie in the subspace already: go on in a new direction
            new = _orthonormal(np.random.default_rng(len(ritz)).standard_normal((size, width)), locked, basis)
        basis, image = np.concatenate([basis, new], 1), np.concatenate([image, product(new)], 1)


def _project(size: int, n: int, sums: np.ndarray, values: np.ndarray, axes: np.ndarray, trace: float, error: float):
    k = len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch.column(1), size):
                x = x.astype(np.int64)
                centred = x - sums / n
                rough = (centred * n) ** 2
                apart = n * x - sums  # exact, unless the sum of its squares is beyond a long
                deviation = pa.array((apart * apart).sum(1), mask=rough.sum(1) >= 2.0**63)
                white = centred @ axes / np.sqrt(values)
                each = pa.array(np.repeat(np.arange(len(rows)), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()),
                     pa.array(np.full(len(each), n)), deviation.take(each), pa.array(white.ravel()), pa.array(np.tile(values / trace, len(rows))),
                     pa.array(np.full(len(each), error))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, levels: int = LEVELS, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Every vector's coordinates on the leading principal components, scaled to unit variance.

    Entries are first rounded down to ``1 / levels`` and counted in that unit. The
    components are fitted on the distinct vectors: ``n`` of them. Returns a row for each
    vector and component: ``component`` (from 1, by falling variance), ``deviation`` (the
    squared distance from the mean times ``n`` squared, exact; null if beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Null and empty vectors, those with a null or non-finite entry, and those of another
    length than most take no part. Repeated rows and null ids come back as they are.
    Directions without variance are no components, so equal vectors alone give no rows.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = materialize(rows.mapInArrow(_pack(levels), f"id {kind}, size int, x binary").where("x is not null"))
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = rows.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    size, rows = common["size"], rows.where(F.col("size") == common["size"]).select("id", "x")
    distinct = materialize(rows.select("x").distinct())
    n, *sums = _added(distinct, size, lambda x: np.append(len(x), x.sum(0, dtype=np.int64)), np.int64).tolist()
    sums = np.array(sums)
    mean = sums / n
    trace = float(_added(distinct, size, lambda x: ((x - mean) ** 2).sum(keepdims=True).ravel(), np.float64)[0]) / n

    def covariance_times(v: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ v)).ravel()

        return _added(distinct, size, part, np.float64).reshape(v.shape) / n

    values, axes = leading_eigenvectors(covariance_times, size, min(components, size)) if trace else (np.zeros(0), np.zeros((size, 0)))
    varied = values > 1e-12 * trace
    values, axes = values[varied], axes[:, varied]
    error = 0.0
    if len(values):
        covariance = axes.T @ covariance_times(axes) / np.sqrt(np.outer(values, values))
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return rows.mapInArrow(_project(size, n, sums, values, axes, trace, error), schema).withColumnRenamed("id", id_col)


def whitened_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings on their four leading principal components."""
    return whitened_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
