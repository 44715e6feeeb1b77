"""Recall and exact scores against brute force."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jamlens.llm.nearest_vectors import FALL, PROBES, REACH, TABLES, _file, nearest_vectors, nearest_vectors_job


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    v, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    got = {}
    for r in nearest_vectors_job(spark, folder).collect():
        got.setdefault(r["query_id"], {})[r["vec_id"]] = (r["rank"], r["score"])
    hits = []
    for i in np.flatnonzero(ids % 50 == 0):
        cosine = v @ v[i]
        cosine[i] = -2
        best = set(ids[np.lexsort((ids, -cosine))[:5]].tolist())
        hits.append(len(best & set(got[ids[i]])) / 5)
        place = {int(x): n for n, x in enumerate(ids)}
        assert sorted(rank for rank, _ in got[ids[i]].values()) == [1, 2, 3, 4, 5]
        assert all(abs(cosine[place[x]] - score) < 1e-12 for x, (_, score) in got[ids[i]].items())
    print("recall", np.mean(hits))
    assert np.mean(hits) >= 0.93


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]),
            (8, [1.0]), (9, [float("inf"), 1.0]), (None, [1.0, 0.0]), (1, [2.0, 0.0]), (10, [])]
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = nearest_vectors(docs, F.col("vec_id").isin(0, 4, 5, 8), 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0)]
    assert nearest_vectors(docs.limit(0), F.lit(True)).count() == 0


def test_searches_a_small_part_of_the_pairs(spark):
    """Counts the rows that the opened buckets hold, over all tables, for the vectors of the largest test size."""
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")).toPandas()
    vectors = pa.array([np.asarray(v, "f4").tobytes() for v in rows["embedding"]], pa.binary())
    batch = pa.RecordBatch.from_arrays([pa.array(rows["vec_id"]), vectors], names=["id", "vector"])
    place, unit = {x: n for n, x in enumerate(rows["vec_id"])}, np.stack(rows["embedding"]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cells = {}
    for b in _file("f4", range(TABLES), 1)([batch]):
        for i, table, first, second in zip(*(b[c].to_pylist() for c in ("id", "table", "first", "seconds"))):
            cells.setdefault((table, first, second[0]), []).append(place[i])
    asked = batch.filter(pa.array(rows["vec_id"] % 50 == 0))

    def opened(queries, tables, probes=None):
        met = {i: [] for i in queries["id"].to_pylist()}
        for b in _file("f4", tables, probes)([queries]):
            for i, table, first, seconds in zip(*(b[c].to_pylist() for c in ("id", "table", "first", "seconds"))):
                met[i] += [row for s in seconds for row in cells.get((table, first, s), [])]
        return met

    met = opened(asked, range(TABLES // 2), PROBES)
    fifth = [np.sort(unit[list({*found} - {place[i]})] @ unit[place[i]])[-5] for i, found in met.items()]
    asked = asked.append_column("share", pa.array(REACH * np.exp(-FALL * np.array(fifth))))
    share = sum(len(x) for m in (met, opened(asked, range(TABLES // 2, TABLES))) for x in m.values()) / (len(asked) * len(rows))
    print("share of pairs", share)
    assert share < 0.25


def test_rows_far_from_a_query_change_nothing_that_it_finds(spark):
    """Two tables find only some of the nearest; which ones must not depend on how many other rows there are."""
    rng = np.random.default_rng(4)
    near, far = np.zeros((400, 64)), np.zeros((3000, 64))
    near[:, :48], far[:, 48:] = rng.normal(size=(400, 48)), rng.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([near, far]))]
    few, many = (spark.createDataFrame(r, "vec_id long, embedding array<double>") for r in (rows[:400], rows))
    asks = (F.col("vec_id") < 400) & (F.col("vec_id") % 10 == 0)
    got = [sorted(map(tuple, nearest_vectors(d, asks, 3, tables=2).collect())) for d in (few, many)]
    assert len(got[0]) == 120 and got[0] == got[1]
