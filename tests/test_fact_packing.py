"""Packing many small loads of the fact: no row changes, and loads can still be written again."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jamlens.plans import tables
from jamlens.plans.maintenance import upsert_revised_in_place
from jamlens.sinks import fact as fact_store
from jamlens.sinks.warehouse import current_path


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def loads(spark, odd):
    """The odd fact as 30 loads, with repeated rows and nulls, and the folder they lie in."""
    rows = tables.bottlenecks_wide(spark, odd).withColumn(
        fact_store.LOAD_ID, F.concat(F.lit("load-"), F.pmod(F.hash("Id"), F.lit(30)).cast("string")))
    path = f"{tempfile.mkdtemp(prefix='packing-')}/fact"
    fact_store.write_loads(rows, path)
    return rows, path


def test_packed_loads_keep_their_rows_and_can_be_written_again(spark, loads):
    rows, path = loads
    assert same(fact_store.pack_fact(spark, path), rows.drop(fact_store.LOAD_ID))
    assert [n for n in os.listdir(current_path(spark, path)) if "=" in n] == [f"{fact_store.LOAD_ID}={fact_store.PACKED}"]
    assert same(fact_store.stored_rows(spark, path), rows)

    again = rows.where(f"{fact_store.LOAD_ID} = 'load-3'").limit(5)
    ids = spark.createDataFrame([("load-3",), ("load-4",)], f"{fact_store.LOAD_ID} string")
    want = rows.where(f"{fact_store.LOAD_ID} not in ('load-3', 'load-4')").unionByName(again)
    for _ in range(2):  # a replay changes nothing
        fact_store.write_loads(again, path, ids)
        assert same(fact_store.stored_rows(spark, path), want)
    assert same(fact_store.read_loads(spark, path, ids), again.drop(fact_store.LOAD_ID))
    fact_store.pack_fact(spark, path)
    assert same(fact_store.stored_rows(spark, path), want)


def test_a_failed_packing_leaves_the_old_loads(spark, loads, monkeypatch):
    rows, path = loads
    with monkeypatch.context() as m:
        m.setattr(fact_store, "_layout", lambda df: df.withColumn("Id", F.raise_error(F.lit("lost"))))
        with pytest.raises(Exception, match="lost"):
            fact_store.pack_fact(spark, path)
    assert same(fact_store.stored_rows(spark, path), rows)


def test_revisions_reach_packed_loads(spark, odd, loads):
    _, path = loads
    occurrences, labels = tables.occurrences(spark, odd), tables.duplicate_labels(spark, odd)
    before = upsert_revised_in_place(spark, path, occurrences, labels)
    want = before.collect()
    fact_store.pack_fact(spark, path)
    after = upsert_revised_in_place(spark, path, occurrences, labels)
    assert sorted(map(str, after.collect())) == sorted(map(str, want))


def test_only_loads_without_rows_are_marked(spark, loads):
    rows, path = loads
    ids = rows.select(fact_store.LOAD_ID).distinct()
    fact_store.write_loads(rows, path, ids)
    assert spark.read.parquet(path).count() == rows.count()
    fact_store.write_loads(rows.limit(0), path, ids)
    assert fact_store.stored_rows(spark, path).isEmpty() and spark.read.parquet(path).count() == ids.count()
