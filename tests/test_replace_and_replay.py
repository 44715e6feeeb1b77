"""Failure behaviour: a failed rebuild leaves the old tables readable, and a streaming
batch that dies after writing is replayed without adding rows twice."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from jamlens.plans import tables
from jamlens.plans.summaries import refresh_summaries
from jamlens.sinks.warehouse import publication, read_current, replace_table
from jamlens.streaming import jobs as st


def test_failed_refresh_keeps_previous_tables(spark, odd):
    root = tempfile.mkdtemp(prefix="refresh-")
    fact = tables.bottlenecks_wide(spark, odd)
    refresh_summaries(fact, f"{root}/counts", f"{root}/impact")
    before = read_current(spark, f"{root}/impact").collect()
    broken = fact.withColumn("Hour3", F.when(F.col("Hour3") > -1, F.raise_error(F.lit("boom"))).otherwise(F.col("Hour3")))
    with pytest.raises(Exception):
        refresh_summaries(broken, f"{root}/counts", f"{root}/impact")
    assert sorted(read_current(spark, f"{root}/impact").collect()) == sorted(before)


def test_replace_table_swaps_only_complete_output(spark):
    root = tempfile.mkdtemp(prefix="replace-")
    replace_table(spark.range(5), f"{root}/t")
    with pytest.raises(Exception):
        replace_table(spark.range(5).select(F.raise_error(F.lit("fail")).alias("id")), f"{root}/t")
    assert read_current(spark, f"{root}/t").count() == 5
    replace_table(spark.range(3), f"{root}/t")
    assert read_current(spark, f"{root}/t").count() == 3


def test_ingest_batch_crash_after_write_is_replayed_without_repeats(spark, sf01, monkeypatch):
    files = tables.archives(spark, sf01).collect()
    root = tempfile.mkdtemp(prefix="crash-")
    landing = os.path.join(root, "landing")
    for r in files:
        target = os.path.join(landing, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r["content"]))
    labels = tables.duplicate_labels(spark, sf01)
    real = st.refresh_summaries_for_dates
    calls = {"n": 0}

    def crash_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost after the fact write")
        return real(*args, **kwargs)

    monkeypatch.setattr(st, "refresh_summaries_for_dates", crash_once)

    def ingest():
        return st.ingest_new_reports(spark, landing, labels, f"{root}/fact", f"{root}/counts", f"{root}/impact",
                                     f"{root}/ck", f"{root}/skipped", files_per_batch=2)

    with pytest.raises(Exception):
        ingest()
    got = ingest()
    monkeypatch.setattr(st, "refresh_summaries_for_dates", real)
    clean_root = tempfile.mkdtemp(prefix="clean-")
    want = st.ingest_new_reports(spark, landing, labels, f"{clean_root}/fact", f"{clean_root}/counts",
                                 f"{clean_root}/impact", f"{clean_root}/ck", f"{clean_root}/skipped")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    a = read_current(spark, f"{root}/counts")
    b = read_current(spark, f"{clean_root}/counts")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_groups_treats_null_keys_as_equal_and_replays_cleanly(spark):
    from jamlens.streaming.upsert import upsert_groups

    target = os.path.join(tempfile.mkdtemp(prefix="upsert-groups-"), "t")
    first = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k1 string, k2 string, n int")
    upsert_groups(first, target, ["k1", "k2"], buckets=4)
    second = spark.createDataFrame([("a", None, 5)], "k1 string, k2 string, n int")
    upsert_groups(second, target, ["k1", "k2"], buckets=4)
    upsert_groups(second, target, ["k1", "k2"], buckets=4)
    got = sorted((r.k1, r.k2, r.n) for r in spark.read.parquet(target).collect())
    assert got == [("a", None, 5), ("b", "x", 2)]


def test_a_batch_cut_off_while_replacing_buckets_is_finished_on_replay(spark, monkeypatch):
    from jamlens.streaming import upsert

    root = tempfile.mkdtemp(prefix="cut-off-")
    target, journal = f"{root}/table", f"{root}/merged-1"
    upsert.upsert_groups(spark.createDataFrame([(i, "old") for i in range(20)], "k int, v string"), target, ["k"], buckets=2)
    batch = spark.createDataFrame([(0, "new"), (1, "new"), (2, "new"), (99, "new")], "k int, v string")

    def dies_after_deleting(df, path, partition_by):
        for name in os.listdir(path):
            if name.startswith("bucket="):
                shutil.rmtree(os.path.join(path, name))
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(upsert, "overwrite_partitions", dies_after_deleting)
        with pytest.raises(RuntimeError, match="lost"):
            upsert.upsert_groups(batch, target, ["k"], buckets=2, journal=journal)
    upsert.upsert_groups(batch, target, ["k"], buckets=2, journal=journal)
    got = {r.k: r.v for r in spark.read.parquet(target).collect()}
    assert got == {k: "new" if k in (0, 1, 2, 99) else "old" for k in [*range(20), 99]}
