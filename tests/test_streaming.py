"""Streaming jobs: results equal their batch versions, also across restarts with new input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jamlens.operators import quality as qa
from jamlens.operators import summaries as summ
from jamlens.plans import facts, tables
from jamlens.streaming import jobs as st


def _rounded(df):
    # Double sums depend on the order rows are added in; compare them to 1e-6.
    return df.select(*[F.round(F.col(f.name), 6).alias(f.name) if f.dataType.typeName() == "double"
                       else F.col(f.name) for f in df.schema.fields])


def _same(a, b):
    a, b = _rounded(a), _rounded(b.select(*a.columns))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_input(spark, odd):
    """The odd occurrence rows split into 6 Parquet files, shuffled, landed in two waves."""
    folder = tempfile.mkdtemp(prefix="occ-stream-")
    occ = tables.occurrences(spark, odd).withColumn("_part", F.pmod(F.xxhash64("Id", "report_file", "StartDate"), F.lit(6)))
    for i in range(6):
        occ.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"src/p{i}"))
    return folder


def _land(split_input, parts):
    landing = os.path.join(split_input, "landing")
    os.makedirs(landing, exist_ok=True)
    for i in parts:
        src = os.path.join(split_input, f"src/p{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"p{i}-{name}"))
    return landing


def test_streams_across_restart_equal_batch(spark, odd, split_input):
    labels = tables.duplicate_labels(spark, odd)
    out = tempfile.mkdtemp(prefix="stream-out-")
    landing = _land(split_input, [3, 0, 5])

    def run_all():
        stream = st.occurrence_stream(spark, landing, files_per_batch=1)
        hourly = st.streaming_hourly_impact(stream, labels, f"{out}/counts", f"{out}/impact", f"{out}/ck1")
        latest = st.streaming_latest_occurrences(st.occurrence_stream(spark, landing, files_per_batch=2),
                                                 f"{out}/latest", f"{out}/ck2", buckets=8)
        quality = st.streaming_report_quality(st.occurrence_stream(spark, landing, files_per_batch=1),
                                              f"{out}/state", f"{out}/ck3", buckets=8)
        return hourly, latest, quality

    run_all()
    _land(split_input, [1, 4, 2])
    hourly, latest, quality = run_all()
    occ = tables.occurrences(spark, odd)
    wide = facts.wide_occurrences(occ, labels)
    want_hourly = summ.summaries_long(wide.where(F.col("StartDateET").isNotNull()))
    _same(hourly.select(*want_hourly.columns), want_hourly)
    _same(latest, qa.latest_occurrences(occ))
    _same(quality, qa.report_quality(occ))
    # A restart with nothing new changes nothing.
    hourly2, latest2, quality2 = run_all()
    _same(hourly2, hourly)
    _same(latest2, latest)
    _same(quality2, quality)
