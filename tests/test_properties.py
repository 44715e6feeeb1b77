"""Property tests: the hour rule against a plain-Python version on random times (clock
changes included), and laws of the block-list filter."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jamlens.operators import labels as lab
from jamlens.operators import occurrences as occ
from jamlens.plans import tables
from jamlens.schemas import HOUR_COLUMNS, OCCURRENCE_SCHEMA

EASTERN = ZoneInfo("America/New_York")
# Instants near the 2024 clock changes and ordinary days.
ANCHORS = [dt.datetime(2024, 3, 10, 6, 0), dt.datetime(2024, 11, 3, 5, 0), dt.datetime(2024, 6, 1, 12, 0),
           dt.datetime(2024, 1, 15, 3, 0)]


def expected_hours(start: dt.datetime, end: dt.datetime, minutes: int, miles: float) -> list[float]:
    total = minutes * miles
    ls = start.replace(tzinfo=dt.timezone.utc).astimezone(EASTERN)
    le = end.replace(tzinfo=dt.timezone.utc).astimezone(EASTERN)
    sh, sm, eh, em = ls.hour, ls.minute, le.hour, le.minute
    out = []
    for h in range(24):
        if h < sh or h > eh:
            v = 0.0
        elif sh == eh:
            v = total
        elif minutes == 0:
            v = 0.0
        elif h == sh:
            v = total * ((60 - sm) / minutes)
        elif h == eh:
            v = total * (em / minutes)
        else:
            v = total * (60 / minutes)
        out.append(v)
    return out


row = st.tuples(
    st.sampled_from(ANCHORS),
    st.integers(min_value=-180 * 60, max_value=180 * 60),   # start offset, seconds
    st.integers(min_value=0, max_value=30 * 60 * 60),       # length, seconds
    st.integers(min_value=-3, max_value=3),                 # vendor minutes off the elapsed time
    st.integers(min_value=0, max_value=3000),               # queue length, hundredths of a mile
    st.integers(min_value=0, max_value=999),                # milliseconds
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=50, max_size=120))
def test_hour_rule_matches_python(spark, rows):
    data, want = [], {}
    for i, (anchor, off, length, skew, miles100, ms) in enumerate(rows):
        start = anchor + dt.timedelta(seconds=off, milliseconds=ms)
        end = start + dt.timedelta(seconds=length)
        minutes = max(0, round(length / 60) + skew)
        miles = miles100 / 100
        data.append((i, f"id{i}", start.isoformat(timespec="milliseconds") + "Z", end.isoformat() + "Z", "A", "B",
                     "Northbound", minutes, 0.0, 0.0, miles, 0.0, 0.0, 0.0, 0.0))
        want[f"id{i}"] = expected_hours(start, end, minutes, miles)
    got = spark.createDataFrame(data, OCCURRENCE_SCHEMA).transform(occ.enrich).select("Id", *HOUR_COLUMNS).collect()
    for r in got:
        for h, c in enumerate(HOUR_COLUMNS):
            assert abs(r[c] - want[r.Id][h]) <= 1e-9 * max(1.0, abs(want[r.Id][h])), (r.Id, h)


def test_block_list_filter_is_idempotent_and_partition_independent(spark, odd):
    occ_df, labels = tables.occurrences(spark, odd), tables.duplicate_labels(spark, odd)
    once = lab.drop_labelled_duplicates(occ_df, labels)
    twice = lab.drop_labelled_duplicates(once, labels)
    shuffled = lab.drop_labelled_duplicates(occ_df.repartition(7), labels.repartition(3))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_block_list_edge_cases(spark):
    schema = "Id string, label string"
    # Made-up ids: a and d carry a No, d also a Yes; a null id is labelled No.
    labels = spark.createDataFrame([("a", "No"), ("b", "Yes"), ("d", "Yes"), ("d", "No"), (None, "No"),
                                    ("e", "no"), ("f", "No ")], schema)
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("c",), ("d",), (None,), ("e",), ("f",)], "Id string")
    got = sorted((r.Id or "") for r in lab.drop_labelled_duplicates(rows, labels).collect())
    assert got == ["", "b", "c", "c", "e", "f"]
