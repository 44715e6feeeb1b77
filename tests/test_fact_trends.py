"""Fact maintenance and trend reports against DuckDB SQL and their laws."""

from __future__ import annotations

import pytest
from sql_compare import assert_matches_sql
from pyspark.sql import functions as F

from jamlens.operators import fact as ft
from jamlens.plans import maintenance as m
from jamlens.plans import quality as q
from jamlens.plans import tables
from jamlens.plans import trends as t
from jamlens.sinks.warehouse import read_current

CASES = [
    (m.midnight_loss_report_job, m.MIDNIGHT_LOSS_SQL),
    (m.allocation_gap_job, m.ALLOCATION_GAP_SQL),
    (m.wide_fact_repeats_job, m.WIDE_FACT_REPEATS_SQL),
    (m.dedupe_wide_fact_job, m.DEDUPE_WIDE_FACT_SQL),
    (m.purge_labelled_from_fact_job, m.PURGE_LABELLED_SQL),
    (q.latest_occurrences_job, q.LATEST_OCCURRENCES_SQL),
    (t.corridor_hourly_impact_job, t.CORRIDOR_HOURLY_IMPACT_SQL),
    (t.direction_hour_profile_job, t.DIRECTION_HOUR_PROFILE_SQL),
    (t.weekday_hour_profile_job, t.WEEKDAY_HOUR_PROFILE_SQL),
    (t.monthly_impact_totals_job, t.MONTHLY_IMPACT_TOTALS_SQL),
    (t.peak_hour_per_day_job, t.PEAK_HOUR_SQL),
    (t.rolling_7day_impact_job, t.ROLLING_7DAY_SQL),
    (t.daily_impact_change_job, t.DAILY_IMPACT_CHANGE_SQL),
    (t.anomalous_days_job, t.ANOMALOUS_DAYS_SQL),
    (t.top_bottleneck_locations_job, t.TOP_LOCATIONS_SQL),
    (t.monthly_location_rank_job, t.MONTHLY_LOCATION_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_upsert_is_idempotent_and_ids_unique(spark, odd):
    fact = tables.bottlenecks_wide(spark, odd)
    occ = tables.occurrences(spark, odd)
    labels = tables.duplicate_labels(spark, odd)
    once = (
        ft.upsert_revised_occurrences(fact, occ, labels))
    twice = ft.upsert_revised_occurrences(once, occ, labels)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    new_ids = q.latest_occurrences_job(spark, odd).select("Id")
    per_id = once.join(new_ids, "Id").groupBy("Id").count().where(F.col("count") != 1)
    assert per_id.count() == 0


def test_dedupe_is_idempotent(spark, odd):
    fact = tables.bottlenecks_wide(spark, odd)
    once = ft.dedupe_wide_fact(fact)
    assert once.count() == ft.dedupe_wide_fact(once).count()
    assert fact.exceptAll(fact).count() == 0
    assert fact.subtract(once).count() == 0


def test_in_place_upsert_equals_whole_table_upsert(spark, odd):
    import tempfile

    from jamlens.plans.maintenance import upsert_revised_in_place
    from jamlens.sinks import fact as fact_store

    root = tempfile.mkdtemp(prefix="upsert-")
    fact_path = f"{root}/fact"
    fact = tables.bottlenecks_wide(spark, odd)
    # One load per month of data, so the merge has to pick the touched ones.
    fact_store.write_loads(fact.withColumn("load_id", F.date_format("StartDateET", "yyyy-MM")), fact_path)
    occ, labels = tables.occurrences(spark, odd), tables.duplicate_labels(spark, odd)
    want = ft.upsert_revised_occurrences(fact, occ, labels)
    once = upsert_revised_in_place(spark, fact_path, occ, labels)
    assert once.exceptAll(want).count() == 0 and want.exceptAll(once).count() == 0
    twice = upsert_revised_in_place(spark, fact_path, occ, labels)
    assert twice.exceptAll(want).count() == 0 and want.exceptAll(twice).count() == 0
    # A later batch (reports from mid-2024 on) keeps the earlier revisions of other ids.
    some = occ.where(F.col("report_file") >= "bottlenecks_2024-06")
    third = upsert_revised_in_place(spark, fact_path, some, labels)
    want3 = ft.upsert_revised_occurrences(want, some, labels)
    assert third.exceptAll(want3).count() == 0 and want3.exceptAll(third).count() == 0


def test_purge_rebuilds_summaries_over_the_purged_fact(spark, odd):
    import tempfile

    from jamlens.operators import summaries as summ

    warehouse = tempfile.mkdtemp(prefix="purge-")
    purged = m.purge_labelled_from_fact_job(spark, odd, warehouse)
    impact = read_current(spark, f"{warehouse}/hourly_impact")
    want = summ.hourly_impact(purged)
    r = [F.round(c, 6).alias(c) if c in ("TotalImpactFactor", "ImpactFactor") else F.col(c) for c in want.columns]
    a, b = impact.select(*r), want.select(*r)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = ft.purge_labelled_from_fact(purged, tables.duplicate_labels(spark, odd))
    assert again.exceptAll(purged).count() == 0 and purged.exceptAll(again).count() == 0
