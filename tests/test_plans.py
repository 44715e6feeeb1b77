"""Plan shapes that matter at scale: no Python in the core path, one exchange per summary,
filters and column pruning reaching the Parquet scan, bounded top-k per month."""

from __future__ import annotations

import pytest

from jamlens.operators import dimensions
from jamlens.plans import crosswalk, facts, quality, summaries, tables, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_fact_has_no_python_evaluation(spark, sf01):
    plan = _plan(facts.wide_occurrences_job(spark, sf01))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_hourly_summary_has_one_exchange_and_prunes_columns(spark, sf01):
    df = summaries.hourly_impact_plan(spark, sf01)
    plan = _plan(df)
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<StartDateET:timestamp_ntz,Hour0:double" in plan
    assert "TotalImpactFactor:double" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_window_filter_reaches_parquet(spark, sf01):
    plan = _plan(quality.occurrences_in_window_job(spark, sf01))
    assert "PushedFilters: [IsNotNull(StartDate), GreaterThanOrEqual(StartDate," in plan


def test_monthly_rank_limits_rows_per_month_before_shuffle(spark, sf01):
    plan = _plan(trends.monthly_location_rank_job(spark, sf01))
    assert "WindowGroupLimit" in plan


def test_corridor_join_broadcasts_only_when_small(spark, sf01):
    labels = tables.duplicate_labels(spark, sf01)
    small = crosswalk.duplicate_audit(labels, tables.corridors(spark, sf01))
    assert "BroadcastHashJoin" in _plan(small) or "BroadcastExchange" in _plan(small)


def test_point_box_join_without_broadcast_gives_same_rows(spark, sf01):
    from pyspark.sql import functions as F

    labels = tables.duplicate_labels(spark, sf01).where(F.col("label") == "No")
    corridors = tables.corridors(spark, sf01)
    a = dimensions.points_in_boxes(labels, corridors).select("corridor", "label_file", "row_index")
    b = dimensions.points_in_boxes(labels, corridors, max_rows=0).select("corridor", "label_file", "row_index")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["latest_occurrences_job"])
def test_latest_version_is_a_partial_aggregation(spark, sf01, name):
    plan = _plan(getattr(quality, name)(spark, sf01))
    assert "partial_max" in plan and "Window" not in plan
