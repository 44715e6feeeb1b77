"""Date-by-hour summaries, checked against DuckDB SQL and their laws."""

from __future__ import annotations

import pytest
from sql_compare import assert_matches_sql
from pyspark.sql import functions as F

from jamlens.plans import summaries


@pytest.mark.parametrize(
    "job,sql",
    [
        (summaries.daily_hour_counts_job, summaries.DAILY_HOUR_COUNTS_SQL),
        (summaries.daily_hour_impact_job, summaries.DAILY_HOUR_IMPACT_SQL),
        (summaries.hourly_counts_job, summaries.HOURLY_COUNTS_SQL),
        (summaries.hourly_impact_job, summaries.HOURLY_IMPACT_SQL),
        (summaries.refresh_summaries_job, summaries.SUMMARIES_SQL),
        (summaries.occurrence_hours_job, summaries.OCCURRENCE_HOURS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_day_total_law_and_24_rows(spark, odd):
    df = summaries.hourly_impact_plan(spark, odd)
    per_day = df.groupBy("DateET").agg(F.count("*").alias("n"), F.sum("ImpactFactor").alias("s"),
                                       F.first("TotalImpactFactor").alias("t"))
    bad = per_day.where((F.col("n") != 24) | (F.abs(F.col("s") - F.col("t")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("t"))))
    assert bad.count() == 0


def test_date_with_only_a_midnight_row_gives_24_zero_rows(spark):
    from jamlens.operators import occurrences as occ
    from jamlens.operators import summaries as summ
    from jamlens.schemas import OCCURRENCE_SCHEMA

    # 23:30 to 00:30 local on 2024-01-10: the hour rule books nothing.
    row = (1, "q1", "2024-01-11T04:30:00.000Z", "2024-01-11T05:30:00.000Z", "A", "B", "Northbound", 60,
           0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0)
    wide = spark.createDataFrame([row], OCCURRENCE_SCHEMA).transform(occ.to_wide)
    impact = summ.hourly_impact(wide).collect()
    counts = summ.hourly_counts(wide).collect()
    import datetime as dt

    assert len(impact) == 24 and {r.DateET for r in impact} == {dt.date(2024, 1, 10)}
    assert all(r.ImpactFactor == 0.0 and r.TotalImpactFactor == 0.0 for r in impact)
    assert len(counts) == 24 and all(r.Count == 0 and r.TotalCount == 0 for r in counts)
