"""Wide fact construction and duplicate reviews, checked against DuckDB SQL."""

from __future__ import annotations

import pytest
from sql_compare import assert_matches_sql

from jamlens.plans import facts


@pytest.mark.parametrize(
    "job,sql",
    [
        (facts.allocate_hours_job, facts.ALLOCATED_HOURS_SQL),
        (facts.localize_occurrences_job, facts.LOCALIZED_OCCURRENCES_SQL),
        (facts.wide_occurrences_job, facts.WIDE_OCCURRENCES_SQL),
        (facts.conform_wide_job, facts.CONFORMED_WIDE_SQL),
        (facts.labelled_duplicate_ids_job, facts.BLOCK_LIST_SQL),
        (facts.drop_labelled_duplicates_job, facts.KEPT_OCCURRENCES_SQL),
        (facts.dedup_stats_job, facts.DEDUP_STATS_SQL),
        (facts.label_conflicts_job, facts.LABEL_CONFLICTS_SQL),
        (facts.label_coverage_job, facts.LABEL_COVERAGE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)
