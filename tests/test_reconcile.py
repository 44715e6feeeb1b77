"""Reconciling the fact, settling figures and missing reports, on whole tables and small made-up ones."""

from __future__ import annotations

import datetime as dt

import pytest
from sql_compare import assert_matches_sql

from jamlens.operators import fact as ft
from jamlens.operators.reconcile import reconcile_fact
from jamlens.plans import quality, tables


@pytest.mark.parametrize("size", ["sf001", "sf01", "odd"])
def test_match_sql(spark, request, size):
    folder = request.getfixturevalue(size)
    assert_matches_sql(quality.reconcile_fact_job(spark, folder), quality.RECONCILED_SQL, folder)
    assert_matches_sql(quality.impact_settling_job(spark, folder), quality.SETTLING_SQL, folder)


def test_after_upsert_and_purge_only_unsourced_ids_remain(spark, sf01):
    fact, raw, labels = (read(spark, sf01) for read in (tables.bottlenecks_wide, tables.occurrences, tables.duplicate_labels))
    mended = ft.purge_labelled_from_fact(ft.upsert_revised_occurrences(fact, raw, labels), labels)
    assert {r["issue"] for r in reconcile_fact(mended, raw, labels).select("issue").distinct().collect()} <= {"unsourced"}
