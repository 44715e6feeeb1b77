"""Jobs that audit or rewrite the loaded wide fact.

Rewrites compute the new fact in full and swap it in with
:func:`~jamlens.sinks.warehouse.publication`, so readers see the old or the
new table, never a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamlens.operators import fact as ft
from jamlens.plans import tables
from jamlens.plans.summaries import COUNT_TABLE, IMPACT_TABLE, refresh_summaries
from jamlens.sinks import fact as fact_store
from jamlens.sinks.warehouse import publication, warehouse_root

FACT_TABLE = "bottlenecks_wide"


def midnight_loss_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date, fact rows that lost all impact by ending at an earlier clock hour."""
    return ft.midnight_loss_report(tables.bottlenecks_wide(spark, tables_dir))


def allocation_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose 24 hour values do not add up to their scored impact."""
    return ft.allocation_gap(tables.bottlenecks_wide(spark, tables_dir))


def wide_fact_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids loaded more than once, telling exact repeats from differing versions."""
    return ft.wide_fact_repeats(tables.bottlenecks_wide(spark, tables_dir))


def _replace_fact(spark: SparkSession, new_fact: DataFrame, warehouse: str | None) -> DataFrame:
    path = f"{warehouse_root(spark, warehouse)}/{FACT_TABLE}"
    with publication(spark) as put:
        return fact_store.put_fact(put, new_fact, path)


def dedupe_wide_fact_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the wide fact by its distinct rows and return it."""
    return _replace_fact(spark, ft.dedupe_wide_fact(tables.bottlenecks_wide(spark, tables_dir)), warehouse)


def upsert_revised_occurrences_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the latest raw versions into the fact by id and replace the fact with the result."""
    new_fact = ft.upsert_revised_occurrences(tables.bottlenecks_wide(spark, tables_dir),
                                             tables.occurrences(spark, tables_dir),
                                             tables.duplicate_labels(spark, tables_dir))
    return _replace_fact(spark, new_fact, warehouse)


def purge_labelled_from_fact_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Remove newly labelled duplicates from the fact, then rebuild both summaries."""
    purged = _replace_fact(spark, ft.purge_labelled_from_fact(tables.bottlenecks_wide(spark, tables_dir),
                                                              tables.duplicate_labels(spark, tables_dir)), warehouse)
    root = warehouse_root(spark, warehouse)
    refresh_summaries(purged, f"{root}/{COUNT_TABLE}", f"{root}/{IMPACT_TABLE}")
    return purged


# Reference SQL (DuckDB) stating what the jobs above return.
_HOUR_SUM = " + ".join(f"coalesce(Hour{h}, 0.0)" for h in range(24))
_ALL46 = ", ".join(
    ["BottleneckSummaryIndex", "Id", "StartDateUTC", "EndDateUTC", "FromIntersectionName", "ToIntersectionName",
     "Direction", "MaxDurationMinutes", "StartSegmentOffsetMiles", "EndSegmentOffsetMiles", "MaxLengthMiles",
     "FromPointLat", "FromPointLon", "ToPointLat", "ToPointLon", "StartDateET", "EndDateET", "StartHourET",
     "StartMinuteET", "EndHourET", "EndMinuteET", "TotalImpactFactor"] + [f"Hour{h}" for h in range(24)])
MIDNIGHT_LOSS_SQL = """
SELECT CAST(StartDateET AS DATE) AS DateET,
       count(*) FILTER (WHERE EndHourET < StartHourET) AS lost_rows,
       coalesce(sum(CASE WHEN EndHourET < StartHourET THEN coalesce(TotalImpactFactor, 0.0) ELSE 0.0 END), 0.0) AS lost_impact,
       count(*) AS day_rows
FROM bottlenecks_wide GROUP BY 1 HAVING count(*) FILTER (WHERE EndHourET < StartHourET) > 0"""
ALLOCATION_GAP_SQL = f"""
SELECT Id, StartDateET, StartHourET, EndHourET, TotalImpactFactor, hour_sum, TotalImpactFactor - hour_sum AS gap
FROM (SELECT *, {_HOUR_SUM} AS hour_sum FROM bottlenecks_wide
      WHERE TotalImpactFactor IS NOT NULL AND {' AND '.join(f'Hour{h} IS NOT NULL' for h in range(24))}) x
WHERE abs(TotalImpactFactor - hour_sum) > 1e-6 * greatest(1.0, abs(TotalImpactFactor))"""
WIDE_FACT_REPEATS_SQL = f"""
SELECT Id, count(*) AS rows, count(DISTINCT ({_ALL46})) AS versions, count(DISTINCT ({_ALL46})) = 1 AS exact_repeat
FROM bottlenecks_wide WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2"""
DEDUPE_WIDE_FACT_SQL = "SELECT DISTINCT * FROM bottlenecks_wide"
PURGE_LABELLED_SQL = ("SELECT * FROM bottlenecks_wide WHERE Id IS NULL OR Id NOT IN "
                      "(SELECT DISTINCT Id FROM duplicate_labels WHERE label = 'No' AND Id IS NOT NULL)")


def upsert_revised_in_place(spark: SparkSession, fact_path: str, occurrences: DataFrame, labels: DataFrame,
                            load_id: str = "revisions") -> DataFrame:
    """Merge revised occurrences into a load-partitioned fact by rewriting only the loads they touch.

    The new rows (latest kept version of every raw id, conformed) go into the
    ``load_id`` partition; every other load that holds one of their ids is
    rewritten without those rows. Only the ``Id`` and ``load_id`` columns of the
    whole fact are scanned to find the touched loads, so the cost follows the
    revisions, not the size of the fact. Running it twice equals running it
    once. Partitions are replaced one after another at commit, so readers can
    briefly see a mix; :func:`upsert_revised_occurrences_job` replaces the
    whole table at once instead.
    """
    from pyspark.sql import functions as F

    from jamlens.operators import occurrences as occ
    from jamlens.operators.quality import current_kept_occurrences
    from jamlens.sinks.warehouse import materialize

    new = materialize(current_kept_occurrences(occurrences, labels).transform(occ.to_wide)
                      .transform(occ.conform).withColumn(fact_store.LOAD_ID, F.lit(load_id)))
    ids = new.select("Id")
    existing = fact_store.stored_rows(spark, fact_path)
    touched = [r[0] for r in existing.select("Id", fact_store.LOAD_ID).join(ids, "Id", "left_semi")
               .select(fact_store.LOAD_ID).distinct().collect()]
    touched = sorted(set(touched) | {load_id})  # earlier revisions outside this set are kept
    kept = (existing.where(F.col(fact_store.LOAD_ID).isin(touched)).join(ids, "Id", "left_anti")
            .select(*fact_store.WIDE_COLUMNS, fact_store.LOAD_ID))
    staged = materialize(kept.unionByName(new.select(*fact_store.WIDE_COLUMNS, fact_store.LOAD_ID)))
    fact_store.write_loads(staged, fact_path, spark.createDataFrame([(t,) for t in touched], f"{fact_store.LOAD_ID} string"))
    return fact_store.read_fact(spark, fact_path)
