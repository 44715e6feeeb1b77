"""Maintenance of the loaded wide fact: repeats, revisions, late labels and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamlens.operators import labels as lab
from jamlens.operators import occurrences as occ
from jamlens.operators.quality import current_kept_occurrences
from jamlens.operators.summaries import local_date
from jamlens.schemas import HOUR_COLUMNS, WIDE_COLUMNS
from jamlens.sinks.warehouse import materialize


def midnight_loss_report(fact: DataFrame) -> DataFrame:
    """Per local date: rows that lost all impact by ending at an earlier clock hour."""
    lost = F.col("EndHourET").isNotNull() & F.col("StartHourET").isNotNull() & (F.col("EndHourET") < F.col("StartHourET"))
    return (
        local_date(fact)
        .groupBy("DateET")
        .agg(
            F.count_if(lost).alias("lost_rows"),
            F.sum(F.when(lost, F.coalesce(F.col("TotalImpactFactor"), F.lit(0.0))).otherwise(F.lit(0.0))).alias(
                "lost_impact"),
            F.count(F.lit(1)).alias("day_rows"),
        )
        .where(F.col("lost_rows") > 0)
    )


def allocation_gap(fact: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Rows whose 24 hour values do not add up to their scored impact."""
    complete = F.col("TotalImpactFactor").isNotNull()
    for c in HOUR_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return (
        fact.where(complete)
        .withColumn("hour_sum", occ.hour_sum())
        .withColumn("gap", F.col("TotalImpactFactor") - F.col("hour_sum"))
        .where(F.abs("gap") > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs("TotalImpactFactor")))
        .select("Id", "StartDateET", "StartHourET", "EndHourET", "TotalImpactFactor", "hour_sum", "gap")
    )


def wide_fact_repeats(fact: DataFrame) -> DataFrame:
    """Ids loaded more than once, telling exact repeats from differing versions."""
    return (
        fact.where(F.col("Id").isNotNull())
        .groupBy("Id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*WIDE_COLUMNS)).alias("versions"))
        .where(F.col("rows") >= 2)
        .withColumn("exact_repeat", F.col("versions") == 1)
    )


def dedupe_wide_fact(fact: DataFrame) -> DataFrame:
    """The fact without exact repeated rows; differing versions of an id all stay."""
    return fact.select(*WIDE_COLUMNS).distinct()


def upsert_revised_occurrences(fact: DataFrame, occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge the latest version of each kept raw occurrence into the fact by id.

    Fact rows sharing an id with a new row are replaced; all others stay as
    they are. Running it twice equals running it once.
    """
    new = materialize(current_kept_occurrences(occurrences, labels).transform(occ.to_wide).transform(occ.conform))
    kept = fact.select(*WIDE_COLUMNS).join(new.select("Id"), "Id", "left_anti").select(*WIDE_COLUMNS)
    return kept.unionByName(new)


def purge_labelled_from_fact(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Fact rows whose id is not (now) on the duplicate block list."""
    return lab.drop_labelled_duplicates(fact.select(*WIDE_COLUMNS), labels)
