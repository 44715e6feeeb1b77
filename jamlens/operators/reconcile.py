"""Checks of what was loaded against what the vendor sent, and of how figures settle as reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamlens.operators import labels as lab
from jamlens.operators import occurrences as occ
from jamlens.operators.quality import latest_occurrences, report_window
from jamlens.operators.summaries import local_date
from jamlens.schemas import RAW_OCCURRENCE_COLUMNS

_REVISED = ("EndDateUTC", "MaxDurationMinutes", "MaxLengthMiles")


def reconcile_fact(fact: DataFrame, occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Ids whose fact rows don't agree with the raw reports and the reviews.

    ``issue`` is ``blocked`` (loaded, but labelled a duplicate), ``missing`` (reported, not
    loaded), ``unsourced`` (loaded, never reported) or ``outdated`` (a loaded row differs
    from the latest report in its end, minutes or miles). ``booked`` is the impact that
    the fact holds, ``expected`` what it should hold.
    """
    version = F.struct(*_REVISED)
    loaded = fact.groupBy("Id").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum(occ.hour_sum()).alias("booked"),
                                    F.min(version).alias("least"), F.max(version).alias("most"))
    source = latest_occurrences(occurrences).transform(occ.to_wide).select("Id", version.alias("version"), occ.hour_sum().alias("due"))
    both = lab.flag_labelled(loaded.join(source, "Id", "full_outer"), labels, "blocked")
    in_fact, sourced = F.col("fact_rows").isNotNull(), F.col("version").isNotNull()
    outdated = ~(F.col("least").eqNullSafe(F.col("version")) & F.col("most").eqNullSafe(F.col("version")))
    issue = (F.when(F.col("blocked"), F.when(in_fact, F.lit("blocked"))).when(~in_fact, F.lit("missing")).when(~sourced, F.lit("unsourced"))
             .when(outdated, F.lit("outdated")))
    return both.select("Id", issue.alias("issue"), F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), F.coalesce("booked", F.lit(0.0)).alias("booked"),
                       F.when(F.col("blocked"), F.lit(0.0)).otherwise(F.col("due")).alias("expected")).where("issue is not null")


def impact_settling(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Each local date's occurrences and impact as they were known after every report that had rows of it.

    A report is issued on the last day of its window. Each id counts with its latest
    version among the reports issued so far, from the report that brought this version
    until the one that replaces it; nothing is subtracted, so settled figures are exact.
    """
    first, issued = report_window(F.col("report_file"))
    rows = lab.drop_labelled_duplicates(occurrences, labels).withColumn("issued", F.when(first.isNotNull(), issued)).where("issued is not null")
    rows = local_date(rows.transform(occ.enrich)).withColumn("impact", occ.hour_sum())
    dates = rows.where("DateET is not null").select("DateET", "issued").distinct()

    rest = [c for c in RAW_OCCURRENCE_COLUMNS if c not in ("report_file", "MaxDurationMinutes", "EndDate", "Id")]
    version = F.struct("report_file", "MaxDurationMinutes", "EndDate", *rest, "DateET", "impact")
    brought = rows.where("Id is not null").groupBy("Id", "issued").agg(F.max(version).alias("v"))
    by_id = Window.partitionBy("Id").orderBy("issued")
    current = brought.withColumn("v", F.max("v").over(by_id.rowsBetween(Window.unboundedPreceding, 0)))
    current = current.withColumn("same", F.lag("v").over(by_id).eqNullSafe(F.col("v"))).where("not same")
    current = current.select("v.DateET", "v.impact", F.col("issued").alias("since"), F.lead("issued").over(by_id).alias("until"))

    known = (dates.join(current, "DateET").where("issued >= since and (until is null or issued < until)")
             .groupBy("DateET", "issued").agg(F.count(F.lit(1)).alias("occurrences"), F.sum("impact").alias("impact")))
    figures = dates.join(known, ["DateET", "issued"], "left").select(
        "DateET", "issued", F.coalesce("occurrences", F.lit(0)).alias("occurrences"), F.coalesce("impact", F.lit(0.0)).alias("impact"))
    return figures.withColumn("previous_impact", F.lag("impact").over(Window.partitionBy("DateET").orderBy("issued")))
