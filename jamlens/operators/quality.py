"""Checks on raw vendor occurrences: versions, repeats, windows and bad rows.

Per-id and per-report questions are hash aggregations, so map-side partial
aggregation keeps a hot id or report from landing whole on one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamlens.functions.times import (
    is_iso_utc,
    local_midnight_utc,
    micros_between,
    parse_iso_date,
    to_local,
    utc_instant,
)
from jamlens.operators import labels as lab
from jamlens.schemas import LOCAL_ZONE, OCCURRENCE_COLUMNS, RAW_OCCURRENCE_COLUMNS

# Report window in an archive name: bottlenecks_<start>_<inclusive end>_...
WINDOW_PATTERN = r"bottlenecks_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})"


def latest_occurrences(occurrences: DataFrame, keep: tuple[str, ...] = (), last: str = RAW_OCCURRENCE_COLUMNS[-1]) -> DataFrame:
    """One row per non-null id: the version from the greatest report name.

    Ties go to the longer duration, then the greater end text (null lowest).
    Written as ``max`` over a struct led by the ordering keys, which Spark
    aggregates partially before the shuffle. Columns named in ``keep`` follow.
    Raw columns after ``last`` are left out, which changes nothing in the others.
    """
    raw = RAW_OCCURRENCE_COLUMNS[:RAW_OCCURRENCE_COLUMNS.index(last) + 1]
    rest = [c for c in (*raw, *keep) if c not in ("report_file", "MaxDurationMinutes", "EndDate", "Id")]
    best = (
        occurrences.where(F.col("Id").isNotNull())
        .groupBy("Id")
        .agg(F.max(F.struct("report_file", "MaxDurationMinutes", "EndDate", *rest)).alias("v"))
    )
    return best.select(*[F.col("Id") if c == "Id" else F.col(f"v.{c}").alias(c) for c in (*raw, *keep)])


def current_kept_occurrences(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest version of every id, without ids on the duplicate block list."""
    return lab.drop_labelled_duplicates(latest_occurrences(occurrences), labels)


def repeated_occurrence_ids(occurrences: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows, reports and distinct versions."""
    return (
        occurrences.where(F.col("Id").isNotNull())
        .groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("report_file").alias("reports"),
            F.countDistinct(F.struct(*OCCURRENCE_COLUMNS)).alias("versions"),
        )
        .where(F.col("rows") > 1)
        .withColumn("revised", F.col("versions") > 1)
    )


def times(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add exact UTC instants ``start_utc``/``end_utc`` and local ``start_local``/``end_local``."""
    return df.withColumns({"start_utc": utc_instant("StartDate"), "end_utc": utc_instant("EndDate")}).withColumns(
        {"start_local": to_local("start_utc", zone), "end_local": to_local("end_utc", zone)})


def report_quality(occurrences: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per report: rows, distinct ids and counts of each loading problem."""
    t = times(occurrences, zone)
    midnight = (
        F.col("start_utc").isNotNull() & F.col("end_utc").isNotNull()
        & (F.hour("end_local") < F.hour("start_local"))
    )
    return t.groupBy("report_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("Id").alias("distinct_ids"),
        (F.count(F.lit(1)) - F.countDistinct(F.struct(*OCCURRENCE_COLUMNS))).alias("repeat_rows"),
        F.count_if(F.col("start_utc").isNull() | F.col("end_utc").isNull()).alias("bad_time_rows"),
        F.count_if(F.col("MaxDurationMinutes") == 0).alias("zero_duration_rows"),
        F.count_if(midnight).alias("midnight_rows"),
        F.count_if(F.col("FromIntersectionName").isNull() | F.col("ToIntersectionName").isNull()).alias(
            "null_name_rows"),
    )


def report_window(name: Column) -> tuple[Column, Column]:
    """The inclusive window dates in an archive name (null when the name does not match)."""
    start = F.regexp_extract(name, WINDOW_PATTERN, 1)
    end = F.regexp_extract(name, WINDOW_PATTERN, 2)
    return (F.when(start != "", start.try_cast("date")), F.when(end != "", end.try_cast("date")))


def late_occurrences(occurrences: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Rows whose local start date lies outside the window named by their report."""
    ws, we = report_window(F.col("report_file"))
    t = times(occurrences, zone).withColumns({"window_start": ws, "window_end": we})
    d = F.to_date("start_local")
    position = F.when(d < F.col("window_start"), F.lit("before")).when(d > F.col("window_end"), F.lit("after"))
    days = F.when(position == "before", F.datediff(F.col("window_start"), d)).otherwise(
        F.datediff(d, F.col("window_end")))
    return (
        t.where(F.col("start_local").isNotNull() & F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
        .withColumn("position", position)
        .where(F.col("position").isNotNull())
        .select("report_file", "Id", F.col("start_local").alias("StartDateET"), "window_start", "window_end",
                "position", days.cast("int").alias("days_outside"))
    )


def duration_mismatch(occurrences: DataFrame) -> DataFrame:
    """Rows whose vendor minutes differ from the elapsed time by more than a minute."""
    t = times(occurrences)
    elapsed = micros_between("start_utc", "end_utc") / F.lit(60_000_000.0)
    return (
        t.where(F.col("start_utc").isNotNull() & F.col("end_utc").isNotNull() & F.col("MaxDurationMinutes").isNotNull())
        .withColumn("elapsed_minutes", elapsed)
        .withColumn("diff", F.col("MaxDurationMinutes") - F.col("elapsed_minutes"))
        .where(F.abs("diff") > 1)
        .select("report_file", "Id", "MaxDurationMinutes", "elapsed_minutes", "diff")
    )


def failure_reason(df: DataFrame) -> Column:
    """First reason a raw row cannot be processed, or null when it is valid."""
    start, end = utc_instant("StartDate"), utc_instant("EndDate")
    return (
        F.when(F.col("Id").isNull() | (F.trim("Id") == ""), F.lit("bad_id"))
        .when(start.isNull(), F.lit("bad_start"))
        .when(end.isNull(), F.lit("bad_end"))
        .when(end < start, F.lit("end_before_start"))
        .when(F.col("MaxLengthMiles").isNull() | (F.col("MaxLengthMiles") < 0), F.lit("bad_length"))
        .when(F.col("MaxDurationMinutes").isNull() | (F.col("MaxDurationMinutes") < 0), F.lit("bad_duration"))
    )


def tag_quarantined(occurrences: DataFrame) -> DataFrame:
    """Every row with ``reason`` (null when valid) and ``quarantined`` (reason is set)."""
    return occurrences.withColumn("reason", failure_reason(occurrences)).withColumn(
        "quarantined", F.col("reason").isNotNull())


def split_valid(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, failing rows with ``reason``); together they are the input."""
    tagged = occurrences.withColumn("reason", failure_reason(occurrences))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def in_local_window(occurrences: DataFrame, first: _dt.date, last: _dt.date, zone: str = LOCAL_ZONE) -> DataFrame:
    """Rows whose start instant lies in [local midnight of ``first``, local midnight after ``last``).

    A coarse range on the ISO text itself is added; it is implied by the exact
    test, and Parquet uses it to skip row groups.
    """
    lo_text = (first - _dt.timedelta(days=1)).isoformat()
    hi_text = (last + _dt.timedelta(days=2)).isoformat()
    start = utc_instant("StartDate")
    after = last + _dt.timedelta(days=1)
    return occurrences.where(
        (F.col("StartDate") >= F.lit(lo_text)) & (F.col("StartDate") < F.lit(hi_text)) & is_iso_utc("StartDate")
        & (start >= local_midnight_utc(first, zone)) & (start < local_midnight_utc(after, zone))
    ).withColumn("StartDateET", to_local(start, zone))


def occurrences_in_window(occurrences: DataFrame, start, end, zone: str = LOCAL_ZONE,
                          overlap: bool = False) -> DataFrame:
    """Rows started within local dates ``start``..``end`` (inclusive); bad bounds fail.

    With ``overlap=True`` a row is selected when its [start, end) interval meets
    the window at all, even if it started before it.
    """
    first, last = parse_iso_date(start, "start"), parse_iso_date(end, "end")
    if last < first:
        raise ValueError(f"window end {last} is before its start {first}")
    if overlap:
        s, e = utc_instant("StartDate"), utc_instant("EndDate")
        after = last + _dt.timedelta(days=1)
        hit = occurrences.where((s < local_midnight_utc(after, zone)) & (F.coalesce(e, s) > local_midnight_utc(first, zone))
                                | ((s >= local_midnight_utc(first, zone)) & (s < local_midnight_utc(after, zone))))
        return hit.withColumn("StartDateET", to_local(s, zone)).select("report_file", "Id", "StartDate", "StartDateET")
    return in_local_window(occurrences, first, last, zone).select("report_file", "Id", "StartDate", "StartDateET")


def weekly_window(as_of) -> tuple[_dt.date, _dt.date]:
    """The weekly run's local dates: nine to three days before the run date, inclusive."""
    day = parse_iso_date(as_of, "as_of")
    return day - _dt.timedelta(days=9), day - _dt.timedelta(days=3)


def weekly_window_occurrences(occurrences: DataFrame, as_of, zone: str = LOCAL_ZONE) -> DataFrame:
    """Rows whose local start date lies in the weekly run's window."""
    first, last = weekly_window(as_of)
    return in_local_window(occurrences, first, last, zone).select(
        "report_file", "Id", "StartDateET", F.lit(first).alias("window_start"), F.lit(last).alias("window_end"))
