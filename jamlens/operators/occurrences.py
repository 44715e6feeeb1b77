"""Occurrence enrichment: local times, impact score and the hour allocation.

All steps are single projections, so Catalyst fuses them into one
whole-stage-codegen span with the scan; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamlens.functions.text import cut
from jamlens.functions.times import to_local, utc_instant
from jamlens.schemas import HOUR_COLUMNS, HOURS, LOCAL_ZONE, TEXT_WIDTHS, WIDE_SCHEMA

LOCAL_COLUMNS = [
    "StartDateUTC", "EndDateUTC", "StartDateET", "EndDateET",
    "StartHourET", "StartMinuteET", "EndHourET", "EndMinuteET",
]


def localize(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add UTC and local times and the local clock parts of ``StartDate``/``EndDate``.

    ``StartDateUTC``/``EndDateUTC`` are the instants cut to whole seconds;
    ``StartDateET``/``EndDateET`` the full instants as local wall time. Null or
    unreadable text leaves every column derived from it null.
    """
    def cut(text: str, parsed: str):
        return F.when(F.col(parsed).isNotNull(), F.substring(text, 1, 19).try_cast("timestamp_ntz"))

    cut_start = cut("StartDate", "__local_src_start")
    cut_end = cut("EndDate", "__local_src_end")
    return (
        df.withColumns({"__local_src_start": utc_instant("StartDate"), "__local_src_end": utc_instant("EndDate")})
        .withColumns({
            "StartDateUTC": cut_start,
            "EndDateUTC": cut_end,
            "StartDateET": to_local("__local_src_start", zone),
            "EndDateET": to_local("__local_src_end", zone),
        })
        .drop("__local_src_start", "__local_src_end")
        .withColumns({
            "StartHourET": F.hour("StartDateET"),
            "StartMinuteET": F.minute("StartDateET"),
            "EndHourET": F.hour("EndDateET"),
            "EndMinuteET": F.minute("EndDateET"),
        })
    )


def score_impact(df: DataFrame) -> DataFrame:
    """``TotalImpactFactor`` = minutes x queue miles (null if either is null)."""
    return df.withColumn(
        "TotalImpactFactor", F.col("MaxDurationMinutes").cast("double") * F.col("MaxLengthMiles")
    )


def hour_share(h: int) -> Column:
    """Impact booked to local clock hour ``h`` under the vendor-hour rule.

    First match wins: outside [start hour, end hour] gives 0 (so every hour is
    0 when the end hour is earlier, as across midnight); start hour equal to
    end hour books everything to it; the start hour gets (60 - start minute)/D,
    the end hour end minute/D and hours between 60/D of the impact, D being
    the vendor duration. Shares are divided first, in doubles, and never
    rescaled. A zero duration spanning an hour boundary, a missing time or a
    missing impact books nothing.
    """
    sh, sm = F.col("StartHourET"), F.col("StartMinuteET")
    eh, em = F.col("EndHourET"), F.col("EndMinuteET")
    total = F.col("TotalImpactFactor")
    d = F.col("MaxDurationMinutes").cast("double")
    hour = F.lit(h)
    value = (
        F.when(sh.isNull() | sm.isNull() | eh.isNull() | em.isNull(), F.lit(0.0))
        .when((hour < sh) | (hour > eh), F.lit(0.0))
        .when(sh == eh, total)
        .when(hour == sh, total * F.try_divide(F.lit(60.0) - sm, d))
        .when(hour == eh, total * F.try_divide(em.cast("double"), d))
        .otherwise(total * F.try_divide(F.lit(60.0), d))
    )
    return F.coalesce(value, F.lit(0.0))


def allocate_hours(df: DataFrame) -> DataFrame:
    """Add ``Hour0`` ... ``Hour23``: the impact spread over the 24 local clock hours.

    Needs the columns made by :func:`localize` and :func:`score_impact`.
    """
    return df.withColumns({f"Hour{h}": hour_share(h) for h in HOURS})


def wide_layout(df: DataFrame) -> DataFrame:
    """Keep exactly the 46 fact columns, in load order."""
    return df.select(*WIDE_SCHEMA.names)


def enrich(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Localize, score and allocate raw occurrence rows, keeping their other columns."""
    return df.transform(localize, zone).transform(score_impact).transform(allocate_hours)


def to_wide(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Raw occurrence rows to the 46-column wide layout (no label filter)."""
    return df.transform(enrich, zone).transform(wide_layout)


def conform(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Coerce wide rows to the fact's types, text widths and column order.

    Text is cut to its width in characters, never trimmed; conforming twice
    equals conforming once. Columns named in ``keep`` follow the 46 unchanged.
    """
    cols = []
    for field in WIDE_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in TEXT_WIDTHS:
            c = cut(c, TEXT_WIDTHS[field.name])
        cols.append(c.alias(field.name))
    return df.select(*cols, *keep)


def hour_sum(prefix_columns: list[str] = HOUR_COLUMNS) -> Column:
    """Sum of the hour columns of a row, null counting as 0."""
    total = F.lit(0.0)
    for c in prefix_columns:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total
