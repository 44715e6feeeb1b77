"""Wide hour columns to long (row per hour) form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hours_to_long(df: DataFrame, hour_columns: Sequence[str], value_name: str,
                  ids: Sequence[str] | None = None) -> DataFrame:
    """Melt 24 hour columns (in hour order 0..23) to ``(Hour int, value)`` rows.

    All other columns (or ``ids``) are kept on every row; zeros and nulls are
    kept, so each input row gives exactly 24 rows.
    """
    keep = list(ids) if ids is not None else [c for c in df.columns if c not in set(hour_columns)]
    pairs = ", ".join(f"{h}, `{c}`" for h, c in enumerate(hour_columns))
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(hour_columns)}, {pairs}) as (Hour, `{value_name}`)")


def occurrence_hours(fact: DataFrame) -> DataFrame:
    """24 rows per fact row: its id, times and impact with each hour's value as is."""
    from jamlens.schemas import HOUR_COLUMNS

    return hours_to_long(
        fact.select("Id", "StartDateUTC", "StartDateET", "TotalImpactFactor", *HOUR_COLUMNS),
        HOUR_COLUMNS, "ImpactFactor", ["Id", "StartDateUTC", "StartDateET", "TotalImpactFactor"],
    ).withColumn("ImpactFactor", F.col("ImpactFactor").cast("double"))


HOUR_HEADER_PATTERN = r"^(?:h(\d{2})|(\d{2}):00:00)$"


def rename_hour_headers(df: DataFrame, pattern: str = HOUR_HEADER_PATTERN) -> DataFrame:
    """Rename hour headers such as ``h07`` or ``07:00:00`` to ``7``; others keep their names."""
    import re

    rx = re.compile(pattern)
    mapping = {}
    for c in df.columns:
        m = rx.match(str(c))
        if m:
            mapping[c] = str(int(next(g for g in m.groups() if g is not None)))
    return df.withColumnsRenamed(mapping)
