"""Shared pieces of the reference SQL (DuckDB dialect) that state what jobs return.

Tables are addressed by their names, as views over the data folder.
"""

from __future__ import annotations

ISO_UTC_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z"


def utc_sql(col: str) -> str:
    """ISO UTC text to a naive UTC timestamp, null when unreadable."""
    return (f"CASE WHEN regexp_full_match({col}, '{ISO_UTC_REGEX}') "
            f"THEN try_cast(replace(replace({col}, 'T', ' '), 'Z', '') AS TIMESTAMP) END")


def utc_seconds_sql(col: str) -> str:
    """ISO UTC text cut to whole seconds, null when unreadable."""
    return (f"CASE WHEN regexp_full_match({col}, '{ISO_UTC_REGEX}') "
            f"THEN try_cast(replace(substr({col}, 1, 19), 'T', ' ') AS TIMESTAMP) END")


def local_sql(expr: str, zone: str = "America/New_York") -> str:
    """UTC wall time to local wall time."""
    return f"timezone('{zone}', timezone('UTC', {expr}))"


def localized_sql(source: str) -> str:
    """SELECT adding the eight local-time columns to every row of ``source``."""
    return f"""
    SELECT *, hour(StartDateET) AS StartHourET, minute(StartDateET) AS StartMinuteET,
           hour(EndDateET) AS EndHourET, minute(EndDateET) AS EndMinuteET
    FROM (SELECT *, {utc_seconds_sql('StartDate')} AS StartDateUTC, {utc_seconds_sql('EndDate')} AS EndDateUTC,
                 {local_sql(utc_sql('StartDate'))} AS StartDateET, {local_sql(utc_sql('EndDate'))} AS EndDateET
          FROM {source}) l"""


def hour_sql(h: int) -> str:
    """The hour rule for hour ``h`` as a SQL expression."""
    t = "TotalImpactFactor"
    d = "CAST(MaxDurationMinutes AS DOUBLE)"
    return f"""coalesce(CASE
        WHEN StartHourET IS NULL OR StartMinuteET IS NULL OR EndHourET IS NULL OR EndMinuteET IS NULL THEN 0.0
        WHEN {h} < StartHourET OR {h} > EndHourET THEN 0.0
        WHEN StartHourET = EndHourET THEN {t}
        WHEN {h} = StartHourET THEN {t} * (CASE WHEN {d} = 0 THEN NULL ELSE (60.0 - StartMinuteET) / {d} END)
        WHEN {h} = EndHourET THEN {t} * (CASE WHEN {d} = 0 THEN NULL ELSE CAST(EndMinuteET AS DOUBLE) / {d} END)
        ELSE {t} * (CASE WHEN {d} = 0 THEN NULL ELSE 60.0 / {d} END) END, 0.0) AS Hour{h}"""


def allocated_sql(source: str) -> str:
    """SELECT of ``source`` rows with local times, impact and the 24 hour shares."""
    hours = ",\n".join(hour_sql(h) for h in range(24))
    return f"""
    SELECT *, {hours}
    FROM (SELECT *, CAST(MaxDurationMinutes AS DOUBLE) * MaxLengthMiles AS TotalImpactFactor
          FROM ({localized_sql(source)}) x) y"""


WIDE_COLUMN_LIST = ", ".join(
    ["BottleneckSummaryIndex", "Id", "StartDateUTC", "EndDateUTC", "FromIntersectionName", "ToIntersectionName",
     "Direction", "MaxDurationMinutes", "StartSegmentOffsetMiles", "EndSegmentOffsetMiles", "MaxLengthMiles",
     "FromPointLat", "FromPointLon", "ToPointLat", "ToPointLon", "StartDateET", "EndDateET", "StartHourET",
     "StartMinuteET", "EndHourET", "EndMinuteET", "TotalImpactFactor"] + [f"Hour{h}" for h in range(24)]
)

BLOCK_LIST_SQL = "SELECT DISTINCT Id FROM duplicate_labels WHERE label = 'No' AND Id IS NOT NULL"

KEPT_OCCURRENCES_SQL = f"SELECT * FROM occurrences o WHERE o.Id IS NULL OR o.Id NOT IN ({BLOCK_LIST_SQL})"
