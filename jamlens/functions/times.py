"""Column expressions for vendor timestamps and local wall-clock time.

Vendor times arrive as ISO-8601 UTC text such as ``2024-03-10T06:50:00.000Z``.
They are held as ``timestamp_ntz`` values carrying UTC wall time, and turned
into local wall time with ``convert_timezone``; neither step depends on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamlens.schemas import LOCAL_ZONE

# ISO-8601 UTC instant: date, 'T', time, optional fraction, 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_utc(text: Column | str) -> Column:
    """True when the text has the ISO UTC shape (calendar validity not checked)."""
    return F.coalesce(_col(text).rlike(ISO_UTC_PATTERN), F.lit(False))


def utc_instant(text: Column | str) -> Column:
    """Parse ISO-8601 UTC text to a ``timestamp_ntz`` in UTC; null when unreadable.

    The shape is checked first, and impossible calendar dates (30 February)
    come back null from the cast.
    """
    t = _col(text)
    return F.when(is_iso_utc(t), t.try_cast("timestamp_ntz"))


def utc_whole_seconds(text: Column | str) -> Column:
    """The UTC instant of ISO text cut down to whole seconds."""
    t = _col(text)
    return F.when(is_iso_utc(t), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def to_local(utc_ntz: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall time to local wall time, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc_ntz))


def local_to_utc(local_ntz: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Local wall time to UTC wall time (earlier instant on an ambiguous hour)."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(local_ntz))


def epoch_micros(ntz: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` taken as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ntz))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def from_epoch_micros(micros: Column | str) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", _col(micros), _epoch())


def offset_text(local_ntz: Column | str, utc_ntz: Column | str) -> Column:
    """UTC offset of local time as ``-05:00`` / ``+01:00`` text."""
    minutes = F.round(micros_between(utc_ntz, local_ntz) / F.lit(60_000_000)).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    return F.when(
        minutes.isNotNull(),
        F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                 F.lpad((a % 60).cast("string"), 2, "0")),
    )


def wall_text(ntz: Column | str, sep: str = " ") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` only when the fraction is non-zero."""
    t = _col(ntz)
    frac = epoch_micros(t) % F.lit(1_000_000)
    base = F.date_format(t, f"yyyy-MM-dd'{sep}'HH:mm:ss")
    return F.when(frac == 0, base).otherwise(F.date_format(t, f"yyyy-MM-dd'{sep}'HH:mm:ss.SSSSSS"))


def with_offset_text(local_ntz: Column | str, utc_ntz: Column | str) -> Column:
    """Local time rendered with its UTC offset, e.g. ``2024-01-19 07:15:00-05:00``."""
    return F.concat(wall_text(local_ntz), offset_text(local_ntz, utc_ntz))


def strip_offset(text: Column | str) -> Column:
    """Drop a trailing ``±HH:MM`` offset and keep the wall-clock time unshifted."""
    t = _col(text)
    return F.when(F.length(t) > 6, F.substring(t, F.lit(1), F.length(t) - 6).try_cast("timestamp_ntz"))


def parse_iso_date(value: str | _dt.date, what: str = "date") -> _dt.date:
    """Parse a ``yyyy-MM-dd`` job parameter; anything else raises ``ValueError``."""
    if isinstance(value, _dt.datetime):
        raise ValueError(f"{what} must be a date, not a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"{what} must be yyyy-MM-dd: {value!r}")
    return _dt.date.fromisoformat(value)


def local_midnight_utc(day: _dt.date, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall time of local midnight starting ``day``, with its true offset."""
    return local_to_utc(F.make_timestamp_ntz(F.lit(day.year), F.lit(day.month), F.lit(day.day),
                                             F.lit(0), F.lit(0), F.lit(0)), zone)
