"""Event-time text: reading ISO-8601 UTC text and writing it.

Log and status events carry their time as text such as
``2026-03-02T01:54:56.704847+00:00`` (Python's ``isoformat``), sometimes with
no fraction of a second or ending in ``Z``.  Only UTC text is accepted; every
function here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time, optional fraction, UTC designator.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(\+00:00|Z)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """The instant named by ISO-8601 UTC text, or null when it cannot be read."""
    t = _col(text)
    return F.when(t.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(t))


def event_time_utc_wallclock(text: Column | str) -> Column:
    """The UTC wall-clock time of ISO-8601 UTC text as TIMESTAMP_NTZ, or null."""
    t = _col(text)
    local = F.regexp_replace(t, r"(\+00:00|Z)$", "")
    return F.when(t.rlike(ISO_UTC_PATTERN), local.try_cast("timestamp_ntz"))


def local_time_text(text: Column | str, zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """ISO-8601 UTC text rendered as wall-clock text in a time zone; fraction dropped."""
    ntz = event_time_utc_wallclock(text)
    shifted = ntz if zone in ("UTC", "Z", "+00:00") else F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz)
    return F.date_format(shifted, pattern)


def hour_floor(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def minute_floor(ts: Column | str) -> Column:
    """The instant truncated to its minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 60) * 60)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def iso_utc_text(ts_utc_wallclock: Column | str) -> Column:
    """ISO-8601 text ending in +00:00 for a UTC wall-clock timestamp (NTZ).

    As Python's ``isoformat``, the six-digit fraction is left out when it is zero.
    """
    t = _col(ts_utc_wallclock)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(t, "SSSSSS")
    return F.concat(whole, F.when(micros == "000000", F.lit("")).otherwise(F.concat(F.lit("."), micros)),
                    F.lit("+00:00"))
