"""Date and time expressions.

Trip timestamps carry no time zone (``TIMESTAMP_NTZ``). Every expression here
works on the wall-clock value, so results do not depend on the session time
zone: a duration is the plain difference of the two readings, as the meter
recorded them, even across a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions._cols import as_col

# A date-time written as yyyy-MM-dd HH:mm:ss (the GPS trip files).
SPACE_SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A date-time written as yyyy-MM-ddTHH:mm:ss (ISO, no fraction).
ISO_SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
# A date-time written as yyyy-MM-ddTHH:mm:ss.SSS (the zoned trip files).
ISO_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp; NULL for NULL."""
    return F.hour(as_col(ts))


def month_of_year(ts: Column | str) -> Column:
    """Month 1-12 of a timestamp, without the year."""
    return F.month(as_col(ts))


def parse_timestamp(text: Column | str, patterns: tuple[str, ...] | None = None) -> Column:
    """Parse text to ``TIMESTAMP_NTZ``; NULL when it is not a real date-time.

    Without ``patterns`` any ISO form Spark's cast accepts is read (with a
    ``T`` or a space). With ``patterns`` the text must first match one of the
    regular expressions, so a strict job can insist on one layout. Casting to
    ``timestamp_ntz`` (rather than ``to_timestamp``) never shifts a wall-clock
    time that falls in a daylight-saving gap.
    """
    text = as_col(text)
    parsed = text.try_cast("timestamp_ntz")
    if not patterns:
        return parsed
    ok = F.lit(False)
    for pattern in patterns:
        ok = ok | text.rlike(pattern)
    return F.when(ok, parsed)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractional, possibly negative."""
    interval = as_col(end) - as_col(start)
    return interval.cast("decimal(24,6)").cast("double")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end``: wall-clock seconds over 60."""
    return duration_seconds(start, end) / F.lit(60.0)


def hour_in_range(ts: Column | str, start: int = 23, end: int = 7) -> Column:
    """Half-open hour range ``[start, end)`` that may wrap past midnight.

    The default, 23 to 7, keeps 23:00:00 through 06:59:59. NULL stays NULL,
    so a filter drops it.
    """
    hour = F.hour(as_col(ts))
    if start <= end:
        return (hour >= start) & (hour < end)
    return (hour >= start) | (hour < end)


def positive_and_dated(measure: Column | str, ts: Column | str) -> Column:
    """Measure above zero and timestamp present."""
    return (as_col(measure) > 0) & as_col(ts).isNotNull()


def ntz_literal(value) -> Column:
    """A Python wall-clock ``datetime`` as a ``TIMESTAMP_NTZ`` literal.

    Built from its text, so no time zone is involved (a plain ``lit`` of a
    ``datetime`` is an instant, and casting it shifts it by the session
    zone's offset).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The whole hour at or before a wall-clock time, still ``TIMESTAMP_NTZ``
    (``date_trunc`` would return a zone-dependent ``TIMESTAMP``)."""
    ts = as_col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def quarter_hour_start(ts: Column | str) -> Column:
    """The quarter hour at or before a wall-clock time, still ``TIMESTAMP_NTZ``."""
    ts = as_col(ts)
    minute = F.minute(ts) - F.minute(ts) % 15
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute, F.lit(0))
