"""Timestamp parsing and UTC date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_SECONDS_PER_DAY = 86_400
# Epoch seconds for years 1 to 9999, the range an ISO-8601 string can represent.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO-8601 date and time into a timestamp, returning null for any other string.

    A missing offset means UTC. The format is validated first because Spark's cast also accepts
    year-only strings, time-only strings and zone names.
    """
    full_pattern = F.lit(rf"\A{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z")
    with_seconds = F.regexp_replace(text, r"T\d\d:\d\d(?!:)", "$0:00")
    with_offset = F.regexp_replace(with_seconds, rf"\A{_LOCAL_TIME_PATTERN}\z", "$0Z")
    # Most values already have seconds and an offset, so only the first regex is evaluated.
    validated = F.coalesce(
        F.regexp_substr(text, full_pattern), F.regexp_substr(with_offset, full_pattern)
    )
    return validated.try_cast("timestamp")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a microsecond-precision timestamp; null outside years 1-9999."""
    whole_seconds = F.floor(seconds)
    micros = whole_seconds * MICROS_PER_SECOND + F.rint(
        (seconds - whole_seconds) * MICROS_PER_SECOND
    ).cast("long")
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_micros(micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
