"""Date, timestamp and duration functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_RELEASE_DATE = r"\A(?!0000)[0-9]{4}(-[0-9]{2}-[0-9]{2})?\z"

_ISO_INSTANT = (
    r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
_ISO_OFFSET = r"(Z|[+-][\d:]+)\z"

_ISO_DURATION = r"\AP(?!\z)(?:(\d+)W)?(?:(\d+)D)?(?:T(?!\z)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?\z"
# Seconds per week, day, hour, minute and second, in the order of the ``_ISO_DURATION`` capture groups.
_UNIT_SECONDS = (604_800, 86_400, 3_600, 60, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def run_date(run_time: datetime) -> date:
    """Return the UTC calendar date of a run."""
    return as_utc(run_time).date()


def parse_release_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY`` (as 1 January). Other formats, including ``YYYY-MM``, return null."""
    return F.when(text.rlike(_RELEASE_DATE), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset. Invalid input returns null."""
    with_seconds = (
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00")))
        .when(text.substr(17, 1) == ":", F.replace(text, F.lit(","), F.lit(".")))
        .otherwise(F.overlay(text, F.lit(":00"), 17, 0))
    )
    zone_suffix = F.when(F.substr(text, F.lit(17)).rlike(_ISO_OFFSET), "").otherwise(
        "Z"
    )
    return F.when(
        text.rlike(_ISO_INSTANT),
        F.concat(with_seconds, zone_suffix).try_cast("timestamp"),
    )


def iso_duration_seconds(text: Column) -> Column:
    """Convert an ISO 8601 duration such as ``PT4M13S`` to seconds.

    Returns null for invalid input and for durations with months or years, which have no fixed length.
    """
    normalized = F.replace(text, F.lit(","), F.lit("."))
    parts = [
        F.concat(F.lit("0"), F.regexp_extract(normalized, _ISO_DURATION, group)).cast(
            "double"
        )
        * seconds
        for group, seconds in enumerate(_UNIT_SECONDS, start=1)
    ]
    return F.when(normalized.rlike(_ISO_DURATION), sum(parts[1:], parts[0]))


def millis_to_seconds(millis: Column | str) -> Column:
    """Convert milliseconds to seconds, truncating toward zero. Returns null on 32-bit integer overflow."""
    return F.call_function("div", millis, F.lit(1000)).try_cast("int")


def utc_wall_time(instant: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding the UTC wall-clock time.

    A cast would use the session time zone, and converting back from it is ambiguous when daylight saving ends.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return utc_wall_time(instant).cast("date")


def month_start(date_col: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def minute_label(instant: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to the minute, such as ``2024-06-15 15:30``."""
    return F.substring_index(utc_wall_time(instant).cast("string"), ":", 2)
