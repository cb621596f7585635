"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    rtrim,
    struct,
    substring,
    to_csv,
    trim,
    trunc,
    unix_seconds,
    when,
)

from clickgrove.functions.names import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional 'T', fractional seconds and zone; return null otherwise.

    The zone defaults to UTC. The format is validated first because a plain cast also accepts '2025' or '21:04'.
    """
    trimmed = trim(as_column(text))
    has_zone = trimmed.endswith("Z") | substring(trimmed, -6, 1).isin("+", "-")
    # Zone parsing dominates the cost, so only use an explicit 'Z' when the session time zone is not UTC.
    normalized = (
        when(current_timezone().isin(*_UTC_NAMES), rtrim(trimmed, lit("Z")))
        .when(has_zone, trimmed)
        .otherwise(concat(trimmed, lit("Z")))
    )
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def minutes(n_minutes: int) -> Column:
    """Return an interval literal of ``n_minutes`` minutes."""
    return expr(f"INTERVAL {n_minutes:d} MINUTES")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def iso_utc_text(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 string with microseconds and a 'Z' suffix."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"}
    return to_csv(struct(timestamp), options)
