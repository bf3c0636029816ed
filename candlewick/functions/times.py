"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    month,
    nullif,
    regexp_extract,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"[T ](?:[01]\d|2[0-3]):[0-5]\d"
_STRICT_ISO_PATTERN = (
    rf"\A{_DATE}(?:{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]\d{{2}}:\d{{2}})?)?\z"
)
_LENIENT_ISO_PATTERN = (
    rf"\A({_DATE}{_HOUR_MINUTE})(:[0-5]\d(?:\.\d+)?)?(Z|[+-]\d{{2}}(?::?\d{{2}})?)?\z"
)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date with no time zone conversion. Return null if invalid."""
    return regexp_extract(text, rf"\A{_DATE}", 0).try_cast("date")


def parse_instant(text: Column, short_forms: bool = False) -> Column:
    """Parse an ISO-8601 date or date-time as a timestamp, returning null if invalid.

    The time follows ``T`` or a space as ``HH:mm:ss``, with an optional fraction of up to six digits
    and an optional ``Z`` or ``+HH:MM``. The time defaults to midnight and the zone to UTC. With
    ``short_forms``, seconds are optional, offsets may be ``+HH`` or ``+HHMM`` and longer
    fractions are truncated to microseconds.
    """
    with_zone = (
        when(length(text) == 10, concat(text, lit("T00:00:00Z")))
        .when(text.endswith("Z") | substring(text, -6, 1).isin("+", "-"), text)
        .otherwise(concat(text, lit("Z")))
    )
    normalized = when(text.rlike(_STRICT_ISO_PATTERN), with_zone)
    if short_forms:
        parts = [
            coalesce(
                nullif(regexp_extract(text, _LENIENT_ISO_PATTERN, group), lit("")),
                lit(default),
            )
            for group, default in ((1, ""), (2, ":00"), (3, "Z"))
        ]
        normalized = normalized.when(text.rlike(_LENIENT_ISO_PATTERN), concat(*parts))
    return normalized.try_cast("timestamp_ltz")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss+00:00``, with six fractional digits unless all are zero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_text = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    padded = when(utc_text.contains("."), rpad(utc_text, 26, "0")).otherwise(utc_text)
    return concat(replace(padded, lit(" "), lit("T")), lit("+00:00"))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the epoch-based index of the ``seconds``-wide bucket containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def time_bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket, such as the UTC hour or day."""
    return timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC calendar month of ``timestamp`` as a ``yyyymm`` integer."""
    return year(utc_date(timestamp)) * 100 + month(utc_date(timestamp))


def utc_midnight(day: dt.date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal that supports predicate pushdown."""
    return timestamp_seconds(lit((day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY))


def within_dates(
    timestamp: Column, start: dt.date | None, end: dt.date | None
) -> Column:
    """Return whether the UTC date is from ``start`` to ``end`` inclusive. None means unbounded."""
    in_range = lit(True)
    if start is not None:
        in_range &= timestamp >= utc_midnight(start)
    if end is not None:
        in_range &= timestamp < utc_midnight(end + dt.timedelta(days=1))
    return in_range


def within_lookback(date: Column, as_of: dt.date, days: int) -> Column:
    """Return whether ``date`` is within the ``days`` calendar days before ``as_of`` (exclusive)."""
    return date.between(as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1))
