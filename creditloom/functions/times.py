"""Timestamp parsing and field extraction in UTC, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    length,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

# Timestamps further from the epoch overflow 64-bit nanoseconds, the representation most consumers use.
MAX_EPOCH_SECONDS = 9_223_372_036

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Fast path for the common epoch format, which needs no decimal arithmetic.
_WHOLE_SECONDS_PATTERN = r"\A[0-9]{1,10}+\z"
# The capture group holds the number truncated to six decimal places.
_EPOCH_PATTERN = r"\A(-?[0-9]++(?:\.[0-9]{1,6})?)[0-9]*\z"
_ISO_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_ZONE_SUFFIX = r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"


def in_epoch_range(seconds: Column) -> Column:
    """Check whether a value is in the valid range for epoch seconds. Present-day epoch milliseconds are not."""
    return seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return timestamp_seconds(when(in_epoch_range(seconds), seconds))


def _with_default_timezone(iso_text: Column) -> Column:
    return (
        when(length(iso_text) == len("yyyy-MM-dd"), concat(iso_text, lit("T00:00:00Z")))
        .when(iso_text.rlike(_ZONE_SUFFIX), iso_text)
        .otherwise(concat(iso_text, lit("Z")))
    )


def parse_time(text: Column) -> Column:
    """Parse epoch seconds or ISO 8601 strings, detecting the format per value. Return null for anything else.

    ISO strings without a time zone default to UTC, and date-only strings default to midnight.
    """
    text = trim(text)
    epoch_seconds = regexp_extract(text, _EPOCH_PATTERN, 1).try_cast("decimal(16,6)")
    micros = (
        when(
            text.rlike(_WHOLE_SECONDS_PATTERN),
            text.try_cast("long") * MICROS_PER_SECOND,
        )
        .when(
            text.rlike(_EPOCH_PATTERN), (epoch_seconds * MICROS_PER_SECOND).cast("long")
        )
        .when(
            text.rlike(_ISO_PATTERN),
            unix_micros(_with_default_timezone(text).try_cast("timestamp")),
        )
    )
    return when(
        F.abs(micros) <= MAX_EPOCH_SECONDS * MICROS_PER_SECOND, timestamp_micros(micros)
    )


def classify_time_format(text: Column, ts: Column) -> Column:
    """Classify a timestamp string as missing, invalid, epoch or iso, given its parsed value `ts`."""
    text = trim(text)
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(ts.isNull(), "invalid")
        .when(text.rlike(_EPOCH_PATTERN), "epoch")
        .otherwise("iso")
    )


def period_number(ts: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `ts`. Period 0 starts at the epoch."""
    return floor(unix_seconds(ts) / period_seconds)


def utc_date(ts: Column) -> Column:
    return date_from_unix_date(period_number(ts, SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def month_bounds(day: date) -> tuple[datetime, datetime]:
    """Return the UTC bounds [start, end) of the month containing `day`, for Parquet predicate pushdown."""
    start = datetime(day.year, day.month, 1, tzinfo=timezone.utc)
    return start, (start + timedelta(days=31)).replace(day=1)


def utc_hour(ts: Column) -> Column:
    return pmod(period_number(ts, SECONDS_PER_HOUR), lit(24)).cast("int")


def format_utc(ts: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    minute, second = (
        pmod(period_number(ts, period_seconds), lit(60)) for period_seconds in (60, 1)
    )
    return format_string(
        "%s %02d:%02d:%02d", utc_date(ts).cast("string"), utc_hour(ts), minute, second
    )
