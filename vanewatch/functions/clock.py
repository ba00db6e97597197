"""UTC timestamp arithmetic.

Spark's calendar functions use the session time zone. These helpers use Unix epoch offsets instead, so a row is
assigned to the same date regardless of the cluster's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Timestamp format of the JSON archive: ISO 8601 in UTC, with either six fractional digits or none.
_ISO_INSTANT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00\z"


def period_index(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the index of the epoch-aligned period of length `seconds` that contains `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned period that contains `timestamp`."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def period_end(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the exclusive end of the epoch-aligned period that contains `timestamp`."""
    return F.timestamp_seconds((period_index(timestamp, seconds) + 1) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to `timestamp`."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of minute boundaries crossed from `start` to `end`."""
    return period_index(end, MINUTE) - period_index(start, MINUTE)


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since UTC midnight."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_instant(timestamp: Column | str) -> Column:
    """`time` written like `2024-01-02T03:04:05.000006+00:00`."""
    seconds = second_of_day(timestamp)
    time_of_day = F.concat_ws(
        ":",
        _zero_pad(seconds / HOUR, 2),
        _zero_pad(seconds / MINUTE % 60, 2),
        _zero_pad(seconds % 60, 2),
    )
    fraction = _zero_pad(F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND)), 6)
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        time_of_day,
        F.lit("."),
        fraction,
        F.lit("+00:00"),
    )


def parse_instant(text: Column) -> Column:
    """Parse a timestamp in the JSON archive format, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("int").cast("string"), width, "0")
