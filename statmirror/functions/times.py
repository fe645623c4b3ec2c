"""Helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmirror.functions.numbers import floor_to_multiple

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# The preferred HTTP date format, as in "Fri, 01 Mar 2024 08:30:00 GMT".
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
HTTP_DATE = (
    rf"^(?:{'|'.join(WEEKDAYS)}), \d\d (?:{'|'.join(MONTHS)}) (?!0000)\d{{4}} "
    r"\d\d:\d\d:[0-5]\d GMT\z"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    return F.floor(_fractional_epoch_seconds(time)).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (_fractional_epoch_seconds(time) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def time_bucket(time: Column, minutes: int) -> Column:
    """Return the start of the ``minutes``-long bucket containing ``time``, in epoch microseconds."""
    return floor_to_multiple(epoch_micros(time), minutes * MICROS_PER_MINUTE)


def parse_http_date(token: Column) -> Column:
    """Parse a ``Last-Modified`` value; return null for other formats or invalid timestamps."""

    def parse_int(start: int, digits: int = 2) -> Column:
        return F.substring(token, start, digits).try_cast("int")

    timestamp = F.try_make_timestamp_ntz(
        years=parse_int(13, digits=4),
        months=F.find_in_set(F.substring(token, 9, 3), F.lit(",".join(MONTHS))),
        days=parse_int(6),
        hours=parse_int(18),
        mins=parse_int(21),
        secs=parse_int(24),
    )
    return F.when(token.rlike(HTTP_DATE), timestamp)


def _fractional_epoch_seconds(time: Column) -> Column:
    return (time - F.expr(_EPOCH)).cast("decimal(18,6)")
