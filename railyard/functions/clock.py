"""Clock times without dates, kept as integer seconds since midnight.

Ticket files carry times such as ``08:15:00``.  Spark's TIME type is not
enabled by default, so times are parsed into seconds with a regular
expression and plain integer arithmetic, which stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end with \z, as $ also matches before a final line break.
# Exactly HH:mm:ss, hour 00-23.
STRICT_CLOCK = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
# H:mm or HH:mm with optional :ss, hour 0-23.
LENIENT_CLOCK = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def parse_clock_strict(text: Column) -> Column:
    """Seconds since midnight for ``HH:mm:ss`` text, else NULL.

    One validating match, then fixed-position substrings."""
    seconds = (
        F.substring(text, 1, 2).cast("int") * 3600
        + F.substring(text, 4, 2).cast("int") * 60
        + F.substring(text, 7, 2).cast("int")
    )
    return F.when(text.rlike(STRICT_CLOCK), seconds).cast("int")


def clock_digits(text: Column) -> Column:
    """The number hhmmss for ``H:mm``/``HH:mm`` text with optional ``:ss``, else NULL."""
    digits = F.replace(text, F.lit(":"), F.lit("")).cast("int")
    return F.when(text.rlike(LENIENT_CLOCK), digits * F.when(F.length(text) < 6, 100).otherwise(1))


def digits_to_seconds(digits: Column) -> Column:
    """Seconds since midnight for a number hhmmss; let it be a finished column, as it is used three times."""
    # 10000 h + 100 m + s, less 40 (100 h + m) and 2400 h.
    return (digits - 40 * F.floor(digits / 100) - 2400 * F.floor(digits / 10000)).cast("int")


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else NULL."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def format_clock(seconds: Column) -> Column:
    """``HH:mm:ss`` text for seconds since midnight; NULL stays NULL."""
    text = F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("int"),
        F.floor(F.pmod(seconds, 3600) / 60).cast("int"),
        F.pmod(seconds, 60).cast("int"),
    )
    return F.when(seconds.isNotNull(), text)


def clock_minute(seconds: Column) -> Column:
    """Whole minutes since midnight (the minute boundary a time falls in)."""
    return F.floor(seconds / 60).cast("int")


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: floor(end/60) - floor(start/60).

    This is how a warehouse minute difference counts, so 10:00:59 to 10:01:00 is one
    minute.  NULL when either side is NULL.
    """
    return (clock_minute(end) - clock_minute(start)).cast("int")


def clock_hour(seconds: Column) -> Column:
    """Hour of the day (0-23) of a time in seconds since midnight."""
    return F.floor(seconds / 3600).cast("int")


def clock_between(seconds: Column, start: str, end: str) -> Column:
    """True when the time lies in [start, end], both given as ``HH:mm:ss``."""
    lo = _literal_seconds(start)
    hi = _literal_seconds(end)
    return (seconds >= F.lit(lo)) & (seconds <= F.lit(hi))


def _literal_seconds(text: str) -> int:
    h, m, s = (int(part) for part in text.split(":"))
    return h * 3600 + m * 60 + s
