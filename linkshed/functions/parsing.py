"""Lenient parsers for timetable fields. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    lit,
    split_part,
    substring,
    when,
)

SERVICE_TIME_PATTERN = r"\A *[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3} *\z"
PADDED_TIME_PATTERN = r"\A\d\d:\d\d:\d\d\z"
DECIMAL_NUMBER_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

DAY_SECS = 24 * 3600

# strftime directives mapped to the equivalent Spark date patterns.
DATE_DIRECTIVES = {"%Y": "yyyy", "%m": "MM", "%d": "dd"}


def service_time_seconds(text: Column) -> Column:
    """Parse ``H:M:S`` into seconds since the start of the service day. Hours may exceed 23.

    Nearly all times are ``HH:MM:SS``, where fixed-position substrings are twice as fast as splitting on colons.
    """

    def to_seconds(hours: Column, minutes: Column, seconds: Column) -> Column:
        return hours.cast("int") * 3600 + minutes.cast("int") * 60 + seconds.cast("int")

    fixed_parts = [substring(text, start, 2) for start in (1, 4, 7)]
    split_parts = [split_part(text, lit(":"), lit(part)) for part in (1, 2, 3)]
    return when(text.rlike(PADDED_TIME_PATTERN), to_seconds(*fixed_parts)).when(
        text.rlike(SERVICE_TIME_PATTERN), to_seconds(*split_parts)
    )


def format_service_time(secs: Column) -> Column:
    """Format seconds as ``HH:MM:SS``; the inverse of :func:`service_time_seconds`.

    Manual padding avoids the cost of a Java formatter for every row.
    """

    def zero_pad(number: Column) -> Column:
        return concat(
            when(number.between(0, 9), "0").otherwise(""), number.cast("string")
        )

    hours, minutes, seconds = map(
        zero_pad, (floor(secs / 3600), floor(secs / 60) % 60, secs % 60)
    )
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def adjust_midnight_rollover(secs: Column, trip_start: Column) -> Column:
    """Add a day to times more than 12 hours before ``trip_start``, which indicates a midnight rollover."""
    return when(secs < trip_start - DAY_SECS // 2, secs + DAY_SECS).otherwise(secs)


def lenient_date(text: Column, layout: str = "yyyyMMdd") -> Column:
    """Parse ``text`` as a date; null unless it exactly matches the year, month and day format in ``layout``.

    Fields are extracted by position because Spark's date parser accepts some malformed values and, depending
    on session settings, raises on others.
    """
    for directive, pattern in DATE_DIRECTIVES.items():
        layout = layout.replace(directive, pattern)
    fields = [
        substring(text, layout.index(field) + 1, len(field))
        for field in DATE_DIRECTIVES.values()
    ]
    date_regex = "".join(
        "[0-9]" if char in "yMd" else rf"\Q{char}\E" for char in layout
    )
    return when(
        text.rlike(rf"\A{date_regex}\z"), concat_ws("-", *fields).try_cast("date")
    )


def lenient_double(text: Column) -> Column:
    """Parse a number with ``.`` as the decimal separator. Unlike a cast, rejects ``NaN``, ``Infinity`` and ``1d``."""
    return when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))
