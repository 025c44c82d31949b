"""Travel times, percentages and scores, with the rounding that the published tables use."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, try_divide, when


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Preserves nulls, which ``greatest`` would turn into 0."""
    return when(value < 0, 0).otherwise(value)


def seconds_to_centiminutes(seconds: Column) -> Column:
    """Convert non-negative seconds to hundredths of a minute, rounded to the nearest integer.

    A second is 5/3 hundredths, so rounding ties cannot occur. Integer arithmetic is exact, and much cheaper than
    the decimal arithmetic used by Spark's built-in rounding.
    """
    return call_function("div", seconds * 5 + 1, lit(3))


def travel_minutes(departure_secs: Column, arrival_secs: Column) -> Column:
    """Compute travel time in minutes, clipped at 0 and rounded to two decimals; null if either input is null."""
    return seconds_to_centiminutes(clip_at_zero(arrival_secs - departure_secs)) / 100


def whole_minutes(minutes: Column) -> Column:
    """Round half-to-even to whole minutes, minimum 1. Pre-rounds to nine decimals so float error cannot affect ties."""
    return F.greatest(rint(rint(minutes * 1e9) / 1e9), lit(1)).cast("bigint")


def percent_drop(before: Column, after: Column) -> Column:
    """Compute the percentage decrease from ``before`` to ``after``; null if ``before`` is 0 or either is null."""
    return try_divide((before - after) * 100, before)


def rounded_percent_drop(before: Column, after: Column) -> Column:
    """Compute :func:`percent_drop` of two counts, half-to-even to one decimal. Dividing once keeps ties exact."""
    return rint(try_divide((before - after) * 1000, before)).cast("bigint") / 10


def minmax_scale(value: Column, least: Column, greatest: Column) -> Column:
    """Min-max scale ``value`` from the given bounds to [0, 1]; 0.5 if the bounds are equal."""
    return when(greatest == least, 0.5).otherwise((value - least) / (greatest - least))
