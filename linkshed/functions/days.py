"""Helpers for service weeks and the seven day-of-week flags of a calendar row."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday")
WEEKEND_DAYS = ("saturday", "sunday")
DAYS = WEEKDAYS + WEEKEND_DAYS
DAY_TYPES = {"weekday": WEEKDAYS, "weekend": WEEKEND_DAYS}


def service_week(as_of: date) -> tuple[date, date]:
    """Return the first Monday on or after ``as_of`` and the following Sunday."""
    monday = as_of + timedelta(days=-as_of.weekday() % 7)
    return monday, monday + timedelta(days=6)


def day_count(days: Sequence[str] = DAYS) -> Column:
    """Count how many of the ``days`` flags are set on the row."""
    return expr(" + ".join(days))


def day_type_flags() -> dict[str, Column]:
    """Return ``weekday`` and ``weekend`` flags, set to 1 if the service runs on any day of that type."""
    return {
        day_type: (day_count(days) > 0).cast("int")
        for day_type, days in DAY_TYPES.items()
    }


def full_coverage_flags() -> dict[str, Column]:
    """Return ``weekday`` and ``weekend`` flags, set to 1 if the service runs on every day of that type."""
    return {
        day_type: (day_count(days) == len(days)).cast("int")
        for day_type, days in DAY_TYPES.items()
    }


def pack_days() -> Column:
    """Pack the seven day flags into a bitmask, with Monday in the lowest bit, to reduce shuffle size."""
    return expr(" + ".join(f"shiftleft({day}, {bit})" for bit, day in enumerate(DAYS)))


def unpack_days(bitmask_col: str) -> dict[str, Column]:
    """Unpack the seven day flags from ``bitmask_col``; the inverse of :func:`pack_days`."""
    return {
        day: expr(f"shiftright({bitmask_col}, {bit}) & 1")
        for bit, day in enumerate(DAYS)
    }
