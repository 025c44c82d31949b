"""Display labels for modes, day types and accessibility classes in the hub analyses."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    create_map,
    format_string,
    lit,
    rint,
    size,
    sort_array,
    try_element_at,
    when,
)

# Mode names by GTFS route type.
MODES = {0: "Tram", 2: "Rail", 3: "Bus", 4: "Ferry"}
RAIL, BUS = MODES[2], MODES[3]
# The two modes used in bus-versus-rail comparisons.
COMPARED_MODES = (BUS, RAIL)
WEEKDAY, WEEKEND = "Weekday", "Weekend"
UNNAMED_LOCALITY = "not found"


def mode_label(route_type: Column, modes: Mapping[int, str] = MODES) -> Column:
    """Map a route type to its mode name, or null if it is not in ``modes``."""
    mode_map = create_map(*[lit(item) for entry in modes.items() for item in entry])
    return try_element_at(mode_map.cast("map<int, string>"), route_type)


def day_label(weekday: Column) -> Column:
    """Return ``Weekday`` if the flag is 1, else ``Weekend``. A seven-day service is therefore labelled Weekday only."""
    return when(weekday == 1, WEEKDAY).otherwise(WEEKEND)


def mode_combo_label(modes: Column) -> Column:
    """Format a set of modes, e.g. ``Bus Only`` for one mode or ``Bus + Rail`` (sorted alphabetically) for several."""
    joined_modes = array_join(sort_array(modes), " + ")
    return when(size(modes) == 1, concat(joined_modes, lit(" Only"))).otherwise(
        joined_modes
    )


def faster_mode_text(bus_minus_rail: Column) -> Column:
    """Describe which mode is faster and by how much, rounded half-to-even to whole minutes."""
    diff_minutes = rint(F.abs(bus_minus_rail)).cast("bigint")
    return (
        when(bus_minus_rail < 0, format_string("Bus is faster by %d min", diff_minutes))
        .when(
            bus_minus_rail > 0, format_string("Train is faster by %d min", diff_minutes)
        )
        .otherwise("Bus and Train have same time")
    )


def quadrant_label(
    minutes: Column, trips: Column, time_threshold: Column, trips_threshold: Column
) -> Column:
    """Classify by speed and frequency, e.g. ``Fast + Infrequent``. Values at a threshold count as Fast or Frequent."""
    speed = when(minutes <= time_threshold, "Fast").otherwise("Slow")
    frequency = when(trips >= trips_threshold, "Frequent").otherwise("Infrequent")
    return concat_ws(" + ", speed, frequency)
