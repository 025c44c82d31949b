"""Stop-level analysis of service schedules and passenger journeys."""
