"""Models of trip durations and service profiles."""
