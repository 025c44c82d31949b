"""Operators for building stop-level timetables and validating them."""
