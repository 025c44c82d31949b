"""Validation of a timetable before use."""
