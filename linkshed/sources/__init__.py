"""Readers and writers for timetables, boundaries, summaries and map layers."""
