"""Models trained on timetables and summaries."""
