"""Structured Streaming jobs that incrementally update a result table as files are added to an input table.

Each job processes the files added since its last run with the same ``output_dir`` and returns the result.
If ``every_seconds`` is set, it keeps running and polls for new files at that interval. No job uses a watermark,
because late data must still be counted. Results are keyed tables versioned by batch ID, so a batch that is
replayed after a restart is applied exactly once.
"""
