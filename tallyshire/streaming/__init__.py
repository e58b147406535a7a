"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the data that arrived since its last run on the same output directory, then
stops and returns the stored result, so it can be scheduled at any frequency. Source data can be
restated years later, so the jobs use no watermarks and never drop late rows.
"""
