"""Structured Streaming jobs.

Each job starts and returns a streaming query. If ``every`` is set, the query triggers at that
interval until stopped; otherwise it processes all available data and terminates. In both modes it
resumes from its warehouse checkpoint, and its output is independent of micro-batch boundaries.
"""
