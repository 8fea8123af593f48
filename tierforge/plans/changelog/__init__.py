"""Batch CDC from change logs or snapshots. See ``tierforge.streaming`` for streaming."""
