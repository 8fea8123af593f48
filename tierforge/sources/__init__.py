"""Data sources and sinks: tables, landing files, databases and scratch storage."""
