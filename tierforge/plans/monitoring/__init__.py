"""Warehouse monitoring: data quality of tables and source files, and health of load jobs."""
