"""Medallion warehouse jobs on PySpark: ingestion, CDC, SCD history, data quality and migration."""

__version__ = "0.1.0"
