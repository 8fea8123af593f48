"""Batch jobs and reports for an order warehouse, built from the generic operators.

Modules contain two kinds of function. A *job* takes DataFrames and a warehouse or table, and
modifies stored data. A *query* takes ``(spark, data_dir)`` and returns a DataFrame; any job it
depends on runs in a scratch warehouse, so the inputs are never modified.
"""
