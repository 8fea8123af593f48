"""Scheduler entry points: thin wrappers that connect each job to its datasets.

Dataset options accept either a warehouse table, as ``layer.table``, or the name of an input
dataset.
"""
