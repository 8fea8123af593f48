"""Pipelines that process orders through multiple medallion layers in one run."""
