"""Gold layer: facts, dimensions and aggregates for reporting."""
