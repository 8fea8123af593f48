"""Bronze layer: raw, append-only rows with lineage, from landing files and source databases."""
