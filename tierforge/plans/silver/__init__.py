"""Silver layer: validated, deduplicated rows with history kept as slowly changing dimensions."""
