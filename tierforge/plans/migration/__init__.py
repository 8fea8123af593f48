"""Migration from a legacy ETL tool: jobs ported to Spark and reconciliation of their outputs."""
