"""Service level agreement (SLA) thresholds for each layer."""

from datetime import timedelta

from tierforge.plans.orders import ORDER_COLUMNS

# Minimum non-null rate: per order column in bronze and silver, across all values in gold.
BRONZE_COMPLETENESS = dict.fromkeys(ORDER_COLUMNS, 0.98)
SILVER_COMPLETENESS = {
    "order_id": 1.0,
    "customer_id": 1.0,
    "order_date": 1.0,
    "order_amount": 0.99,
    "status": 0.98,
}
GOLD_COMPLETENESS = 0.995

# Maximum time allowed since a table's last update.
MAX_STALENESS = timedelta(hours=1)

# CDC message latency at this quantile must be below the limit.
LATENCY_QUANTILE = 0.99
LATENCY_LIMIT_MS = 60_000
