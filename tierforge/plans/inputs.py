"""Input datasets, each stored as a ``<name>.parquet`` file or directory in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_ORDER_DDL = "order_id long, customer_id long, order_date date, order_amount decimal(10,2), status string"
_CONTACT_DDL = (
    "email string, address string, country string, segment string, pricing_id long"
)
_VALIDITY_DDL = "effective_date date, end_date date, is_current boolean"

SCHEMAS = {
    "source_orders": (
        "order_id long, customer_id long, product_id long, order_date date, "
        "order_amount decimal(10,2), status string, note string, "
        "created_local timestamp_ntz, source_zone string, updated_at timestamp_ntz"
    ),
    "landing_lines": (
        "source_file string, line_no long, source_system string, "
        "arrived_at timestamp_ntz, raw_line string"
    ),
    "bronze_orders": (
        f"row_seq long, {_ORDER_DDL}, updated_at timestamp_ntz, loaded_at timestamp_ntz, "
        "source_system string, source_file string, raw_json string"
    ),
    "bronze_customers": (
        f"row_seq long, cust_id long, cust_name string, {_CONTACT_DDL}, loaded_at timestamp_ntz"
    ),
    "silver_orders": f"{_ORDER_DDL}, {_VALIDITY_DDL}, created_at timestamp_ntz, updated_at timestamp_ntz",
    "silver_customers": (
        f"customer_id long, customer_name string, {_CONTACT_DDL}, {_VALIDITY_DDL}, updated_at timestamp_ntz"
    ),
    "legacy_orders": _ORDER_DDL,
    "order_cdc_log": "log_seq long, payload string, received_at timestamp_ntz",
    "product_prices": "row_seq long, product_id long, price decimal(10,2), loaded_at timestamp_ntz",
    "dim_discounts": "customer_id long, discount_pct decimal(5,4)",
    "pricing_master": "pricing_id long, price_tier string, sales_region string",
    "load_audit": (
        "run_id long, table_name string, cadence string, scheduled_at timestamp_ntz, "
        "metric_date timestamp_ntz, total_rows long, null_pct double, "
        "load_duration_minutes double, validation_passed boolean"
    ),
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input datasets in a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a dataset."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a dataset with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a dataset with schema inference, for schemas that are undeclared or unverified."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a dataset as a file stream."""
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            self.path(f"{{{name}}}")
        )
