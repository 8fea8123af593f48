"""Reconcile the legacy order output with the migrated table, from spot checks to sign-off."""

from pyspark.sql import DataFrame, SparkSession

from tierforge.functions.hashing import plain_hash, md5_bucket, safe_hash
from tierforge.operators import reconcile
from tierforge.operators.cleansing import sample_by_key
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_KEY, ORDER_SCHEMA
from tierforge.quality.gates import QualityError
from tierforge.sources.formats import FileFormat, external_csv_format


def build_sign_off_report(
    legacy_dir: str,
    migrated: DataFrame,
    file_format: FileFormat = external_csv_format(),
) -> DataFrame:
    """Run the sign-off checks on ``migrated`` against the legacy tool's CSV output."""
    legacy = file_format.read(migrated.sparkSession, legacy_dir, ORDER_SCHEMA)
    return reconcile.run_sign_off_checks(legacy, migrated, ORDER_COLUMNS)


def require_sign_off(report: DataFrame) -> None:
    """Raise :class:`QualityError` if any checks failed, listing the difference count of each."""
    failed_checks = report.filter("NOT passed").collect()
    if failed_checks:
        diff_summary = ", ".join(
            f"{check.check_name}: {check.differences}" for check in failed_checks
        )
        row_count_summary = f"{failed_checks[0].legacy_rows} legacy and {failed_checks[0].new_rows} migrated rows"
        raise QualityError(
            f"No sign-off for {row_count_summary}. Differences in {diff_summary}."
        )


def dual_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per order date whether legacy and migrated rows match, and how much they differ."""
    legacy, migrated = _load_legacy_and_migrated(spark, data_dir)
    return reconcile.compare_by_period(
        legacy, migrated, ORDER_COLUMNS, "order_date", "order_amount"
    )


def reconcile_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra and duplicate rows in the migrated table without using a key."""
    return reconcile.compare_by_content(
        *_load_legacy_and_migrated(spark, data_dir), ORDER_COLUMNS
    )


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct migrated rows that are not in the legacy output."""
    legacy, migrated = _load_legacy_and_migrated(spark, data_dir)
    row_counts = reconcile.count_row_occurrences(
        ORDER_COLUMNS, legacy_copies=legacy, new_copies=migrated
    )
    return row_counts.filter("legacy_copies = 0").select(*ORDER_COLUMNS)


def reconcile_sample(
    spark: SparkSession, data_dir: str, num_buckets: int = 10
) -> DataFrame:
    """Compare one hash bucket column by column. Hashing the key samples both sides identically."""
    is_sampled = md5_bucket("order_id", num_buckets) == 0
    legacy, migrated = (
        df.filter(is_sampled) for df in _load_legacy_and_migrated(spark, data_dir)
    )
    non_key_columns = [name for name in ORDER_COLUMNS if name not in ORDER_KEY]
    return reconcile.compare_by_key(legacy, migrated, ORDER_KEY, non_key_columns)


def sample_orders(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the migrated orders for manual review."""
    orders = Inputs(spark, data_dir)["source_orders"].select(*ORDER_COLUMNS)
    return sample_by_key(orders, ORDER_KEY, fraction, seed)


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy row with two row hashes that another system can compute and compare."""
    hashes = {
        "plain_hash": plain_hash(ORDER_COLUMNS),
        "safe_hash": safe_hash(ORDER_COLUMNS),
    }
    return Inputs(spark, data_dir)["legacy_orders"].withColumns(hashes)


def _load_legacy_and_migrated(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs["legacy_orders"], inputs["source_orders"]
