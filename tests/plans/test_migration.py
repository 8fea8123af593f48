import csv
from math import sqrt

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, year

from tests.support import to_multiset, create_df, settings
from tierforge.operators.cleansing import sample_by_key
from tierforge.plans.migration import standard_loads, validation
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_SCHEMA
from tierforge.quality.gates import QualityError
from tierforge.sources.formats import external_csv_format


def test_sample_is_proportional_per_group_and_independent_of_partitioning(
    spark, inputs
):
    orders_df = inputs["source_orders"].select(*ORDER_COLUMNS)
    sample_df = validation.sample_orders(spark, inputs.folder)
    assert to_multiset(sample_df) <= to_multiset(orders_df)
    assert to_multiset(sample_df) == to_multiset(
        sample_by_key(orders_df.repartition(5), ["order_id"], 0.1, seed=42)
    )
    assert to_multiset(sample_df) != to_multiset(
        sample_by_key(orders_df, ["order_id"], 0.1, seed=43)
    )
    for group_col in (lit(0), col("status"), year("order_date")):
        sample_counts = to_multiset(sample_df.select(group_col))
        for value, group_size in to_multiset(orders_df.select(group_col)).items():
            assert (
                abs(sample_counts[value] - group_size / 10)
                <= 1.5 * sqrt(group_size) + 5
            )


def test_new_mapping_requires_only_a_config_row(spark, warehouse):
    mappings = [
        ("left", "silver.both", {"a.b": "id"}, True),
        ("right", "silver.both", {"id": "id", "x": "extra"}, True),
        ("missing", "silver.never", {"id": "id"}, None),
    ]
    sources = {
        "left": create_df(spark, "`a.b` long, unused long", [(1, 0)]),
        "right": create_df(spark, "id long, x string", [(2, "y")]),
    }
    config_df = create_df(spark, standard_loads.MAPPING_SCHEMA, mappings)
    warehouse.table("config.table_mappings").replace(config_df)
    assert list(standard_loads.run_mappings(warehouse, sources.get)) == ["silver.both"]
    assert to_multiset(
        warehouse.read("silver.both").select("id", "extra")
    ) == to_multiset([(1, None), (2, "y")])


def test_sign_off_passes_on_match_and_raises_with_counts_on_mismatch(warehouse, inputs):
    legacy_table = warehouse.table("export.legacy")
    orders_df = inputs["source_orders"]
    legacy_table.replace(orders_df.select(*ORDER_COLUMNS))
    validation.require_sign_off(
        validation.build_sign_off_report(legacy_table.folder(), orders_df)
    )
    incomplete_df = orders_df.orderBy("order_id").offset(2)
    with pytest.raises(QualityError, match=r"Differences in missing_in_new: 2\."):
        validation.require_sign_off(
            validation.build_sign_off_report(legacy_table.folder(), incomplete_df)
        )


def test_legacy_crlf_file_is_splittable_and_passes_sign_off(spark, tmp_path):
    lines = [
        ",".join(ORDER_COLUMNS),
        *(f"{order_id},,,,pending" for order_id in range(500)),
        "",
    ]
    (tmp_path / "legacy.csv").write_bytes("\r\n".join(lines).encode())
    migrated_df = create_df(
        spark, ORDER_SCHEMA, [(n, None, None, None, "pending") for n in range(500)]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        validation.require_sign_off(
            validation.build_sign_off_report(str(tmp_path), migrated_df)
        )
        legacy_df = external_csv_format().read(spark, str(tmp_path), ORDER_SCHEMA)
        assert len(to_multiset(legacy_df.select(spark_partition_id()))) > 3
