import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.support import (
    to_multiset,
    create_df,
    local_path,
    reopen_warehouse,
    stopping_before,
)
from tierforge.sources.keyed_tables import KeyedTable
from tierforge.sources.partitioned_tables import Partitioning

ID_VALUE_SCHEMA = "id long, value long"


def keyed(warehouse):
    partitioning = Partitioning("part", "coalesce(id DIV 3, -1)")
    return KeyedTable(
        warehouse.storage, warehouse.catalog_name("silver.things"), ["id"], partitioning
    )


def make_loads_df(spark, *days):
    rows = [(day, datetime(2026, 1, day)) for day in days]
    return create_df(spark, "id long, loaded_at timestamp_ntz", rows)


def failing(df):
    return df.repartition(2).filter(assert_true(col("id") < 2).isNull())


def test_staged_write_is_invisible_until_published(spark, warehouse):
    table = warehouse.table("silver.things")
    table.replace(spark.range(2))
    staged = table.stage_replace(table.read().withColumn("name", lit("x")))
    assert table.read().columns == ["id"]
    staged.publish()
    assert to_multiset(spark.sql(f"SELECT * FROM {table.name}")) == to_multiset(
        [(0, "x"), (1, "x")]
    )


@pytest.mark.parametrize(
    "mark", [7, date(2026, 2, 1), datetime(2025, 10, 5, 2, 30, 0, 1)]
)
def test_watermark_persists_across_runs(warehouse, mark):
    assert warehouse.progress("things").get() is None
    warehouse.progress("things").set(mark)
    assert reopen_warehouse(warehouse).progress("things").get() == mark


def test_failed_or_interrupted_write_preserves_existing_data(spark, warehouse):
    table = warehouse.table("silver.things")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing(spark.range(9)))
    with stopping_before("things"):
        table.replace(spark.range(9))
    assert table.read().count() == 2


def test_existing_reader_keeps_its_snapshot_after_replace(spark, warehouse):
    table = warehouse.table("silver.things")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert snapshot_df.count() == 2


def test_cleanup_removes_only_folders_from_same_run(spark, warehouse, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "theirs"))
    warehouse.table("silver.things").adopt(str(tmp_path / "theirs"))
    next_run = reopen_warehouse(warehouse)
    folders = []
    for run in (warehouse, next_run, next_run, next_run):
        run.table("silver.things").replace(spark.range(1))
        folders.append(run.table("silver.things").folder())
    assert [local_path(folder).exists() for folder in folders] == [
        True,
        False,
        True,
        True,
    ]
    assert next_run.storage.retired == folders[:1]
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 1


def test_adopt_accepts_relative_path_with_spaces(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "their data"))
    warehouse.table("silver.things").adopt(os.path.relpath(tmp_path / "their data"))
    assert warehouse.read("silver.things").count() == 3


def test_rejects_malformed_and_unsafe_table_names(warehouse):
    for name in ("orders", "silver.../orders", "silver.orders; DROP TABLE x"):
        with pytest.raises(ValueError, match="layer.table"):
            warehouse.table(name)


def test_upserts_match_dict_reference_model(spark, warehouse):
    table, expected, rng = keyed(warehouse), {}, random.Random(0)
    for step in range(9):
        upsert_keys, delete_keys = (rng.sample([None, *range(9)], 3) for _ in range(2))
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        }
        expected |= dict.fromkeys(upsert_keys, step)
        updates_df = create_df(
            spark, ID_VALUE_SCHEMA, [(key, step) for key in upsert_keys] * 2
        )
        table.upsert(
            updates_df,
            cleared=create_df(spark, "id long", [(key,) for key in delete_keys]),
        )
        assert to_multiset(warehouse.read("silver.things")) == to_multiset(
            [*expected.items()] * 2
        )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = keyed(warehouse)
    original_files = table.upsert(
        create_df(spark, ID_VALUE_SCHEMA, [(0, 1), (3, 1), (4, 1), (6, 1)])
    ).inputFiles()
    result_df = table.upsert(
        create_df(spark, ID_VALUE_SCHEMA, [(3, 2)]),
        cleared=create_df(spark, "id long", [(6,)]),
    )
    assert to_multiset(result_df) == to_multiset([(0, 1), (3, 2), (4, 1)])
    unchanged_files = set(original_files) & set(result_df.inputFiles())
    assert [local_path(file).parent.name for file in unchanged_files] == ["part=0"]


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    table = warehouse.partitioned("bronze.things")
    table.replace_partitions(make_loads_df(spark, 1, 2, 2))
    first_day_df = table.read().filter(col("load_date") == date(2026, 1, 1))
    original_files = first_day_df.inputFiles()
    table.replace_partitions(make_loads_df(spark, 2, 3))
    assert to_multiset(table.read().select("id")) == to_multiset([(1,), (2,), (3,)])
    assert (
        table.read().filter(col("load_date") == date(2026, 1, 1)).inputFiles()
        == original_files
    )


def test_appends_are_atomic_idempotent_and_readable_as_of_batch(spark, warehouse):
    table = warehouse.append_only("bronze.things")
    table.append(make_loads_df(spark, 1), batch_id=0)
    with pytest.raises(Exception, match="is not true"):
        table.append(failing(make_loads_df(spark, 1, 2)))
    for _ in range(2):
        assert table.append(make_loads_df(spark, 1, 2), batch_id=1).count() == 2
    assert table.batch_ids() == [0, 1]
    assert [table.read_as_of(batch_id).count() for batch_id in (0, 1)] == [1, 3]


def test_append_matches_columns_by_name_and_adds_new_columns(spark, warehouse):
    table = warehouse.append_only("audit.things")
    table.append(create_df(spark, ID_VALUE_SCHEMA, [(1, 2)]))
    table.append(create_df(spark, "note string, id int", [("new", 3)]))
    assert to_multiset(table.read().select("id", "value", "note")) == to_multiset(
        [(1, 2, None), (3, None, "new")]
    )


def test_replay_with_fewer_partitions_or_no_rows_fully_replaces_batch(spark, warehouse):
    table = warehouse.append_only("bronze.things")
    table.append(make_loads_df(spark, 1), batch_id=0)
    for days in ((1, 2), (2,), ()):
        table.append(make_loads_df(spark, *days), batch_id=1)
        assert to_multiset(table.read().select("id")) == to_multiset(
            (day,) for day in (1, *days)
        )
