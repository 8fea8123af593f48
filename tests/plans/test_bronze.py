from decimal import Decimal

import pytest
from pyspark.sql.functions import col, day, explode, lit, when

from tests.support import to_multiset, reopen_warehouse
from tierforge.operators.records import parse_csv_lines
from tierforge.plans.bronze import files
from tierforge.plans.bronze.batches import append_batches, split_at_batch
from tierforge.plans.bronze.headers import ingest_by_header
from tierforge.plans.defaults import RUN_TIME
from tierforge.sources.landing import read_sender_folder

HEADER = "order_id,customer_id,order_date,order_amount,status"


@pytest.fixture
def deliver(spark, tmp_path):
    def write_landing_file(filename, *lines):
        (tmp_path / filename).write_text("\n".join(lines))
        return read_sender_folder(spark, str(tmp_path), "shop")

    return write_landing_file


def test_csv_ingestion_is_idempotent_and_preserves_malformed_lines(warehouse, deliver):
    # The last line is intentionally truncated.
    lines_df = deliver("a.csv", HEADER, "1,2,2026-02-01,3.50,pending", "", '2,2,"2026')
    assert files.ingest_files(warehouse, lines_df, RUN_TIME).count() == 2
    lines_df = deliver("b.csv", HEADER, "3,2,never,1,")
    assert (
        files.ingest_files(reopen_warehouse(warehouse), lines_df, RUN_TIME).count() == 1
    )
    assert files.ingest_files(reopen_warehouse(warehouse), lines_df, RUN_TIME).isEmpty()
    malformed_line = when(col("malformed"), col("raw_line"))
    stored_df = warehouse.read("bronze.orders_raw").select(
        "order_id", malformed_line, "ingested_at"
    )
    assert to_multiset(stored_df) == to_multiset(
        [(1, None, RUN_TIME), (None, '2,2,"2026', RUN_TIME), (3, None, RUN_TIME)]
    )


def test_json_ingestion_is_idempotent_and_preserves_raw_records(warehouse, deliver):
    # The last record is intentionally truncated.
    records = ['{"order_id": "1", "status": 5}'] * 2 + ['{"order_id": 2']
    for _ in range(2):
        files.ingest_files(
            reopen_warehouse(warehouse), deliver("a.json", *records), RUN_TIME
        )
    stored_df = warehouse.read("bronze.orders_raw").select(
        "raw_json", "order_id", "malformed"
    )
    assert to_multiset(stored_df) == to_multiset(
        zip(records, [1, 1, None], [False, False, True], strict=True)
    )


def test_sender_schema_is_inferred_from_first_load_only(warehouse, deliver):
    files.register_sender_schemas(
        warehouse, deliver("a.csv", HEADER, "1,C1,2026-02-01,1e2,")
    )
    lines_df = deliver("b.csv", HEADER, "x,C2,x,x,x")
    assert files.register_sender_schemas(warehouse, lines_df).isEmpty()
    schema = files.get_sender_schema(warehouse, "shop")
    data_types = [field.dataType.simpleString() for field in schema]
    assert data_types == ["bigint", "string", "date", "double", "string"]
    assert to_multiset(
        parse_csv_lines(lines_df, schema).select("order_amount")
    ) == to_multiset([(100.0,), (None,)])


def test_batch_numbers_are_sequential_and_as_of_state_is_immutable(spark, warehouse):
    def make_loads(*days):
        timestamps = lit([*days]).cast("array<timestamp_ntz>")
        return spark.range(2).withColumn("loaded_at", explode(timestamps))

    table = warehouse.append_only("bronze.things")
    assert append_batches(table, make_loads("2026-02-03", "2026-02-02")) == 2
    snapshot = to_multiset(split_at_batch(table.read(), 2)["as_of"])
    for _ in range(2):
        assert (
            append_batches(table, make_loads("2026-02-01", "2026-02-03", "2026-02-04"))
            == 4
        )
    splits = split_at_batch(table.read(), 2)
    assert to_multiset(splits["as_of"]) == snapshot
    assert to_multiset(
        splits["added"].select(day("loaded_at"), "batch_no")
    ) == to_multiset([(1, 3), (4, 4)] * 2)


def test_files_are_parsed_by_header_and_cast_to_registered_schema(warehouse, deliver):
    def ingest(lines_df, load_no):
        return ingest_by_header(
            warehouse, lines_df, "shop", "bronze.shop", load_no, RUN_TIME
        )

    ingest(deliver("a.csv", "id,price,code", "1,0.10,007"), 1)
    deliver("b.csv", '"Code", id', '"a,b",2', "too,many,fields")
    lines_df = deliver("c.csv", "size,price,id", "9,free,3")
    ingest(lines_df, 2)
    result_df = ingest(lines_df, 3).select(
        "load_no", "id", "price", "code", "size", "raw_line"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 1, Decimal("0.10"), "007", None, None),
            (2, 2, None, "a,b", None, None),
            (2, None, None, None, None, "too,many,fields"),
            (2, 3, None, None, 9, "9,free,3"),
        ]
    )
    versions_df = warehouse.read(files.SENDER_SCHEMAS).select(
        "column_name", "schema_version"
    )
    assert to_multiset(versions_df) == to_multiset(
        [("id", 1), ("price", 1), ("code", 1), ("size", 2)]
    )
    with pytest.raises(ValueError, match="no usable header"):
        ingest(deliver("d.csv", "4,0.20,x"), 4)
