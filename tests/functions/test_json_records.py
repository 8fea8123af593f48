import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType

from tests.support import evaluate_expression
from tierforge.functions.json_records import (
    json_field_types,
    parse_json_object,
    cast_variant,
    build_variant_schema,
)

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}
SAMPLE = (
    '{"a": "x\\"y", "n": 12, "inner": {"a": [1.5, null], "n": 3}, "b": true, "a": "z"}'
)


def generate_corrupted_records(count):
    """Generate deliberately corrupted JSON records by truncating or randomly mutating a sample."""
    rng = random.Random(0)
    records = [SAMPLE[:length] for length in range(len(SAMPLE) + 1)]
    for _ in range(count):
        characters = list(SAMPLE)
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(len(SAMPLE))] = rng.choice(["", *'{}[]",:\\\t 0x'])
        records.append("".join(characters))
    records.append('{"n":1},{"_end_of_record":true}]} junk')
    return [
        *records,
        "{}",
        " {} ",
        "[]",
        "[{}]",
        "null",
        "1",
        "{}{}",
        "{},{}",
        "{'a':1}",
    ]


def parse_json_reference(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_accepts_valid_json_objects_and_rejects_other_input(spark):
    records = generate_corrupted_records(20_000)
    inner_schema = build_variant_schema(["a"]).add("n", "long")
    schema = build_variant_schema(["a"]).add("n", "long").add("inner", inner_schema)
    accepted = evaluate_expression(
        spark,
        lambda text: parse_json_object(text, schema).isNotNull(),
        "string",
        records,
    )
    mismatches = [
        record
        for record, is_accepted in zip(records, accepted, strict=True)
        if is_accepted != (parse_json_reference(record) is not None)
    ]
    assert mismatches == []


def test_field_types_match_python_json_parser(spark):
    records = generate_corrupted_records(20_000)
    actual = evaluate_expression(spark, json_field_types, "string", records)
    for record, fields in zip(records, actual, strict=True):
        parsed = parse_json_reference(record)
        if parsed is None:
            assert fields is None, record
        else:
            expected = [
                (key, JSON_TYPES.get(type(parsed[key]), "number")) for key in parsed
            ]
            assert sorted(fields) == sorted(expected), record


@pytest.mark.parametrize(
    ("data_type", "readable", "unfit"),
    [
        (
            LongType(),
            {"7": 7, '"7"': 7},
            ["7.0", "7e0", '" 7"', "true", "[7]", str(2**63), "null"],
        ),
        (
            DecimalType(10, 2),
            {
                "1.005": Decimal("1.01"),
                '"-1.005"': Decimal("-1.01"),
                "1e2": Decimal(100),
                "0.00499999999999999999999": Decimal(0),
            },
            ['"1,5"', '"NaN"', "99999999.995", "1e400", "true", '""'],
        ),
        (DateType(), {'"2026-02-28"': date(2026, 2, 28)}, ['"2026-02-29"', "20260228"]),
        (
            StringType(),
            {'""': "", '"\\u00e9\\n"': "é\n"},
            ["5", "true", '{"a":1,"a":2}'],
        ),
        (BooleanType(), {"false": False}, ['"false"', "0"]),
    ],
)
def test_cast_variant_is_strict(spark, data_type, readable, unfit):
    def parse_and_cast(text):
        return cast_variant(
            parse_json_object(text, build_variant_schema(["v"])).v, data_type
        )

    actual = evaluate_expression(
        spark,
        parse_and_cast,
        "string",
        [f'{{"v": {text}}}' for text in [*readable, *unfit]],
    )
    assert actual == [*readable.values(), *[None] * len(unfit)]
