import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import transform
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType

from tests.support import evaluate_expression
from tierforge.functions.csv_lines import split_csv_line, csv_text
from tierforge.functions.text_values import cast_text


@pytest.mark.parametrize(
    ("data_type", "readable", "unfit"),
    [
        (
            LongType(),
            {"+7": 7, "007": 7, "-9223372036854775808": -(2**63)},
            ["", " 1", "1\n", "1.0", "1e3", "١", "9223372036854775808"],
        ),
        (
            DecimalType(10, 2),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "." + "4" * 60: Decimal("0.44"),
            },
            ["1e2", "1,000", "NaN", ".", "99999999.995"],
        ),
        (DoubleType(), {"1e2": 100.0, ".5": 0.5}, ["NaN", "Infinity", "1d", "0x1p3"]),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-29", "2026", "2026-2-1", "2026-02-01T00:00", "0000-01-01"],
        ),
    ],
)
def test_cast_text_is_strict(spark, data_type, readable, unfit):
    actual = evaluate_expression(
        spark, lambda text: cast_text(text, data_type), "string", [*readable, *unfit]
    )
    assert actual == [*readable.values(), *[None] * len(unfit)]


def three_fields(line):
    return transform(split_csv_line(line, 3), csv_text)


@given(st.lists(st.lists(st.text('a, "\\😀'), min_size=3, max_size=3), min_size=20))
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    actual = evaluate_expression(
        spark, three_fields, "string", buffer.getvalue().splitlines()
    )
    assert actual == [[field or None for field in record] for record in records]


def test_rejects_malformed_quoting_and_wrong_field_counts(spark):
    # These lines are deliberately malformed.
    lines = ["a,b", "a,b,c,", 'a,b,"c', 'a,b"b,c', 'a,"b"b,c', 'a, "b",c', '"a,b",c']
    assert evaluate_expression(spark, three_fields, "string", lines) == [None] * len(
        lines
    )


def test_long_quoted_fields_are_not_truncated(spark):
    content = 'x"' * 200_000
    line = 'a,"' + content.replace('"', '""') + '",c'
    assert evaluate_expression(spark, three_fields, "string", [line]) == [
        ["a", content, "c"]
    ]
