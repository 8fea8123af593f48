"""Small input datasets in which nearly every row is an edge case.

All data is synthetic, including personal details and corrupted lines. Values are sampled from short
lists of the jobs' boundary values, so nulls, ties and duplicate keys are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def _parse_values(parse, raw_values: str) -> list:
    return [parse(value) for value in raw_values.split()]


ORDER_IDS = [-1, 0, 2**40, 2**63 - 1, *range(1, 40)]
CUSTOMER_IDS = [0, -3, 2**35, *range(1, 12)]
AMOUNTS = [
    None,
    *_parse_values(Decimal, "0 -0.05 0.01 0.05 10 10 10.01 1000 1000.01 99999999.99"),
]
STATUSES = [
    None,
    "",
    " ",
    "SHIPPED",
    "é",
    "😀",
    "ｚ",
    "pending",
    "shipped",
    "delivered",
    "a|b",
]
TEXTS = [
    None,
    "",
    " a ",
    "A",
    "a",
    "N",
    "1:a",
    "😀@é",
    "a@b@c",
    "jo@example.com",
    "x\ny",
]
NOTES = [
    *TEXTS,
    "NULL",
    "\\N",
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "\r",
    "a\r\nb",
    "\t",
    "#",
    "é" * 40_000,
]
ZONES = [None, "", "UTC", "utc", "local", "+02:00", "Europe/Berlin", "America/New_York"]
DAYS = _parse_values(
    date.fromisoformat,
    "1900-01-01 2000-01-01 2021-02-25 2021-02-26 2025-10-15 2025-10-16 2026-02-05 2026-02-10 "
    "2026-02-11 2026-02-12 2026-02-13 2026-02-14 2026-02-26 2026-02-27 2026-02-28 9999-12-31",
)
TIMESTAMPS = _parse_values(
    datetime.fromisoformat,
    "2024-02-26 2025-10-05T02:30 2026-01-27 2026-02-12T03:00 2026-02-13 2026-02-13T12:00 "
    "2026-02-14 2026-02-19T08:00 2026-02-20 2026-02-24T20:00 2026-02-25 2026-02-26 "
    "2026-02-26T10:00 2026-02-26T20:00",
)
DST_TRANSITIONS = _parse_values(
    datetime.fromisoformat,
    "2025-03-30T02:30 2025-10-26T02:30 2025-03-09T02:30 2025-11-02T01:30",
)
CSV_FIELDS = [
    ["1", " 2 ", '"3"', "+4", "1", "2", "", "x", "1.0", "9223372036854775808"],
    ["7", "-8", "", '" 9"'],
    ["2026-02-01", " 2026-01-31 ", "2026-02-01", "2026-02-30", "2026-2-1", "2026", ""],
    [
        "1.005",
        "-1.005",
        ".5",
        "5.",
        '"7.25"',
        "99999999.995",
        "1e2",
        '"1,000"',
        "NaN",
        "",
    ],
    ["pending", " x ", '"a,""b"""', "😀", '""', "", '"open', 'a"b', "a,b"],
]
JSON_VALUES = {
    "order_id": [1, 2, 3, 4, 5, 6, 2**40, "7", 1.5, 2**63, None, True],
    "customer_id": [1, 2, "3", "C-1", None, [1]],
    "order_date": [
        "2026-02-13",
        "2026-01-31",
        "2026-02-26",
        "2026-02-30",
        20260213,
        None,
    ],
    "amount": [
        10,
        10.0,
        10.005,
        -0.005,
        0,
        "12.50",
        "1,5",
        1e30,
        99999999.995,
        None,
        {"a": 1},
    ],
    "status": [*STATUSES, 5, False, 'a"\\\n'],
}

_COLUMNS_BY_TYPE = {
    pa.int64(): "order_id customer_id cust_id product_id pricing_id row_seq log_seq line_no run_id "
    "total_rows l_orderkey l_partkey l_linenumber o_orderkey p_partkey",
    pa.date32(): "order_date effective_date end_date",
    pa.timestamp(
        "us"
    ): "created_local updated_at loaded_at arrived_at created_at received_at "
    "scheduled_at metric_date",
    pa.decimal128(10, 2): "order_amount price",
    pa.decimal128(5, 4): "discount_pct",
    pa.float64(): "null_pct load_duration_minutes",
    pa.bool_(): "is_current validation_passed",
}
_TYPE_BY_COLUMN = {
    name: data_type
    for data_type, names in _COLUMNS_BY_TYPE.items()
    for name in names.split()
}


class _RowGenerator(random.Random):
    """Random row generator with one public method per dataset, each taking a row index."""

    def source_orders(self, index):
        order = self._order(ORDER_IDS[index] if index < len(ORDER_IDS) else index)
        return {
            **{name: order.pop(name) for name in ("order_id", "customer_id")},
            "product_id": self._or_null(range(12)),
            **order,
            "note": self.choice(NOTES),
            "created_local": self._or_null(
                [self._moment(), self._moment(), *DST_TRANSITIONS]
            ),
            "source_zone": self.choice(ZONES),
            "updated_at": self._moment() + self.choice([0, 0, 1]) * timedelta(hours=3),
        }

    def legacy_orders(self, _index):
        return self._order(self._or_null(ORDER_IDS))

    def bronze_orders(self, index):
        return {
            "row_seq": index,
            **self._order(self._or_null(ORDER_IDS)),
            "updated_at": self._or_null([self._moment()] * 5),
            "loaded_at": self._moment(),
            "source_system": self.choice(["", "web", "Web"]),
            "source_file": f"file-{self.randrange(200)}",
            "raw_json": None,
        }

    def silver_orders(self, _index):
        audit_fields = {
            name: self._or_null(TIMESTAMPS[:8]) for name in ("created_at", "updated_at")
        }
        return {
            **self._order(self.choice(ORDER_IDS[:30])),
            **self._validity(),
            **audit_fields,
        }

    def bronze_customers(self, index):
        key_fields = {
            "row_seq": index,
            "cust_id": self._or_null([*CUSTOMER_IDS, *range(20, 50)]),
        }
        name_field = {"cust_name": self.choice(TEXTS)}
        return {
            **key_fields,
            **name_field,
            **self._contact(),
            "loaded_at": self._moment(),
        }

    def silver_customers(self, _index):
        customer = {
            "customer_id": self.choice(CUSTOMER_IDS[:-2]),
            "customer_name": self.choice(TEXTS),
        }
        return {**customer, **self._contact(), **self._validity(), "updated_at": None}

    def product_prices(self, index):
        price_fields = {
            "product_id": self._or_null(range(10)),
            "price": self.choice(AMOUNTS),
        }
        return {"row_seq": index, **price_fields, "loaded_at": self._moment()}

    def dim_discounts(self, _index):
        rates = _parse_values(Decimal, "-0.1 0 0.125 0.5 1 1.0001")
        return {
            "customer_id": self._or_null(range(150)),
            "discount_pct": self._or_null(rates),
        }

    def pricing_master(self, index):
        return {
            "pricing_id": 2 * index,
            "price_tier": self.choice(TEXTS),
            "sales_region": self.choice([*TEXTS, "a,b"]),
        }

    def load_audit(self, index):
        scheduled_at = self.choice(TIMESTAMPS)
        duration = self.choice([30, 60, 240, 4320]) * timedelta(minutes=1)
        return {
            "run_id": index,
            "table_name": self.choice(
                ["bronze.orders_raw", "silver.orders", "Silver.orders", ""]
            ),
            "cadence": self._or_null(["hourly", "daily", "monthly", "Daily"]),
            "scheduled_at": self._or_null([scheduled_at] * 5),
            "metric_date": scheduled_at
            + duration
            + self.choice([-1, 0, 1]) * _MICROSECOND,
            "total_rows": self._or_null([-1, 0, 3, 4, 5]),
            "null_pct": self._or_null([0.0, 0.02, 0.0201, float("nan"), float("inf")]),
            "load_duration_minutes": self._or_null(
                [0.0, 1.0, 1.004, 2.0, -1.0, float("nan")]
            ),
            "validation_passed": self._or_null([True, False]),
        }

    def landing_lines(self, index):
        extension = self.choice(["csv", "csv", "json", "json", "txt"])
        if extension == "csv":
            header = "order_id,customer_id,order_date,order_amount,status"
            line = self.choice([header, *[",".join(map(self.choice, CSV_FIELDS))] * 20])
        else:
            line = json.dumps(
                self._image("order_amount"), ensure_ascii=self.random() < 0.5
            )
        return {
            "source_file": f"{self.choice(['in/a b', 'in/A=%20'])}.{extension}",
            "line_no": index + 1,
            "source_system": self.choice(["", "007"]),
            "arrived_at": self.choice(TIMESTAMPS[1:3]),
            "raw_line": self._damaged(line),
        }

    def order_cdc_log(self, index):
        received_at = self._moment()
        delay_ms = self.choice(
            [-(10**10), -1, 0, 59_999, 60_000, 172_800_000, 172_800_001]
        )
        event_time_ms = (received_at - _EPOCH) // timedelta(milliseconds=1) - delay_ms
        event = {
            "before": self.choice(
                [None, 5, self._image("amount"), self._image("amount")]
            ),
            "after": self._or_null([self._image("amount")] * 9),
            "op": self._or_null("ccuuuudddUr"),
            "ts_ms": self._or_null([str(event_time_ms), *[event_time_ms] * 12]),
        }
        payload = self._or_null([self._damaged(json.dumps(event))] * 30)
        return {"log_seq": index, "payload": payload, "received_at": received_at}

    def lineitem(self, _index):
        line_fields = {
            name: self._or_null(range(8)) for name in ("l_partkey", "l_linenumber")
        }
        return {"l_orderkey": self.randrange(30), **line_fields}

    def orders(self, index):
        return {"o_orderkey": 2 * index}

    def part(self, index):
        return {"p_partkey": 3 * index}

    def _or_null(self, values):
        return self.choice([None, *values])

    def _moment(self):
        return self.choice(TIMESTAMPS) + self.choice([-1, 0, 0, 1]) * _MICROSECOND

    def _order(self, order_id):
        return {
            "order_id": order_id,
            "customer_id": self._or_null(CUSTOMER_IDS),
            "order_date": self._or_null(DAYS),
            "order_amount": self.choice(AMOUNTS),
            "status": self.choice(STATUSES),
        }

    def _validity(self):
        return {
            "effective_date": self.choice(DAYS),
            "end_date": self._or_null([self.choice(DAYS)]),
            "is_current": self._or_null([True, False, False, False, False]),
        }

    def _contact(self):
        text_fields = {
            name: self.choice(TEXTS)
            for name in ("email", "address", "country", "segment")
        }
        return {**text_fields, "pricing_id": self._or_null(range(8))}

    def _image(self, amount_field):
        values = {name: self.choice(choices) for name, choices in JSON_VALUES.items()}
        values[amount_field] = values.pop("amount")
        values["Status"] = "other"
        return dict(
            self.sample(list(values.items()), self.choice([0, 5, 5, 6, 6, 6, 6, 6]))
        )

    def _damaged(self, line):
        return self.choice(
            ["", "  ", line[:-1], f"{line} x", f"[{line}]", *[line] * 40]
        )


def write_edge_case_datasets(output_dir: Path, seed: int, size: int) -> str:
    """Write each input dataset with about ``size`` rows and return the output directory."""
    generator = _RowGenerator(seed)
    for name in (name for name in vars(_RowGenerator) if not name.startswith("_")):
        make_row = getattr(generator, name)
        rows = [make_row(index) for index in range(size)]
        if name.startswith(
            ("bronze", "silver", "legacy", "product", "dim", "lineitem")
        ):
            rows += rows[: size // 10]
        schema = pa.schema(
            [
                (column, _TYPE_BY_COLUMN.get(column, pa.string()))
                for column in make_row(0)
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
