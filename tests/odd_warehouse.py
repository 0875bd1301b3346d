"""Generate a small synthetic warehouse with many ties, duplicates, nulls and edge-case strings."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.model import ORDER_FIELDS

# The last two sort differently by code point than by UTF-16 code unit.
_LABELS = [
    "a",
    "A",
    "007",
    "7",
    'x,"y"\\',
    "l\nm",
    "\N{FULLWIDTH DIGIT ONE}",
    "\N{GRINNING FACE}",
]
_NULL_LIKE_VALUES = [None, "", " ", "NA", " NA", "\xa0\x1f"]
_STATUSES = ["completed", "shipped", "pending", "cancelled"]
_VALID_VALUES = {
    "order_date": [
        "2024-12-31",
        "2025-01-01T23:59:59",
        "1678-01-01",
        "2261-12-31 00:00:00",
    ],
    "quantity": ["1", "2.0", "+1", "1e1"],
    "unit_price": ["0", "-0", "0.005", "1.00", "0.004", "1E2"],
    "status": [*_STATUSES, "Shipped"],
}
_INVALID_VALUES = {
    "order_date": [
        "31.12.2024",
        "02/29/2024",
        "02/29/2025",
        "2262-01-01",
        "2025-01-01 24:00:00",
    ],
    "quantity": ["0", "-1.5", "0.5", "1e19", "1,0"],
    "unit_price": ["-0.001", "inf", "1e17"],
    "status": ["lost", "\xc9"],
}
_DAYS = [date(1969, 12, 31), date(2023, 12, 31), date(2025, 1, 1)]
_DAYS += [
    date(2024, 12, 31) - timedelta(days)
    for days in (0, 1, 6, 7, 27, 28, 30, 31, 90, 365)
]


def write_edge_case_warehouse(folder: Path, like: str, seed: int = 0) -> str:
    """Write the seven tables to ``folder``, using their schemas from the ``like`` directory."""
    rng = random.Random(seed)
    choice = rng.choice
    order_ids = [*_LABELS, *["hot"] * 60, *map(str, range(100, 220))]

    def make_unique_ids(count):
        return rng.sample(range(-(2**61), 2**61), count)

    def make_timestamp():
        offset = timedelta(
            hours=choice([0, 6, 168, 744]), microseconds=choice([0, 0, 1, -1])
        )
        return choice([datetime(1969, 12, 31), datetime(2025, 3, 30)]) + offset

    def make_field_value(name):
        if rng.random() < 0.04:
            return choice(_NULL_LIKE_VALUES + _INVALID_VALUES.get(name, []) * 2)
        return choice(
            order_ids if name == "order_id" else _VALID_VALUES.get(name, _LABELS)
        ) + choice(["", "", "\t"])

    def with_duplicates(rows):
        return rows + rng.choices(rows[:3], k=len(rows) // 3)

    def make_raw_orders(count, *extra_columns):
        columns = [*ORDER_FIELDS, *extra_columns]
        return with_duplicates(
            [{name: make_field_value(name) for name in columns} for _ in range(count)]
        )

    def make_csv_bytes():
        rows = make_raw_orders(
            choice([1, 2, 30]), *choice([(), ("note",), ("gift", "", "Note")])
        )
        buffer = io.StringIO()
        header = rng.sample(list(rows[0]), len(rows[0]))
        writer = csv.DictWriter(
            buffer, header, lineterminator=choice(["\n", "\r\n", "\r", "\n \n"])
        )
        writer.writeheader()
        writer.writerows(rows)
        content = buffer.getvalue().encode(choice(["utf-8", "utf-8-sig"]))
        truncated = content[: rng.randrange(len(content))]
        return choice([content] * 4 + [None, b"", truncated, b"a,a," + content])

    def make_typed_order(row):
        price = choice(
            [None, float("nan"), float("-inf"), -0.0, 0.0, 1.005, 1.005, 2.675, -1e-9]
        )
        quantity = choice([None, 0, 1, 3])
        return row | {
            "order_date": make_timestamp(),
            "quantity": quantity,
            "unit_price": price,
        }

    def make_accepted_order(order_id):
        price = Decimal(
            choice(["0.00", "0.19", "0.20", "1.00", "1.00", "5.00", "5.01"])
        )
        typed_fields = {
            "order_date": choice(_DAYS),
            "quantity": choice([1, 2]),
            "unit_price": price,
        }
        string_fields = {name: choice([*_LABELS, "", " a"]) for name in ORDER_FIELDS}
        return (
            string_fields
            | typed_fields
            | {"order_id": order_id, "status": choice(_STATUSES)}
        )

    def make_statuses():
        return choice(
            [
                None,
                [],
                [None, "lost", "shipped", "shipped"],
                ["Shipped", *_STATUSES[:1]],
            ]
        )

    feed_rows = make_raw_orders(300, "sales_channel", "note")
    tables = {
        "order_feed": [
            row
            | {
                "row_pos": pos,
                "delivery_id": i // 10 - 3,
                "sent_at": choice([None, make_timestamp()]),
            }
            for i, (pos, row) in enumerate(
                zip(make_unique_ids(len(feed_rows)), feed_rows)
            )
        ],
        "deliveries": [
            {
                "delivery_id": delivery_id,
                "sender": choice([None, "a", "a", "a", ""]),
                "file_name": "f",
            }
            | {"received_at": make_timestamp(), "profile_id": choice([None, *range(9)])}
            for delivery_id in range(45)
        ],
        "run_profiles": [
            {
                "profile_id": profile_id,
                "profile_name": "p",
                "strict_mode": profile_id == 0,
            }
            | {
                "supported_statuses": make_statuses(),
                "revenue_statuses": make_statuses(),
            }
            | {"max_rejection_rate": choice([None, Decimal("0.7"), Decimal(1)])}
            for profile_id in range(8)
        ],
        "order_files": [
            {
                "file_id": file_id,
                "file_name": "../f",
                "received_at": make_timestamp(),
                "file_bytes": make_csv_bytes(),
            }
            for file_id in make_unique_ids(40)
        ],
        "typed_orders": [
            row | {"row_pos": pos}
            for pos, row in zip(
                make_unique_ids(400),
                with_duplicates(list(map(make_typed_order, make_raw_orders(150)))),
            )
        ],
        "order_history": [
            make_accepted_order(order_id)
            for order_id in ["hot", *map(str, range(160, 700))]
        ],
        "order_corrections": with_duplicates(
            [
                row | {"change_id": change_id, "sent_at": make_timestamp()}
                for change_id, row in zip(make_unique_ids(400), make_raw_orders(150))
            ]
        ),
    }
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{like}/{name}.parquet").schema
        shuffled_table = pa.Table.from_pylist(rng.sample(rows, len(rows)), schema)
        pq.write_table(shuffled_table, folder / f"{name}.parquet")
    return str(folder)
