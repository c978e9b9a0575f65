"""Synthetic test exports with deliberately corrupted IDs, timestamps, amounts and files."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.schemas import EXPORT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}
_TABLES_WITH_LINE_NO = (
    "orders",
    "order_items",
    "customers",
    "products",
    "sellers",
    "order_updates",
)
_RAW_COLUMNS = {
    **EXPORT_SCHEMAS,
    "order_updates": {"exported_at": "timestamp", **EXPORT_SCHEMAS["orders"]},
}
_OTHER_COLUMNS = {
    "holiday_responses": {
        "response_id": "bigint",
        "feed_year": "int",
        "fetched_at": "timestamp",
        "api_url": "string",
        "http_status": "int",
        "body": "string",
    },
    "csv_exports": {
        "file_id": "bigint",
        "folder": "string",
        "landed_at": "timestamp",
        "file_name": "string",
        "content": "string",
    },
}

MALFORMED_TIMESTAMPS = [
    "",
    " ",
    "soon",
    "2018",
    "2018-02-30",
    "2018-1-5",
    "2018-01-05T10:00:00",
    "2018-01-05 24:00:00",
    "2018-01-05 10:00",
    "2018-01-05 10:00:60",
    "2018-01-05 10:00:00.5",
    "0000-01-01",
    "05/01/2018",
]
EDGE_CASE_FIELDS = [
    "",
    "NA",
    " NA",
    "null",
    "007",
    " 12 ",
    "+3",
    "-0",
    "1.5",
    "-.5",
    "2.",
    "1e3",
    "-1E-2",
    "9223372036854775808",
    "TRUE",
    "false",
    " true",
    "inf",
    "\t4",
    "٣",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "\nfirst",
    "last\n",
    "back\\slash\\",
    "ação 🙂",
    "#hash",
    "2018-01-05",
]


def write_export(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a Parquet export. Omitted tables are empty, and ``line_no`` follows the input row order."""
    for table, columns in (_RAW_COLUMNS | _OTHER_COLUMNS).items():
        rows = [dict(zip(columns, row)) for row in tables.get(table, ())]
        if table in _TABLES_WITH_LINE_NO:
            columns = {"line_no": "bigint", **columns}
            rows = [
                {"line_no": 3 * index + 1, **row} for index, row in enumerate(rows)
            ][::-1]
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        name = f"raw_{table}" if table in _RAW_COLUMNS else table
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def format_csv(
    records: Sequence[Sequence[str]], line_end: str = "\n", quote_all: bool = False
) -> str:
    def format_field(field: str) -> str:
        needs_quotes = quote_all or any(character in field for character in ',"\r\n')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return "".join(",".join(map(format_field, record)) + line_end for record in records)


class _DirtyDataGenerator(random.Random):
    def text(self, value: str) -> str | None:
        padded = (
            self.choice(" \t\u00a0\u3000\x1c")
            + value
            + self.choice(["", "\r", "\n", "\u2003"])
        )
        return self.choices(
            [value, padded, value.upper(), " ", "N/A", None], [80, 10, 2, 2, 1, 5]
        )[0]

    def id(self, prefix: str, count: int) -> str | None:
        """Generate a skewed ID, using the same hot key about a third of the time."""
        return self.text(
            f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count)}"
        )

    def time(self, timestamp: datetime) -> str | None:
        variants = [
            str(timestamp),
            str(timestamp.date()),
            self.choice(MALFORMED_TIMESTAMPS),
            "2018-11-04 00:30:00",
        ]
        return self.text(self.choices(variants, [85, 8, 5, 2])[0])

    def amount(self) -> float | None:
        amounts = [self.randrange(1, 9000) / 100, 10.0, 0.0, -2.5, float("nan"), None]
        return self.choices(amounts, [60, 20, 5, 4, 4, 7])[0]

    def number(self, low: int, high: int) -> int | None:
        return None if self.random() < 0.1 else self.randint(low, high)

    def moment(self) -> datetime:
        return datetime(2018, 4, 1) + timedelta(
            hours=self.randrange(24 * 275), seconds=self.choice([0, 0, 1799])
        )

    def order(self, count: int) -> tuple:
        purchased_at = self.moment()
        event_times = [
            purchased_at + timedelta(hours=self.randint(-hours // 8, hours))
            for hours in (24, 96, 480)
        ]
        eta = self.choice(
            [event_times[-1], purchased_at + timedelta(days=self.randint(-1, 20))]
        )
        status = self.text(
            self.choice(
                ["delivered", "delivered", "shipped", "canceled", "unavailable"]
            )
        )
        return (
            self.id("o", count),
            self.id("c", 70),
            status,
            *map(self.time, [purchased_at, *event_times, eta]),
        )

    def place(self) -> tuple:
        return (
            self.id("0", 14),
            self.text(self.choice(["são x", "sa\u0303o x", "ｚ", "🙂"])),
            self.id("s", 4),
        )

    def table(self, size: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(size)]
        rows += self.choices(rows, k=size // 8)
        return self.sample(rows, len(rows))

    def shop_file(self, table: str) -> str:
        columns = [name for name in EXPORT_SCHEMAS[table] if self.random() < 0.93] + [
            "Observação - Loja"
        ]
        columns += self.choices([*columns, ""], k=self.random() < 0.2)
        format_name = self.choice(
            [str, str.upper, lambda name: f" {name.replace('_', '-')}\t"]
        )
        columns = self.sample(columns, len(columns))
        value_pools = [
            self.sample(EDGE_CASE_FIELDS, self.randint(1, 3)) for _ in columns
        ]
        records = [
            [
                (
                    f"k{row_index}"
                    if name.endswith("_id") and self.random() < 0.8
                    else self.choice(pool)
                )
                for name, pool in zip(columns, value_pools)
            ][: None if self.random() < 0.9 else self.randint(1, len(columns))]
            for row_index in range(self.choices([0, 1, 4], [1, 8, 30])[0])
        ]
        records += records[: self.randint(0, 1)]
        line_end = self.choice(["\n", "\r\n", "\n\n", "\r\n\n"])
        text = format_csv(
            [list(map(format_name, columns)), *records],
            line_end,
            quote_all=self.random() < 0.3,
        )
        suffixes = ["", '5" disk\r,x', '"open', '"a"b', "," * len(columns)]
        return (
            self.choice(["", "\ufeff", "\n"])
            + text
            + self.choices(suffixes, [90, 4, 1, 1, 1])[0]
        )


def _generate_holiday_responses(rng: _DirtyDataGenerator) -> list[tuple]:
    def generate_body(count: int) -> str:
        holidays = [
            {"date": rng.time(rng.moment()), "name": rng.id("feast", 9), "type": "x"}
            for _ in range(count)
        ]
        mondays = [
            {"date": f"2018-07-{day:02}", "name": None} for day in (2, 9, 16, 23, 30)
        ]
        return json.dumps(holidays + holidays[:2] + mondays + [{}])

    responses = [
        (2016, 200, generate_body(3)),
        (2016, 200, "[]"),
        (2017, 301, generate_body(6)),
        (2017, 200, "[1]"),
        (2017, 200, "[{}, null]"),
        (2018, 200, generate_body(4)),
        (2018, 200, generate_body(25)),
        (2018, 200, generate_body(3)[:-1]),
        (2018, 200, generate_body(3) + " oops"),
        (2018, 400, generate_body(3)),
        (2019, 200, '{"date": "2019-01-01"}'),
        (2019, 200, None),
        (2019, 200, ""),
    ]
    start = datetime(2018, 11, 4, 0, 10)
    return [
        (
            response_id,
            year,
            start + timedelta(minutes=(response_id + 1) // 2),
            f"https://feed.example/{year}",
            status,
            body,
        )
        for response_id, (year, status, body) in enumerate(responses)
    ]


def _generate_shop_files(rng: _DirtyDataGenerator) -> list[tuple]:
    files = [
        ("empty", datetime(2018, 1, 1), "notes.txt", "a,b\n"),
        ("empty", datetime(2018, 1, 2), "orders.csv", "\n"),
    ]
    for index in range(70):
        export_key = (
            f"shop{rng.choice([0, 0, 1, 2, 3])}",
            datetime(2018, 11, 4, 0, 30) - timedelta(days=index % 60),
        )
        for table in (
            "orders",
            "customers",
            "order_items",
            "payments",
            "products",
            "reviews",
        ):
            file_name = rng.choices(
                [f"{table}.csv", f"old/{table}.csv", f"{table.title()}.csv"], [98, 1, 1]
            )[0]
            files.append((*export_key, file_name, rng.shop_file(table)))
    return [(file_id, *file) for file_id, file in enumerate(files)]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with dirty columns, duplicate and conflicting keys, and one hot key per ID type."""
    rng = _DirtyDataGenerator(seed)

    def generate_item() -> tuple:
        ids = (rng.id("o", 260), rng.number(1, 4), rng.id("p", 45), rng.id("v", 14))
        return (*ids, rng.time(rng.moment()), rng.amount(), rng.amount())

    def generate_payment() -> tuple:
        method = rng.text(rng.choice(["card", "voucher", "boleto"]))
        return (
            rng.id("o", 260),
            rng.number(1, 3),
            method,
            rng.number(0, 9),
            rng.amount(),
        )

    def generate_review() -> tuple:
        texts = [rng.text(rng.choice(EDGE_CASE_FIELDS)) for _ in range(2)]
        timestamps = [rng.time(rng.moment()) for _ in range(2)]
        return (
            rng.id("r", 300),
            rng.id("o", 260),
            rng.number(0, 6),
            *texts,
            *timestamps,
        )

    def generate_geolocation() -> tuple:
        zip_prefix, *city_and_state = rng.place()
        valid_coords = [rng.randint(-300, 0) / 10 for _ in range(2)]
        coords = [
            rng.choices([value, 90.0, -181.0, float("nan"), None], [90, 2, 3, 2, 3])[0]
            for value in valid_coords
        ]
        return (zip_prefix, *coords, *city_and_state)

    def generate_product() -> tuple:
        return (
            rng.id("p", 42),
            rng.id("k", 14),
            *[rng.number(-1, 40) for _ in range(7)],
        )

    def generate_order_update() -> tuple:
        return (datetime(2019, 1, rng.randint(1, 4), 3), *rng.order(300))

    return {
        "orders": rng.table(450, lambda: rng.order(250)),
        "order_updates": rng.table(250, generate_order_update),
        "order_items": rng.table(1100, generate_item),
        "payments": rng.table(450, generate_payment),
        "reviews": rng.table(450, generate_review),
        "customers": rng.table(
            200, lambda: (rng.id("c", 65), rng.id("u", 50), *rng.place())
        ),
        "products": rng.table(130, generate_product),
        "sellers": rng.table(50, lambda: (rng.id("v", 12), *rng.place())),
        "geolocation": rng.table(150, generate_geolocation),
        "category_translation": rng.table(
            12, lambda: (rng.id("k", 14), rng.id("e", 12))
        )
        + [(None, "unknown")],
        "holiday_responses": _generate_holiday_responses(rng),
        "csv_exports": _generate_shop_files(rng),
    }
