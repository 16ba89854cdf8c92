"""Generate a small export directory dominated by edge-case values, ties and malformed files.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.feeds import (
    CUSTOMER,
    FEEDS,
    INVOICE,
    INVOICE_LINE,
    STOCK_GROUP,
    STOCK_ITEM,
    Feed,
)
from landfall.sources.exports import LINES_EXPORT_NAME

MISSING = [None, "", "  ", "NULL", " NULL "]
IDS = [
    *map(str, range(1, 25)),
    "07",
    " 7 ",
    "0",
    "9" * 18,
    "9" * 19,
    "-1",
    "?",
    "٧",
    "7\t",
    "+7",
]
NUMBERS = [
    *"012",
    "-3",
    "12.50",
    "12,50",
    " -0.125 ",
    "1.2345",
    "1e3",
    "NaN",
    "5.",
    "9" * 15,
]
DATES = [
    "2013-01-05",
    " 2016-06-30 ",
    "2013-02-30",
    "2016-6-1",
    "0001-01-01",
    "0000-01-01",
]
TIMES = [
    "2013-01-01 00:00:00",
    " 2013-01-01 00:00:00 ",
    "2013-01-02 08:15:00",
    "2013-03-10 02:30:00",
    "2016-06-08 00:00:00",
    "9999-12-31 23:59:59",
    "0001-01-01 00:00:00",
    "0000-01-01 00:00:00",
    "2013-02-30 10:00:00",
    "2013-01-01 24:00:00",
    "2013-01-01 23:59:60",
    "2013-01-01T00:00:00",
    "2013-01-01 00:00:00\u0085",
]
TEXTS = [
    "plain",
    "Plain",
    "a, b",
    'say "hi", then',
    '"',
    '""',
    ' "padded" ',
    "back\\slash\\",
    '\\"',
    "#hash",
    "\ttab\t",
    "\ufeffmark",
    "\uff5e",
    "📦",
    '12", ' * 2000,
]
DOCUMENTS = [
    '{"Events": [{"Status": "Loaded", "Time": "2013-01-02 08:15:00", "Driver": "D\\u00e9"}]}',
    ' {"Events": [{"Status": 5, "Driver": {"a": 1}, "Time": " 2013-01-02 08:15:00"}]} ',
    '{"Events": [null, 1, "x", [], {"status": "lower", "Status": "",'
    ' "Time": "2013-02-30 00:00:00"}]}',
    '{"Events": [{"Status": "Loaded"}]} trailing',
    '{"Events": [{"Status": "Loaded"}]}]',
    '{"Events": [{"Status": "Loaded"}]}, 1',
    '[{"Events": [{"Status": "Loaded"}]}]',
    '{"events": [{"Status": "Loaded"}]}',
    '{"Events": {"Status": "Loaded"}}',
    '{"Events": "[{}]"}',
    "{'Events': [{}]}",
    '{"Events": [{"Status": "Loa',
]
TAG_LISTS = [
    '["b", "a", "b"]',
    ' ["\\u00e9", "", 1, null, ["x"]] ',
    "[]",
    '["cut",',
    '["a"] b',
    '"a"',
]
CUSTOM_FIELDS = [
    '{"Origin": "North", "Tags": ["z", true, "Z"]}',
    '{"Origin": 7, "Tags": "no list"}',
    '{"origin": "North"}',
    '{"Origin": "Nor',
]
JSON_TEXTS = {
    "ReturnedDeliveryData": DOCUMENTS,
    "Tags": TAG_LISTS,
    "CustomFields": CUSTOM_FIELDS,
}
FOLDERS = [
    ("2013", "01"),
    ("2013", "3"),
    ("2014", "12"),
    ("2016", "06"),
    ("2016", "6"),
    ("2016", "13"),
]
LANDING_TIMES = [
    datetime(2013, 1, 2),
    datetime(2013, 1, 5),
    datetime(2013, 1, 5, 0, 0, 0, 1),
    datetime(2013, 3, 17, 3),
    datetime(2014, 1, 1),
    datetime(2016, 6, 15),
    datetime(2016, 6, 15, 0, 0, 0, 1),
]


def write(folder: Path, rows: int = 240, seed: int = 0) -> str:
    """Write the exports, with about `rows` rows per feed, and return the folder."""
    rng = random.Random(seed)
    metadata_fields = [("file_id", pa.int64()), ("landed_at", pa.timestamp("us"))]
    for feed in FEEDS:
        schema = pa.schema(
            [*((column, pa.string()) for column in feed.columns), *metadata_fields]
        )
        _write_table(
            folder / f"{feed.name}.parquet",
            _generate_feed_rows(rng, feed, rows),
            schema,
        )
    line_fields = [
        ("file_path", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ]
    schema = pa.schema([*line_fields, metadata_fields[1]])
    _write_table(
        folder / f"{LINES_EXPORT_NAME}.parquet",
        _generate_landing_lines(rng, rows // 3),
        schema,
    )
    return str(folder)


def _write_table(path: Path, rows: list[tuple], schema: pa.Schema) -> None:
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def _random_value(rng: random.Random, field: str) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MISSING)
    if field.endswith(("ID", "EditedBy")):
        return rng.choice(IDS)
    if field.endswith(("From", "To", "When", "Time")):
        return rng.choice(TIMES)
    if field.endswith("Date"):
        return rng.choice(DATES)
    if field.endswith(
        ("Price", "Rate", "Amount", "Profit", "Quantity", "Items", "Limit")
    ):
        return rng.choice(NUMBERS)
    return rng.choice(JSON_TEXTS.get(field, TEXTS))


def _generate_feed_rows(rng: random.Random, feed: Feed, count: int) -> list[tuple]:
    """Generate new rows, duplicates, versions that differ in one field, and redelivered files."""
    files = [
        (*rng.choice(FOLDERS), file_id, rng.choice(LANDING_TIMES))
        for file_id in range(30)
    ]
    rows = []
    for _ in range(count):
        values, file_meta = [
            _random_value(rng, field) for field in feed.fields
        ], rng.choice(files)
        if rows and rng.random() < 0.6:
            base_row = rng.choice(rows)
            changed_field = rng.choice(
                [None, feed.version_time, rng.choice(feed.fields)]
            )
            values = [
                v if f == changed_field else b
                for f, v, b in zip(feed.fields, values, base_row)
            ]
            file_meta = rng.choice([file_meta, base_row[-4:]])
        rows.append((*values, *file_meta))
    rows += [
        (*[None] * len(feed.fields), *file_meta) for file_meta in files[: min(count, 6)]
    ]
    for file_id in range(len(files), len(files) + 6):
        source_id = rng.randrange(3)
        file_meta = (*rng.choice(FOLDERS), file_id, rng.choice(LANDING_TIMES))
        redelivered = [
            (*row[:-4], *file_meta) for row in reversed(rows) if row[-2] == source_id
        ]
        rows += redelivered[rng.choice([0, 0, 1]) :]
    return rows


def _random_record(rng: random.Random, fields: list[str], line_breaks: bool) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        if line_breaks and rng.random() < 0.03:
            value += rng.choice(["\n", "\n\nmore", '\n"a", b\n'])
        if value == "" or set(value) & set(',"\n') or rng.random() < 0.1:
            return '"' + value.replace('"', '""') + '"'
        return value

    return ",".join(format_field(_random_value(rng, field)) for field in fields)


def _corrupt_record(rng: random.Random, record: str) -> str:
    pos = rng.randrange(len(record))
    with_extra_char = record[:pos] + rng.choice('",\r') + record[pos:]
    return rng.choice(
        [
            record[:pos],
            with_extra_char,
            record + ",",
            record.replace(",", ";"),
            " ",
            "\r",
        ]
    )


def _generate_file_lines(rng: random.Random, feed: Feed) -> list[str]:
    fields = list(feed.fields)
    allow_corruption = feed in (INVOICE, INVOICE_LINE)
    if rng.random() < 0.3:
        rng.shuffle(fields)
    if allow_corruption and rng.random() < 0.3:
        fields = rng.choice([[*fields, "Channel"], [*fields, fields[0]], fields[:-1]])
    header = ",".join(fields)
    header_variants = [
        header.lower().replace(",", ", "),
        f'\ufeff"{header.replace(",", '","')}"',
    ]
    lines = [
        rng.choice(
            [header, header, *header_variants, header.replace("k", "\u212a"), ""]
        )
    ]
    for _ in range(rng.choice([0, 1, 4, 12])):
        record = _random_record(rng, fields, line_breaks=feed is INVOICE)
        should_corrupt = allow_corruption and rng.random() < 0.15
        lines += (_corrupt_record(rng, record) if should_corrupt else record).split(
            "\n"
        )
    return lines


def _random_path(rng: random.Random, feed: Feed, name: str) -> str:
    year, month = rng.choice(FOLDERS)
    month_dir = f"{feed.folder}/year={year}/month={month}"
    edge_cases = [
        f"{month_dir}/_{name}.csv",
        f"{month_dir}/.{name}.tmp",
        f"{month_dir}/{name}.CSV",
    ]
    edge_cases += [
        f"{feed.folder}_old/year={year}/month=01/{name}.csv",
        f"{feed.folder}/{name}.csv",
    ]
    if feed is STOCK_ITEM:
        return rng.choice([f"{month_dir}/{name}.csv", f"{month_dir}/day=02/{name}.csv"])
    return rng.choice(edge_cases) if rng.random() < 0.2 else f"{month_dir}/{name}.csv"


def _generate_landing_lines(rng: random.Random, file_count: int) -> list[tuple]:
    """Generate file lines, with redeliveries that vary line endings, blank lines or line order."""
    feeds = [INVOICE_LINE] * 3 + [INVOICE] * 2 + [CUSTOMER, STOCK_ITEM, STOCK_GROUP]
    rows = []
    for file_no in range(file_count):
        feed = rng.choice(feeds)
        header, *body = _generate_file_lines(rng, feed)
        for copy_no in range(rng.choice([1, 1, 3])):
            lines = rng.choice([body, body, body[::-1]]) if copy_no else body
            blank_pos = rng.randint(0, len(lines))
            path = _random_path(rng, feed, f"f{file_no}-{copy_no}")
            eol = rng.choice(["", "\r"])
            for line_no, text in enumerate(
                [header, *lines[:blank_pos], "", *lines[blank_pos:]], start=1
            ):
                rows.append((path, line_no, text + eol, rng.choice(LANDING_TIMES)))
    rng.shuffle(rows)
    return rows
