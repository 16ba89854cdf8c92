"""Tests for column expressions. The malformed CSV and JSON inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, struct, when

from landfall.functions import csv_text, json_text, values
from landfall.operators.bags import create_literal_df


def evaluate(spark, column_fn, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_packed_columns_preserve_sort_order_and_round_trip(spark):
    texts = [
        None,
        *("".join(text) for n in range(3) for text in product("\0\1\2a😀", repeat=n)),
    ]
    df = create_literal_df(spark, product(texts, texts), "a string, b string")
    sorted_df = df.select(values.pack_columns(["a", "b"]).alias("text")).orderBy("text")
    unpacked_df = sorted_df.select(
        values.unpack_column("text", 0), values.unpack_column("text", 1)
    )
    assert unpacked_df.collect() == df.orderBy("a", "b").collect()


def reference_split_record(record):
    """Split a CSV record one character at a time. Return None if its quoting is invalid."""
    fields, value, state = [], "", "start"
    for char in record + ",":
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == ",":
            fields.append(None if state == "start" else value)
            value, state = "", "start"
        elif char == '"' and state != "bare":
            state, value = "quoted", value + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, value = "bare", value + char
    return fields if state == "start" else None


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            values.as_id,
            {" 07 ": 7, "9" * 18: 10**18 - 1},
            ["-1", "+1", "9" * 19, "٧", "7\t", "7\n"],
        ),
        (values.as_integer, {"-12": -12, "0": 0}, ["1.0", "--1", "1e3"]),
        (
            values.as_amount,
            {
                "12,5": Decimal("12.5"),
                "-0.125": Decimal("-0.125"),
                "9" * 15: 10**15 - 1,
            },
            ["1.2345", ".5", "5.", "NaN", "1e3", "1 200.00", "9" * 16],
        ),
        (
            values.as_date,
            {" 2016-02-29": date(2016, 2, 29), "0001-01-01": date.min},
            ["2013-02-29", "2016-6-1", "0000-01-01", "2016-01-01 00:00:00"],
        ),
        (
            values.as_time,
            {"2013-03-10 02:30:00": datetime(2013, 3, 10, 2, 30)},
            [
                "2013-01-01",
                "2013-01-01 24:00:00",
                "2013-01-01 23:59:60",
                "2013-01-01 00:00:00Z",
            ],
        ),
    ],
)
def test_parsers_accept_only_documented_formats(spark, reader, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None, "", "NULL"])
    assert evaluate(spark, reader, expected) == expected


def test_is_missing_recognizes_null_markers(spark):
    expected = {
        None: True,
        "": True,
        "  ": True,
        " NULL": True,
        "null": False,
        "\t": False,
    }
    assert evaluate(spark, values.is_missing, expected) == expected


def test_infers_one_type_per_value(spark):
    expected = {
        " -7": "integer",
        "0.50": "decimal",
        "2016-02-29": "date",
        "NULL": None,
        None: None,
    }
    expected |= {"2016-02-29 08:15:00 ": "time"}
    expected |= dict.fromkeys(["2013-02-29", "08:15", "1.", "1,5", "/", "n/a"], "text")
    assert evaluate(spark, values.kind_of, expected) == expected


@pytest.mark.parametrize("fingerprint", [values.row_hash, values.row_digest])
def test_row_fingerprints_are_sensitive_to_column_position(spark, fingerprint):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("null", "a"),
        (None, None),
    ]
    pairs += [("a,", "a"), ("a", ",a"), (",a", None), ("", ""), ("", None), (None, "")]
    df = create_literal_df(spark, pairs, "x string, y string")
    assert df.select(fingerprint(["x", "y"])).distinct().count() == len(pairs)


def test_csv_split_matches_reference_for_all_short_records(spark):
    records = [
        "".join(chars) for size in range(7) for chars in product('a," \r', repeat=size)
    ]

    def parse_record(record):
        count = csv_text.field_count(record)
        fields = when(count.isNotNull(), csv_text.split_fields(record))
        return struct(fields, count, csv_text.has_field_count(record, 2))

    for record, (fields, count, has_two_fields) in evaluate(
        spark, parse_record, records
    ).items():
        expected = reference_split_record(record)
        assert (fields, count) == (expected, expected and len(expected)), record
        assert has_two_fields == (count == 2), record


def test_csv_split_handles_million_character_field(spark):
    value = 'a", ' * 250_000
    record = 'x,"' + value.replace('"', '""') + '"'
    assert evaluate(spark, csv_text.field_count, [record]) == {record: 2}
    assert evaluate(
        spark, lambda text: csv_text.has_field_count(text, 2), [record]
    ) == {record: True}
    assert evaluate(spark, csv_text.split_fields, [record]) == {record: ["x", value]}


def test_header_names_are_stripped(spark):
    line = '\ufeff"A", b ,,C\r'
    assert evaluate(spark, csv_text.header_names, [line]) == {line: ["A", "b", "", "C"]}


def test_json_extraction_requires_single_valid_document_and_string_member(spark):
    expected = {' {"a": "\\u00e9"} ': "é", '{"a": ""}': ""} | dict.fromkeys(
        [
            '{"a": 1}',
            '{"A": "x"}',
            '{"a": "x"',
            '{"a": "x"} y',
            '{"a": "x"}]',
            '{"a": "x"}, 1',
            "",
        ]
    )
    expected |= dict.fromkeys(
        f'{{"a": {other}}}' for other in ["true", "1.5", "1e99", "[]", "{}"]
    )
    expected |= dict.fromkeys(
        ["{'a': 'x'}", '[{"a": "x"}]', '"{\\"a\\":\\"sx\\"}"', '{"sa":"x"}']
    )
    expected |= {'{"n": 1, "n": 2, "a": "x", "a": "\\"y\\\\"}': '"y\\'}

    def extract_member(text):
        return json_text.as_string(
            json_text.extract_members(json_text.parse_strict_json(text), "a")["a"]
        )

    assert evaluate(spark, extract_member, expected) == expected
