"""Parse raw strings into typed columns and flatten embedded JSON, without shuffling."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from landfall.feeds import Feed
from landfall.functions import json_text
from landfall.functions.values import as_amount, as_id, as_integer, as_time, is_missing
from landfall.sources.tables import Database, StoredTable

FieldParsers = Mapping[str, Callable[[str], Column]]

INVOICE_LINE_PARSERS: FieldParsers = {
    "InvoiceLineID": as_id,
    "InvoiceID": as_id,
    "StockItemID": as_id,
    "PackageTypeID": as_id,
    "Quantity": as_integer,
    "UnitPrice": as_amount,
    "TaxRate": as_amount,
    "TaxAmount": as_amount,
    "LineProfit": as_amount,
    "ExtendedPrice": as_amount,
    "LastEditedBy": as_id,
    "LastEditedWhen": as_time,
}
ITEM_JSON_FIELDS = ("CustomFields", "Tags")


def write_typed_table(
    database: Database, raw_df: DataFrame, feed: Feed, parsers: FieldParsers
) -> StoredTable:
    """Overwrite ``typed_<feed>`` with all rows; fields without a parser remain strings.

    A non-missing value that fails to parse becomes null, and its field is listed in the row's
    ``bad_fields``. Such rows keep their original values in ``as_sent``, which is used to populate
    ``faulty_<feed>``, so the input is parsed only once.
    """
    parsed_df = raw_df.select(*feed.columns).withColumns(
        {f"typed_{field}": parser(field) for field, parser in parsers.items()}
    )
    parse_errors = (
        when(isnull(f"typed_{field}") & ~is_missing(field), field).otherwise("")
        for field in feed.fields
        if field in parsers
    )
    typed_df = parsed_df.withColumn(
        "bad_fields", array_remove(array(*parse_errors), "")
    ).select(
        *(
            col(f"typed_{name}").alias(name) if name in parsers else name
            for name in feed.columns
        ),
        "bad_fields",
        when(size("bad_fields") > 0, struct(*feed.columns)).alias("as_sent"),
    )

    def write_invalid_rows(staged_df: DataFrame) -> None:
        invalid_df = staged_df.filter(isnotnull("as_sent")).select(
            "as_sent.*", "bad_fields"
        )
        database.table(f"faulty_{feed.name}").replace(invalid_df)

    return database.table(f"typed_{feed.name}").replace(
        typed_df, before_publishing=write_invalid_rows
    )


def explode_delivery_events(invoices: DataFrame) -> DataFrame:
    """Explode the ``Events`` array in each invoice's JSON. Malformed JSON produces no rows."""
    document = json_text.parse_strict_json(col("ReturnedDeliveryData"))
    event_array = json_text.elements(
        json_text.extract_members(document, "Events")["Events"]
    )
    events = invoices.select(
        "InvoiceID", "file_id", posexplode(event_array).alias("at", "event")
    )
    event = json_text.extract_members(col("event"), "Status", "Driver", "Time")
    flattened_df = events.withColumn("event", event).select(
        "InvoiceID",
        "file_id",
        (col("at") + 1).alias("event_no"),
        json_text.as_string(col("event.Status")).alias("status"),
        json_text.as_string(col("event.Driver")).alias("driver"),
        json_text.as_string(col("event.Time")).alias("event_time"),
    )
    event_time = col("event_time")
    return flattened_df.withColumn(
        "event_time", when(event_time == trim(event_time), as_time(event_time))
    )


def parse_item_attributes(items: DataFrame) -> DataFrame:
    """Replace the JSON columns ``CustomFields`` and ``Tags`` with ``origin`` and ``tags``.

    ``tags`` holds the sorted, distinct strings in ``Tags``. Source systems duplicate that list in
    ``CustomFields``, which is the fallback when ``Tags`` is not a JSON array. If neither is
    available, ``tags`` is null.
    """
    custom_fields = col("CustomFields")
    tags = col("Tags")
    attributes = json_text.extract_members(
        json_text.parse_strict_json(custom_fields), "Origin", "Tags"
    )
    parsed_df = items.withColumns(
        {"CustomFields": attributes, "Tags": json_text.parse_strict_json(tags)}
    )
    tag_array = coalesce(
        json_text.extract_strings(tags),
        json_text.extract_strings(custom_fields["Tags"]),
    )
    return parsed_df.select(
        *items.drop(*ITEM_JSON_FIELDS).columns,
        json_text.as_string(custom_fields["Origin"]).alias("origin"),
        sort_array(array_distinct(tag_array)).alias("tags"),
    )
