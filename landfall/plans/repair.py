"""Repair quarantined records and replay them into the raw table of an error-tolerant load.

Repairs never impute values, and are accepted only with evidence that the values map to the correct
fields:

``rejoined``
    A quoted field opens on one line and closes on a later one, with no valid record in between,
    and the combined lines form one valid record. It is replayed once, under its first line number.
``wrong_separator``
    The record is valid when parsed with a semicolon, tab or pipe delimiter.
``stray_quote``
    The field count is correct when quotes that do not enclose a whole field are read as literals.
    An unclosed opening quote is dropped, unless the file ends within that field. No value may
    conflict with its field's dominant kind in the raw table, and only text fields may keep quotes.
``surplus_fields`` and ``missing_fields``
    Trailing fields are dropped, or the record is padded with nulls. At least half of the fields
    must be present, and every value must match its field's dominant kind in the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from landfall.feeds import Feed
from landfall.functions import csv_text, values
from landfall.operators import records
from landfall.operators.bags import union_all
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import with_exclusive_running_total
from landfall.operators.records import LINE_KEY_COLUMNS
from landfall.plans.deliveries import get_quarantine_table
from landfall.sources import files
from landfall.sources.tables import Database, IdempotencyKey, StoredTable

ALTERNATE_DELIMITERS = (";", "\t", "|")
# A value kind is dominant if it accounts for at least this fraction of a field's values.
DOMINANT_KIND_THRESHOLD = 0.9

_LOG_SCHEMA = """
    file_path string, line_no bigint, line_text string, reason string,
    repair string, fields array<string>
"""


def repair_and_replay(database: Database, feed: Feed) -> StoredTable:
    """Move repairable records from ``quarantine_<feed>`` to ``raw_<feed>``.

    Returns the audit table ``repairs_<feed>``, which holds each moved line's original text and the
    repair applied. The quarantine table is overwritten last, and the appends use its version as
    their idempotency key, so rerunning an interrupted job does not replay any record twice.
    """
    raw_table = database.table(feed.raw_name)
    quarantine = get_quarantine_table(database, feed)
    repair_log = database.table(f"repairs_{feed.name}").create_if_missing(
        StructType.fromDDL(_LOG_SCHEMA)
    )
    if quarantine.read().isEmpty():
        return repair_log
    idempotency_key = IdempotencyKey("repair", quarantine.version)
    with files.scratch_folder(database.spark, "repairs") as temp_dir:
        multiline_df = _reassemble_multiline_records(
            quarantine.read(), raw_table.read(), feed, temp_dir
        )
        single_line_df = attempt_repairs(quarantine.read(), raw_table.read(), feed)
        outcome = coalesce("rejoined", struct("repair", "fields"))
        attempts = single_line_df.join(
            multiline_df, list(LINE_KEY_COLUMNS), "left"
        ).withColumn("outcome", outcome)
        attempts = files.materialize(
            attempts.select(*quarantine.schema.names, "outcome.*"), temp_dir
        )
        repaired_df = attempts.filter(isnotnull("repair"))
        repair_log.append(repaired_df.select(*repair_log.schema.names), idempotency_key)
        raw_table.append(
            records.bind_fields(repaired_df.filter(isnotnull("fields")), feed),
            idempotency_key,
        )
        quarantine.replace(attempts.filter(isnull("repair")).drop("repair", "fields"))
    return repair_log


def attempt_repairs(
    quarantined_df: DataFrame, valid_df: DataFrame, feed: Feed
) -> DataFrame:
    """Add the first applicable single-line ``repair``, if any, and its ``fields`` to each line."""
    expected_count = len(feed.fields)
    record = col("record")
    field_count = col("field_count")
    last_lines = (
        union_all(df.select(*LINE_KEY_COLUMNS) for df in (quarantined_df, valid_df))
        .groupBy("file_path")
        .agg(F.max("line_no").alias("last_line"))
    )
    # A file that ends with a short record or an unclosed quote may be truncated mid-value.
    is_last_line = col("line_no") == col("last_line")
    is_truncated = is_last_line & coalesce(
        field_count < expected_count, record.rlike(r',"[^",]*+\z')
    )
    usable_count = when(
        field_count.isNotNull(),
        least(field_count - is_truncated.cast("int"), lit(expected_count)),
    )
    null_padding = array_repeat(lit(None).cast("string"), expected_count - usable_count)
    parsed_df = (
        lookup_join(quarantined_df, last_lines, ["file_path"], spread_by="line_no")
        .withColumn("record", csv_text.strip_carriage_return(col("line_text")))
        .withColumn("lenient", _split_leniently(record))
        .withColumn(
            "resized",
            concat(
                F.slice(csv_text.split_fields(record), 1, usable_count), null_padding
            ),
        )
    )

    dominant_kinds = _find_dominant_kinds(valid_df, feed)
    lenient_fields = col("lenient")
    is_aligned = (2 * usable_count >= expected_count) & _matches_dominant_kinds(
        col("resized"), dominant_kinds
    )
    is_plausible = coalesce(
        _matches_dominant_kinds(lenient_fields, dominant_kinds), lit(True)
    )
    is_plausible &= ~_has_misplaced_quote(lenient_fields, dominant_kinds)
    parses_leniently = (
        (size(lenient_fields) == expected_count) & ~is_truncated & is_plausible
    )
    candidates = [
        (
            "wrong_separator",
            csv_text.has_field_count(record, expected_count, sep),
            csv_text.split_fields(record, sep),
        )
        for sep in ALTERNATE_DELIMITERS
    ] + [
        ("stray_quote", field_count.isNull() & parses_leniently, col("lenient")),
        ("surplus_fields", (field_count > expected_count) & is_aligned, col("resized")),
        ("missing_fields", (field_count < expected_count) & is_aligned, col("resized")),
    ]
    outcomes = (
        when(condition, struct(lit(name).alias("repair"), fields.alias("fields")))
        for name, condition, fields in candidates
    )
    return parsed_df.withColumn("first", coalesce(*outcomes)).select(
        *quarantined_df.columns, "first.repair", "first.fields"
    )


def _reassemble_multiline_records(
    quarantined_df: DataFrame, valid_df: DataFrame, feed: Feed, temp_dir: str
) -> DataFrame:
    """Return the line key and repair outcome for each line of a multiline record.

    A stray quote would invalidate quote parity counted from the start of the file, so each line
    with an odd number of quotes is tried as both the end of one span and the start of the next.
    """
    has_odd_quotes = csv_text.has_odd_quotes(col("line_text")).eqNullSafe(True)
    lines = union_all(
        [
            quarantined_df.select(*LINE_KEY_COLUMNS, "line_text"),
            valid_df.select(*LINE_KEY_COLUMNS),
        ]
    )
    roles = when(has_odd_quotes, lit(["first", "last"])).otherwise(lit(["inner"]))
    role = col("role")
    span_lines = (
        with_exclusive_running_total(
            lines, *LINE_KEY_COLUMNS, has_odd_quotes, "odd_lines"
        )
        .filter(has_odd_quotes | (col("odd_lines") > 0))
        .withColumn("role", explode(roles))
        .select(
            *LINE_KEY_COLUMNS,
            # Represent each valid record as a lone quote to invalidate any span that contains it.
            coalesce("line_text", lit('"')).alias("line_text"),
            nullif(col("odd_lines") + (role == "first").cast("int"), lit(0)).alias(
                "span"
            ),
            (role != "first").alias("starts_quoted"),
            (role != "last").alias("ends_quoted"),
        )
    )
    spans_with_counts = records.with_span_field_counts(
        files.materialize(span_lines, temp_dir)
    )
    valid_spans = files.materialize(
        spans_with_counts.filter(col("field_count") == len(feed.fields)), temp_dir
    )
    # A line that ends one record cannot also start the next.
    end_lines = valid_spans.filter("NOT ends_quoted").selectExpr(
        "file_path", "line_no AS first_line"
    )
    fragments = valid_spans.join(end_lines, ["file_path", "first_line"], "left_anti")
    fields = csv_text.split_fields(col("record"))
    outcome = struct(lit("rejoined").alias("repair"), fields.alias("fields"))
    assembled_df = fragments.select(*LINE_KEY_COLUMNS).join(
        records.assemble_multiline_records(fragments), list(LINE_KEY_COLUMNS), "left"
    )
    return assembled_df.select(*LINE_KEY_COLUMNS, outcome.alias("rejoined"))


def _split_leniently(record: Column) -> Column:
    def parse_field(field: Column) -> Column:
        return when(csv_text.has_field_count(field, 1), csv_text.unquoted(field)).when(
            field != '"', regexp_replace(field, r'\A"(?=[^"]*+\z)', "")
        )

    pattern = lit(rf",({csv_text.QUOTED_FIELD}(?=,|\z)|[^,]*+)")
    return transform(regexp_extract_all(concat(lit(","), record), pattern), parse_field)


def _infer_value_kind(text: Column) -> Column:
    """Infer a value's kind, accepting either a comma or a point as the decimal separator."""
    return values.kind_of(replace(text, lit(","), lit(".")))


def _find_dominant_kinds(valid_df: DataFrame, feed: Feed) -> list[tuple[str, float]]:
    """Return each field's most frequent value kind and its relative frequency."""
    cells = valid_df.unpivot([], list(feed.fields), "field", "value")
    kind_counts = (
        cells.groupBy("field", _infer_value_kind(col("value")).alias("look"))
        .count()
        .dropna()
    )
    dominant_kind = F.max(struct("count", "look"))["look"]
    summary = kind_counts.groupBy("field").agg(
        dominant_kind, F.max("count") / F.sum("count")
    )
    kinds_by_field = {
        field: (kind, fraction) for field, kind, fraction in summary.collect()
    }
    return [kinds_by_field.get(field, ("text", 0.0)) for field in feed.fields]


def _matches_dominant_kinds(
    fields: Column, dominant_kinds: list[tuple[str, float]]
) -> Column:
    """Check that no value conflicts with its field's dominant kind; null if none is comparable."""
    expected_kinds = lit(
        [
            kind if fraction >= DOMINANT_KIND_THRESHOLD else None
            for kind, fraction in dominant_kinds
        ]
    )
    matches = zip_with(
        fields,
        expected_kinds.cast("array<string>"),
        lambda v, kind: _infer_value_kind(v) == kind,
    )
    return array_min(matches)


def _has_misplaced_quote(
    fields: Column, dominant_kinds: list[tuple[str, float]]
) -> Column:
    """Check for a quote in any field that mostly holds IDs, numbers, dates or timestamps."""
    non_text_fields = (
        get(fields, index)
        for index, (kind, _) in enumerate(dominant_kinds)
        if kind != "text"
    )
    return concat_ws("", *non_text_fields).contains('"')
