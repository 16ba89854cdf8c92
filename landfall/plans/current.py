"""Incrementally merged tables with one row per id, or one per id and validity period.

Deduplication does not depend on arrival order, so late, split or replayed batches all produce
the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.types import StructType

from landfall.feeds import Feed
from landfall.functions.values import as_id, as_time
from landfall.operators.bags import cached
from landfall.operators.merge import by_id_range, merge, resplit, rewrite
from landfall.operators.ordered import build_validity_periods
from landfall.operators.versions import greatest_rows, precedence
from landfall.sources.tables import Database, IdempotencyKey, StoredTable

# A change in any of these customer fields starts a new validity period in the history.
TRACKED_FIELDS = (
    "CustomerName",
    "BillToCustomerID",
    "CustomerCategoryID",
    "CreditLimit",
    "IsOnCreditHold",
)
# Fields that hold version metadata rather than business attributes.
AUDIT_FIELDS = ("LastEditedBy", "LastEditedWhen", "ValidFrom", "ValidTo")


def get_or_create_current_table(
    database: Database, feed: Feed, key: str
) -> StoredTable:
    """Get or create ``current_<feed>``, with the id as `key`, the fields and ``landed_at``."""
    fields_ddl = ", ".join(f"`{field}` string" for field in feed.fields)
    schema = StructType.fromDDL(f"{key} bigint, {fields_ddl}, landed_at timestamp_ntz")
    return database.table(f"current_{feed.name}").create_if_missing(
        schema, by_id_range(key)
    )


def upsert(
    database: Database,
    feed: Feed,
    key: str,
    batch: DataFrame,
    receipt: IdempotencyKey | None = None,
) -> StoredTable:
    """Upsert exported rows into ``current_<feed>``, which has one row per id in column `key`.

    Rows without a parseable id are appended to ``rejected_<feed>``. Passing a `receipt` makes
    that append idempotent.
    """
    value_columns = (*feed.fields, "landed_at")
    valid_df = batch.select(as_id(feed.id_field).alias(key), *value_columns).filter(
        isnotnull(key)
    )
    rejected_df = batch.filter(as_id(feed.id_field).isNull())

    def deduplicate(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return greatest_rows(
            existing_df.unionByName(updates_df),
            [key],
            precedence(feed, value_columns),
            value_columns,
        )

    current_table = get_or_create_current_table(database, feed, key)
    with cached(batch):
        _append_rejected_rows(
            database.table(f"rejected_{feed.name}"), rejected_df, receipt
        )
        merge(current_table, valid_df, deduplicate, receipt, ranged_by=key)
    return current_table


def merge_customer_history(
    database: Database, batch: DataFrame, receipt: IdempotencyKey | None = None
) -> StoredTable:
    """Merge exported customer rows into ``customer_history``, a gapless SCD Type 2 table.

    A late-arriving version can turn a previously redundant version into a real change, so
    ``customer_versions`` retains every version and the affected history partitions are rebuilt
    from it. Rows without a parseable id or start time go to ``rejected_customer_versions``.
    """
    key_columns = ["customer_id", "valid_from"]
    value_columns = ("landed_at", *TRACKED_FIELDS)
    keyed_df = batch.withColumns(
        {"customer_id": as_id("CustomerID"), "valid_from": as_time("ValidFrom")}
    )
    is_valid = isnotnull("customer_id") & isnotnull("valid_from")
    rejected_df = keyed_df.filter(~is_valid).drop(*key_columns)

    def deduplicate(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return greatest_rows(
            existing_df.unionByName(updates_df),
            key_columns,
            struct(*value_columns),
            value_columns,
        )

    valid_df = keyed_df.filter(is_valid).select(*key_columns, *value_columns)
    versions_table = database.table("customer_versions")
    versions_table.create_if_missing(valid_df.schema, by_id_range("customer_id"))
    with cached(batch):
        _append_rejected_rows(
            database.table("rejected_customer_versions"), rejected_df, receipt
        )
        affected_partitions = merge(
            versions_table, valid_df, deduplicate, receipt, ranged_by="customer_id"
        )

    def build_history(partitions: set[str]) -> DataFrame:
        return build_validity_periods(
            versions_table.read(partitions), "customer_id", TRACKED_FIELDS
        )

    history_table = database.table("customer_history")
    history_table.create_if_missing(
        build_history(affected_partitions).schema, versions_table.split_by
    )
    if history_table.split_by != versions_table.split_by:
        return resplit(
            history_table,
            build_history(versions_table.parts),
            versions_table.split_by,
            receipt,
        )
    rewrite(
        history_table, affected_partitions, build_history(affected_partitions), receipt
    )
    return history_table


def find_changed_fields(
    df: DataFrame, feed: Feed, key: str, is_old: Column
) -> DataFrame:
    """Compare each id's latest version among the `is_old` rows with its latest version overall.

    Returns one row per id and changed ``field``, with ``old_value`` and ``new_value``; a new id
    yields one row with field '*'. A single aggregation computes both states, avoiding a join.
    """
    compared_fields = [field for field in feed.fields[1:] if field not in AUDIT_FIELDS]
    states_df = (
        df.select(
            as_id(feed.id_field).alias(key),
            precedence(feed, compared_fields).alias("version"),
            is_old.alias("is_old"),
        )
        .filter(isnotnull(key))
        .groupBy(key)
        .agg(
            F.max(when(col("is_old"), col("version"))).alias("old"),
            F.max("version").alias("new"),
        )
    )
    stack_entries = [
        f"'{field}', old.`{field}`, new.`{field}`" for field in compared_fields
    ]
    stack_entries.append("'*', NULL, NULL")
    unpivoted_df = states_df.filter("NOT old <=> new").selectExpr(
        key,
        "old IS NULL AS is_new",
        f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (field, old_value, new_value)",
    )
    return unpivoted_df.filter(
        "if(is_new, field = '*', NOT old_value <=> new_value)"
    ).drop("is_new")


def _append_rejected_rows(
    table: StoredTable, rejected_df: DataFrame, receipt: IdempotencyKey | None
) -> None:
    table.create_if_missing(rejected_df.schema).append(
        rejected_df, receipt
    ).join_small_folders()
