"""Multiset operators for tables without keys, where duplicate rows are valid."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.values import checksum

CHUNK_COPIES = 10_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. If it was already cached, it stays cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def halve_duplicates(rows: DataFrame, chunk_copies: int = CHUNK_COPIES) -> DataFrame:
    """Keep half of the copies of each distinct row, rounded up."""
    counts = rows.groupBy(*rows.columns).agg(
        expr("(count(*) + 1) div 2").alias("copies")
    )
    # Explode heavily duplicated rows in chunks to distribute the work across tasks.
    full_chunks = (
        counts.where(col("copies") >= chunk_copies)
        .withColumn(
            "chunk", explode(sequence(lit(1), expr(f"copies div {chunk_copies}")))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "chunk", *rows.columns)
        .select(*rows.columns, lit(chunk_copies).alias("copies"))
    )
    remainders = counts.withColumn("copies", (col("copies") % chunk_copies).cast("int"))
    copies = explode(array_repeat(lit(True), col("copies")))
    return (
        remainders.unionByName(full_chunks)
        .withColumn("copy", copies)
        .select(*rows.columns)
    )


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle and without state.

    This provides the map-side deduplication that streaming `dropDuplicates` lacks.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key]
            yield batch.take(pc.index_in(keys.unique(), keys))

    return rows.mapInArrow(deduplicate, rows.schema)


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row in both DataFrames, as ``left_copies`` and ``right_copies``."""
    combined = union_all(
        [left.withColumn("is_left", lit(True)), right.withColumn("is_left", lit(False))]
    )
    return combined.groupBy(*left.columns).agg(
        count_if("is_left").alias("left_copies"),
        count_if(~col("is_left")).alias("right_copies"),
    )


def compute_checksums(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``row_count`` and a ``checksum`` over all columns."""
    aggregates = count("*").alias("row_count"), checksum(rows.columns).alias("checksum")
    return rows.groupBy(*group_cols).agg(*aggregates)
