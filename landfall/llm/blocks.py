"""Store a corpus in size-bounded blocks so results can be joined back without shuffling the text.

Several operators compute corpus-wide results and then apply them to individual documents. A plain
join would shuffle the corpus each time. Instead, it is written once, without a shuffle, as a table
bucketed by block, so Spark shuffles only the other side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from landfall.llm.arrays import ROW_BYTES, lengths_to_offsets
from landfall.llm.frames import text_or_empty
from landfall.operators.bags import get_shuffle_partitions
from landfall.sources import files

BLOCK_BYTES = 16 << 20


class BlockStore:
    """A materialized copy of rows with a ``text``, each assigned a ``block`` and unique ``row`` ID.

    A block holds consecutive row IDs and at most `block_bytes` plus one text. Tasks receive its
    rows in ID order. The copy stays in the shared work directory because results read from it.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        @arrow_udf("long")
        def assign_local_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            total_bytes = 0
            for sizes in batches:
                offsets = total_bytes + lengths_to_offsets(sizes.to_numpy())
                total_bytes = offsets[-1]
                yield pa.array(offsets[:-1] // block_bytes)

        row_size = octet_length(text_or_empty()).cast("long") + ROW_BYTES
        block_id = shiftleft(
            spark_partition_id().cast("long"), 32
        ) + assign_local_block_ids(row_size)
        indexed_df = docs.withColumns(
            {"block": block_id, "row": monotonically_increasing_id()}
        )
        self.rows = store_by_block(
            indexed_df, files.new_work_folder(docs.sparkSession, "blocks")
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to the ``block``, ``row``, ``doc_id`` and ``text`` columns of each block."""
        return self._texts().applyInArrow(
            lambda block: func(block.sort_by("row")), schema
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but also pass `func` the rows of `other_df` cogrouped by ``block``."""
        cogrouped = self._texts().cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, other: func(block.sort_by("row"), other), schema
        )

    def rewrite(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        extra_schema: str = "",
    ) -> DataFrame:
        """Like `map_with`, but `func` gets all columns and returns them plus `extra_schema`'s."""
        schema = StructType(
            [
                *self.rows.schema,
                *(StructType.fromDDL(extra_schema) if extra_schema else ()),
            ]
        )
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, other: func(block.sort_by("row"), other), schema
        )

    def _texts(self) -> GroupedData:
        doc_id = col("doc_id").cast("long")
        return self.rows.select("block", "row", doc_id, "text").groupBy("block")


def store_by_block(df: DataFrame, output_dir: str) -> DataFrame:
    """Write `df` to a new directory, bucketed so that grouping by ``block`` needs no shuffle."""
    spark = df.sparkSession
    table_name = f"landfall_{files.generate_unique_name()}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.bucketBy(min(get_shuffle_partitions(spark), max_buckets), "block")
    writer.saveAsTable(table_name, "parquet", path=output_dir, compression="zstd")
    bucketed_df = spark.table(table_name)
    # The DataFrame retains the bucketing metadata, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def find_row_indices(block: pa.Table, row_ids: pa.ChunkedArray) -> np.ndarray:
    """Convert row IDs to zero-based indices within their block."""
    return row_ids.to_numpy() - block["row"][0].as_py()
