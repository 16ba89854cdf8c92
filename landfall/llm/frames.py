"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    transform,
    zip_with,
)

from landfall.sources import files

# In Java regexes, whitespace is exactly the ASCII space and code points 9 to 13.
WORD_PATTERN = r"\S+"

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 << 20


class PassthroughColumns:
    """Passes unused columns through an operator under temporary aliases to avoid name collisions."""

    def __init__(self, df: DataFrame, *input_cols: str) -> None:
        self._names = df.columns
        self._inner = [
            n if n in input_cols else f"_carried_{i}" for i, n in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._inner)

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Select the original columns, then `output_cols`, which replace any with the same name."""
        name_pairs = zip(self._inner, self._names)
        original_cols = (
            col(alias).alias(name)
            for alias, name in name_pairs
            if name.lower() not in output_cols
        )
        return df.select(*original_cols, *output_cols)


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame written to shared storage so that it survives executor loss."""

    rows: DataFrame
    path: str

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    @cached_property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the size and row count limits.

        Larger DataFrames are shuffled. Because they are read directly from files, adaptive query
        execution can still split skewed join keys on the other side.
        """
        within_size_limit = (
            files.size_in_bytes(self.rows.sparkSession, self.path)
            <= MAX_BROADCAST_BYTES
        )
        return (
            broadcast(self.rows)
            if within_size_limit and self.count <= MAX_BROADCAST_ROWS
            else self.rows
        )


def materialize(df: DataFrame, folder: str) -> MaterializedFrame:
    """Write a DataFrame to Parquet under a work folder and read it back to truncate its lineage."""
    path = f"{folder}/{files.generate_unique_name()}"
    df.write.parquet(path, compression="zstd")
    return MaterializedFrame(
        df.sparkSession.read.schema(df.schema).parquet(files.literal(path)), path
    )


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda in `func` uses it."""
    return transform(array(value), func)[0]


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the segments of a string or binary value before, between and after the spans.

    Spans must be sorted and disjoint. Each is a struct with a zero-based ``start`` and an
    exclusive ``end``.
    """
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(text).cast("long"))
    return bind_once(
        text,
        lambda t: zip_with(
            starts, ends, lambda start, end: t.substr(start + 1, end - start)
        ),
    )
