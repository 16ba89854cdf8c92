"""Extract a file's feed, year and month from its path relative to the landing root."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    lit,
    split_part,
    substr,
    substring_index,
    when,
)

from landfall.feeds import Feed


def feed_value_for_path(
    path: Column, feeds: Sequence[Feed], getter: Callable[[Feed], object]
) -> Column:
    """Return `getter(feed)` for the feed whose directory contains the path, otherwise null."""
    return coalesce(
        *(when(path.startswith(f"{feed.folder}/"), lit(getter(feed))) for feed in feeds)
    )


def starts_with_any(path: Column, prefixes: Iterable[str]) -> Column:
    """Match any of the prefixes. Unlike a regex, this supports Parquet predicate pushdown."""
    return reduce(operator.or_, map(path.startswith, prefixes))


def is_month_csv(
    path: Column, feeds: Sequence[Feed], all_years: bool = False
) -> Column:
    """Check whether the path is a ``.csv`` file directly in a feed's numeric month partition."""
    if all_years:
        prefixes = [f"{feed.folder}/" for feed in feeds]
    else:
        prefixes = [
            f"{feed.folder}/year={year}/" for feed in feeds for year in feed.years
        ]
    folder_pattern = "|".join(re.escape(feed.folder) for feed in feeds)
    path_pattern = rf"\A(?:{folder_pattern})/year=[0-9]+/month=[0-9]+/[^/]*\.csv\z"
    return starts_with_any(path, prefixes) & path.rlike(path_pattern)


def is_in_external_table(path: Column, feeds: Sequence[Feed]) -> Column:
    """Check whether a feed's globs match the file: not hidden, and under a month of its years."""
    prefixes = (
        f"{feed.folder}/year={year}/month=" for feed in feeds for year in feed.years
    )
    return starts_with_any(path, prefixes) & ~is_hidden(path)


def is_hidden(path: Column) -> Column:
    """Check whether the file name starts with '_' or '.', as manifests and temporary files do."""
    return left(substring_index(path, "/", -1), lit(1)).isin("_", ".")


def extract_partition_columns(path: Column) -> dict[str, Column]:
    """Extract the raw ``year`` and ``month`` strings for a file directly in a month partition."""
    return {
        "year": substr(split_part(path, lit("/"), lit(-3)), lit(len("year=") + 1)),
        "month": substr(split_part(path, lit("/"), lit(-2)), lit(len("month=") + 1)),
    }
