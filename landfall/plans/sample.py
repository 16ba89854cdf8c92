"""Create deterministic data samples for development, keeping related rows together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from landfall.feeds import Feed
from landfall.functions.values import as_id
from landfall.sources.tables import Database, StoredTable

_HASH_BUCKETS = 1_000_000


def sample_by_id(
    database: Database,
    feed_dfs: Mapping[Feed, DataFrame],
    id_field: str,
    fraction: float,
    seed: int = 0,
) -> dict[Feed, StoredTable]:
    """Overwrite each ``sample_<feed>`` with all rows for about `fraction` of the IDs in `id_field`.

    Sampling depends only on the ID's hash, so every feed selects the same IDs without a join and
    a sampled ID stays in the sample as the data grows. Rows without a parseable ID are excluded.
    """
    key = as_id(id_field)
    is_sampled = key.isNotNull() & (
        pmod(xxhash64(key, lit(seed)), _HASH_BUCKETS) < fraction * _HASH_BUCKETS
    )
    return {
        feed: database.table(f"sample_{feed.name}").replace(df.filter(is_sampled))
        for feed, df in feed_dfs.items()
    }
