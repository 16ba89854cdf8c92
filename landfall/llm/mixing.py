"""Mix sources to target weights with Efraimidis-Spirakis sampling, using built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    ln,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from landfall.llm.frames import (
    WORD_PATTERN,
    PassthroughColumns,
    materialize,
    text_or_empty,
)
from landfall.sources import files

LEAST_QUALITY, MOST_QUALITY = 1e-12, 1e12

_RESULT_COLUMNS = ("size", "source_size", "target", "copies")


def prose_quality() -> Column:
    """Return a quality weight in (0, 1] that is 0.5 when 5% of ``text`` is digits and symbols."""
    non_prose_chars = regexp_count(text_or_empty(), lit(r"[^\p{L}\p{M}\s.,]"))
    return 1 / (1 + 20.0 * non_prose_chars / greatest(length(text_or_empty()), lit(1)))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 4,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of `budget` times the corpus word count is allocated to sources by weight. Each source
    is capped at `max_epochs` times its own word count, and the excess is redistributed by weight.
    A source first contributes as many full epochs as fit its target. For the remainder, each
    document gets an exponential sampling key divided by its quality, and whole documents are
    selected in key order as long as they bring the total closer to the target. A source therefore
    misses its target by at most half a document.

    Returns each input row with ``size`` (word count), ``source_size``, ``target`` and ``copies``.

    Keys are hashed from the seed, id and text, so results are deterministic and ids may be null or
    non-unique. Duplicate rows tie, and a fixed number of them is selected. A null source is its own
    group. Null text has no words, and rows without words are never selected. Empty input produces
    empty output.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``source``.
        weights: Rows with ``source`` and ``weight``. Weights are summed per source, and sources
            without a positive weight are excluded from the mix.
        quality: A document's sampling weight within its source. Defaults to `prose_quality`.
            Documents with a null or non-positive weight are sampled last.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    plan = _build_mix_plan(
        docs, passthrough, weights, budget, max_epochs, quality, seed
    )
    return passthrough.restore(plan, *_RESULT_COLUMNS)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 4,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by `plan_mix`."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    plan = _build_mix_plan(
        docs, passthrough, weights, budget, max_epochs, quality, seed
    )
    copy = explode(array_repeat(lit(0), "copies"))
    return passthrough.restore(plan.withColumn("copy", copy))


def _build_mix_plan(
    docs: DataFrame,
    passthrough: PassthroughColumns,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    quality: Column | None,
    seed: int,
) -> DataFrame:
    """Sample each source by cumulative word count in key order, without shuffling the corpus.

    Keys are bucketed into ranges. The number of ranges per source and of rows per range are both
    roughly the square root of the corpus row count. A prefix sum over the ranges resolves every row
    outside the boundary range where a source's budget runs out, so only that range is sorted.
    """
    row_hash = xxhash64(lit(seed), col("doc_id").cast("long"), "text")
    key = _sampling_key(row_hash, prose_quality() if quality is None else quality)
    ranges_per_unit = math.isqrt(docs.count()) // 8 + 1
    key_range = floor(ln("key") * ranges_per_unit).alias("key_range")

    def with_sampling_columns(df: DataFrame) -> DataFrame:
        return (
            df.select("*", row_hash, key)
            .toDF(*passthrough.rows.columns, "draw", "key")
            .withColumn(
                "size", regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
            )
            .withColumn("has_words", text_or_empty().rlike(WORD_PATTERN))
            .withColumn("stratum", struct("source", key_range))
        )

    rows = with_sampling_columns(docs)
    work_dir = files.new_work_folder(docs.sparkSession, "mix")
    with files.scratch_folder(docs.sparkSession, "keys") as scratch:
        keyed = materialize(rows.select("stratum", "draw", "size"), scratch).rows
        strata = materialize(
            keyed.groupBy("stratum").agg(F.sum("size").alias("words")), scratch
        ).rows
        quotas = materialize(
            _compute_quotas(strata, weights, budget, max_epochs), work_dir
        ).join_side
        is_boundary = (col("quota") > 0) & (col("quota") < col("words"))
        boundary_keys = keyed.join(quotas.filter(is_boundary), "stratum", "left_semi")
        boundary_keys = materialize(
            boundary_keys.select("draw").distinct(), work_dir
        ).join_side

    non_boundary_rows = rows.join(quotas.filter(~is_boundary), "stratum").withColumn(
        "drawn", col("quota") > 0
    )
    stratum_window = Window.partitionBy("stratum").orderBy("key", "doc_id", "size")
    cumulative_size = F.sum("size").over(
        stratum_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Filter by row hash first to avoid counting words and symbols a third time for all other rows.
    boundary_rows = (
        with_sampling_columns(
            docs.join(boundary_keys, row_hash == boundary_keys["draw"], "left_semi")
        )
        .join(quotas.filter(is_boundary), "stratum")
        .withColumn("drawn", cumulative_size - col("size") / 2 < col("quota"))
    )
    copies = when(col("has_words"), col("epochs") + col("drawn").cast("int")).otherwise(
        0
    )
    return non_boundary_rows.unionByName(boundary_rows).withColumn(
        "copies", copies.cast("int")
    )


def _sampling_key(row_hash: Column, quality: Column) -> Column:
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    positive_quality = greatest(
        nanvl(quality.cast("double"), lit(0.0)), lit(LEAST_QUALITY)
    )
    return -ln(uniform) / least(positive_quality, lit(MOST_QUALITY))


def _compute_quotas(
    strata: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each key range with its source's full ``epochs`` and its remaining word ``quota``.

    The quota is the source's target minus the words in those epochs and in all preceding ranges.
    """
    strata = strata.withColumn("origin", struct("stratum.source"))
    source_window = Window.partitionBy("origin").orderBy("stratum.key_range")
    return (
        strata.withColumn("earlier", F.sum("words").over(source_window) - col("words"))
        .join(_compute_source_targets(strata, weights, budget, max_epochs), "origin")
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .withColumn("quota", expr("target - epochs * source_size - earlier"))
        .select("stratum", "words", "source_size", "target", "epochs", "quota")
    )


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``source_size`` and ``target``, allocated by water-filling.

    Sources reach their cap in order of size-to-weight ratio. Assuming all preceding sources are
    capped gives each source a candidate level, in words per unit weight; the true level is the
    maximum. This is the only step that runs in a single task, and it reads one row per source.
    """
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        strata.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights.filter("weight > 0"), "origin", "left")
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
        .withColumn("room", col("source_size") * float(max_epochs))
    )
    running_window = Window.orderBy(
        try_divide("room", "weight").asc_nulls_last(), "origin"
    )
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return F.sum(name).over(running_window) - col(name)

    remaining_words = budget * F.sum("source_size").over(global_window) - sum_preceding(
        "room"
    )
    remaining_weight = F.sum("weight").over(global_window) - sum_preceding("weight")
    level = when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    allocation = col("weight") * coalesce(F.max("level").over(global_window), lit(0.0))
    return sources.withColumn("level", level).select(
        "origin", "source_size", least(allocation, col("room")).alias("target")
    )
