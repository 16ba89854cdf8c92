"""Predefined reports that run each corpus operator on a table, with one summary row per input row.

A corpus directory contains ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet``
(page_id, url, html) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    transform,
)

from landfall.llm import warc
from landfall.llm.decontamination import mark_contamination
from landfall.llm.frames import text_or_empty
from landfall.llm.language_id import identify_languages, train_language_network
from landfall.llm.language_model import score_texts, train_suffix_tree
from landfall.llm.mixing import plan_mix
from landfall.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from landfall.llm.passages import remove_repeated_passages
from landfall.llm.quality import assess_quality
from landfall.llm.secret_scan import PATTERNS, scan_secrets
from landfall.llm.sharding import assign_shards
from landfall.sources import files

NUM_SHARDS = 8
NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.literal(f"{corpus_dir}/{name}.parquet"))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by name with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_idx % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().withColumn("weight", weight)


def build_shard_report(docs: DataFrame) -> DataFrame:
    """Run `assign_shards` with `NUM_SHARDS` shards and add columns for validating the result.

    ``text_crc32`` is the text checksum and ``slot`` is the row's position in its shard. The sharding
    strategy (``law``) balances bytes, so ids do not determine a ``grown_shard`` for a larger layout.
    """
    # Compute the checksum first so text is pruned from the shuffle when the caller doesn't select it.
    with_checksum = docs.withColumn("text_crc32", crc32(text_or_empty().cast("binary")))
    assigned = assign_shards(
        with_checksum, NUM_SHARDS, files.new_work_folder(docs.sparkSession, "slot-map")
    )
    return assigned.withColumns(
        {
            "law": lit("bytes"),
            "slot": col("position"),
            "grown_shard": lit(None).cast("int"),
        }
    ).drop("position")


def slot_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's assignment across eight shards of nearly equal byte size."""
    return build_shard_report(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "virtual_slot",
    )


def quality_outliers(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's statistics and whether it is an outlier for its language and source."""
    return assess_quality(read_table(spark, corpus_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the bytes removed as duplicate passages (50+ bytes) and a digest of the remainder."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    num_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(docs).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def suffix_tree_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    tree = train_suffix_tree(docs.filter(~_is_held_out(7)))
    return score_texts(docs, tree).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        *("n_tokens", "n_known"),
        lit(tree.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
    )


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report the record for each page."""
    with files.scratch_folder(spark, "archives") as archive_dir:
        warc.write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
        records = warc.read_archives(spark, archive_dir).select(
            *("page_id", "record_type", "record_id", "refers_to"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
        resolved = warc.resolve_revisits(
            records, "page_id", "payload_bytes", "payload_digest"
        )
    return resolved.select(
        "page_id",
        *(
            coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    overlap_words = aggregate(
        "spans.n_words", lit(0).cast("long"), lambda acc, n: acc + n
    )
    return mark_contamination(docs, benchmark).select(
        *("doc_id", "n_words"),
        overlap_words.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, identified by the group's minimum id."""
    groups = group_near_duplicates(
        read_table(spark, corpus_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups.drop("is_first").withColumn("kept", expr("doc_id <=> component_id"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, corpus_dir, "documents")
    plan = plan_mix(docs, assign_source_weights(docs), MIX_BUDGET, MAX_EPOCHS)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on three of four folds."""
    docs = read_table(spark, corpus_dir, "documents")
    network = train_language_network(docs.filter(~_is_held_out(4)))
    predictions = identify_languages(docs, network)
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold, by its id's CRC32. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )
