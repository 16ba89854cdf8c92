"""Turn a raw corpus into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage's output is materialized as Parquet in the cluster's shared work directory and read by
the next, so no stage is recomputed and losing an executor costs only its running tasks.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import queries
from landfall.llm.decontamination import drop_contaminated
from landfall.llm.frames import materialize
from landfall.llm.mixing import mix
from landfall.llm.near_duplicates import drop_near_duplicates
from landfall.llm.quality import drop_low_quality
from landfall.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and outliers found by robust statistics.

    A null language or source forms its own group. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact or near duplicates.

    Near duplicates have a similarity of at least 0.8 on five-word shingles. Null IDs sort last.
    Texts without words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mixture weights.

    The null source sorts last. Rows without words are never sampled.
    """
    return mix(
        docs,
        queries.assign_source_weights(docs),
        queries.MIX_BUDGET,
        queries.MAX_EPOCHS,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicate and empty ones, a unique slot in a shard."""
    return queries.build_shard_report(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the corpus directory `sf_dir`.

    Every stage reads texts without truncation, passes other columns through, and returns empty
    output for empty input. The last stage overwrites input columns named like those it adds.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    with files.scratch_folder(spark, "stages") as temp_dir:
        for stage_num, (name, stage) in enumerate(STAGES, start=1):
            output_dir = (
                temp_dir
                if stage_num < len(STAGES)
                else files.new_work_folder(spark, name)
            )
            docs = materialize(stage(spark, docs, sf_dir), output_dir).rows
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    shards = run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.corpus
    )
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
