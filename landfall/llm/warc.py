"""Write web pages as WARC archives, and read archives in parallel byte ranges.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
tasks only report *candidates*, each with the offset of its successor. The real records are those
reachable from the start of the file. Pointer jumping finds them, first within each range and then
across ranges, in O(log n) rounds for a file with n ranges. Payloads are never shuffled.

Tasks open the files through PyArrow, so the archive folder must be accessible to its filesystems.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    struct,
    to_json,
    when,
)

from landfall.llm import warc_files
from landfall.llm.frames import PassthroughColumns, materialize, text_or_empty
from landfall.sources import files

RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 16

_CRLF = "\r\n"
# Standard WARC profile for a revisit record whose payload duplicates another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(Exception):
    """Raised when an archive is corrupt or truncated, so its record chain ends before EOF."""


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page to an empty folder, one file per task, and return the record count.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the lowest id becomes a
    ``response`` and the others become ``revisit`` records that refer to it. Null ids sort last.
    Pages with equal ids are distinguished by URL, and exact duplicate rows produce identical
    records. A null ``html`` is an empty payload, and payloads are never truncated. A null URL is
    written as ``about:blank``, and line breaks in a URL are percent-encoded. Empty input writes
    no files.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``. Other columns are ignored.
        captured_at: The ``WARC-Date`` of the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    if files.glob_paths(spark, f"{files.literal(folder)}/*"):
        raise FileExistsError(folder)
    df = (
        pages.select(
            "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record_id", _record_id())
    )
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    duplicates = (
        df.filter(length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(original_id.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    with files.scratch_folder(spark, "revisits") as scratch:
        df = df.join(materialize(duplicates, scratch).join_side, "digest", "left")
        df = df.withColumn("refers_to", nullif("original", "record_id"))
        records = df.select(
            _serialize_record(captured_at or datetime.now(UTC)).alias("record")
        )
        write = partial(
            warc_files.write_partition, files.qualify_path(spark, folder), compress
        )
        return (
            records.mapInArrow(write, "records long").agg(F.sum("records")).first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files under a folder, recursively.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``page_id``,
    ``url``, the full ``header`` and ``http_header``, and the raw ``payload``. Missing fields are
    null. The result is empty if there are no files.

    Args:
        strict: Whether a corrupt or truncated file raises `ArchiveError`. If false, the records
            before the corruption are returned.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}")
        .load(
            [
                files.literal(path)
                for path in files.glob_paths(spark, files.literal(folder))
            ]
        )
        .selectExpr("path AS file", "length AS file_size")
        .filter("file_size > 0")
    )
    with files.scratch_folder(spark, "boundaries") as scratch:
        listing = materialize(listing, scratch).rows
        total_bytes, max_file_bytes = listing.agg(
            F.sum("file_size"), F.max("file_size")
        ).first()
        num_tasks = math.ceil((total_bytes or 0) / (range_bytes * RANGES_PER_TASK))
        num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
        ranges = listing.selectExpr(
            "*", f"explode(sequence(0L, file_size - 1, {range_bytes}L)) AS start"
        ).selectExpr("*", f"least(start + {range_bytes}, file_size) AS stop")
        ranges = ranges.repartition(num_tasks)
        candidates = ranges.mapInArrow(
            warc_files.find_candidates, warc_files.CANDIDATE_SCHEMA
        )
        num_rounds = (math.ceil((max_file_bytes or 1) / range_bytes) - 1).bit_length()
        chains = _resolve_record_chains(
            materialize(candidates, scratch).rows, num_rounds, scratch
        )
        chains = materialize(chains, files.new_work_folder(spark, "chains")).rows
        if strict:
            _validate_record_chains(listing, chains)

    raw = chains.repartition(num_tasks).mapInArrow(
        warc_files.read_verified, warc_files.RAW_RECORD_SCHEMA
    )
    decoded_headers = {
        c: make_valid_utf8(raw[c].cast("string")) for c in ("header", "http_header")
    }
    return raw.withColumns(decoded_headers).select(
        *("file", "offset"),
        _extract_header_field("WARC-Type").alias("record_type"),
        _extract_header_field("WARC-Record-ID").alias("record_id"),
        _extract_header_field("WARC-Refers-To").alias("refers_to"),
        _extract_header_field("Page-ID").try_cast("long").alias("page_id"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        *("header", "http_header", "payload"),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with `columns` (e.g. ``payload``) of each revisit's original record.

    It is null for non-revisit records and when the original is missing. The input is materialized
    first so that archives are read only once; select only the columns you need.
    """
    folder = files.new_work_folder(records.sparkSession, "records")
    passthrough = PassthroughColumns(
        records, "record_id", "refers_to", "record_type", *columns
    )
    df = materialize(passthrough.rows, folder).rows
    target_id = when(col("record_type") == "revisit", col("refers_to"))
    referenced_ids = materialize(
        df.select(target_id.alias("record_id")).distinct(), folder
    ).join_side
    originals = (
        df.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("original_id"))
        .agg(first(struct(*columns)).alias("original"))
    )
    resolved = df.join(
        materialize(originals, folder).join_side,
        target_id == col("original_id"),
        "left",
    )
    return passthrough.restore(resolved, "original")


def _resolve_record_chains(
    candidates: DataFrame, num_rounds: int, scratch: str
) -> DataFrame:
    """Return the entry ``offset`` and ``exit`` of the real record chain in each range of a ``file``."""
    node_keys = ["file", "offset"]
    chains = candidates.selectExpr(
        *node_keys, "exit", "exit AS jump", "offset = 0 AS reached"
    )
    entry_offsets = chains.selectExpr("file", "exit AS offset").distinct()
    nodes = chains.filter("reached").union(
        chains.join(entry_offsets, node_keys, "left_semi")
    )
    for _ in range(num_rounds):
        # Each round doubles both the number of ranges reached and the jump distance.
        nodes = materialize(nodes, scratch).rows
        reached_targets = nodes.filter("reached").selectExpr(
            "file", "jump AS offset", "true AS landed"
        )
        next_jumps = nodes.selectExpr("file", "offset AS jump", "jump AS onward")
        nodes = (
            nodes.join(reached_targets, node_keys, "left")
            .join(next_jumps, ["file", "jump"], "left")
            .selectExpr(
                *node_keys,
                "exit",
                "onward AS jump",
                "reached OR isnotnull(landed) AS reached",
            )
        )
    return nodes.filter("reached").select(*node_keys, "exit")


def _validate_record_chains(listing: DataFrame, chains: DataFrame) -> None:
    chain_ends = listing.join(
        chains.groupBy("file").agg(F.max("exit").alias("exit")), "file", "left"
    )
    if corrupt := chain_ends.fillna(0).filter("exit != file_size").first():
        raise ArchiveError(f"{corrupt.file} has no whole record at byte {corrupt.exit}")


def _extract_header_field(name: str) -> Column:
    value = regexp_extract("header", rf"(?i)\n{name}:[ \t]*([^\r]*)", 1)
    return nullif(rtrim(value), lit(""))


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes the same records."""
    hex_digest = sha2(to_json(struct("page_id", "url", "digest")), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _serialize_record(captured_at: datetime) -> Column:
    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), fields[name].cast("string")) for name in fields
        )
        return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF)).cast("binary")

    is_revisit = isnotnull("refers_to")
    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    header = build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": coalesce(url, lit("about:blank")),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": col("refers_to"),
            "Page-ID": col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header) + length(payload),
        },
    )
    return concat(header, http_header, payload, lit(2 * _CRLF.encode()))
