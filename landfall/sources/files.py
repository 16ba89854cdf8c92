"""File utilities for any Hadoop-compatible file system: HDFS, an object store or local disk."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader

PATHS_PER_GROUP = 10_000


def generate_unique_name() -> str:
    """Return a random 12-digit hexadecimal string."""
    return uuid.uuid4().hex[-12:]


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def unescape_glob(pattern: str) -> str:
    """Recover the original path from a pattern escaped by `literal`."""
    return re.sub(r"\\(.)", r"\1", pattern)


def glob_any_of(names: Iterable[str]) -> str:
    """Build a glob pattern that matches exactly the given names."""
    return "{" + ",".join(map(literal, sorted(set(names)))) + "}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path `glob_paths` would list, or None, without fetching the other names."""
    statuses = _glob(spark, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def find_nearest_existing_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder if it exists, otherwise its nearest existing ancestor."""
    file_system, hadoop_path = _resolve(spark, qualify_path(spark, folder))
    while not (hadoop_path.isRoot() or file_system.exists(hadoop_path)):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toString()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically; raise `FileExistsError` if it already exists."""
    file_system, target_path = _resolve(spark, path)
    temp_path = target_path.suffix(f".{generate_unique_name()}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    work_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not work_root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        work_root = _local_work_root()
    return qualify_path(spark, f"{work_root}/landfall/{label}-{generate_unique_name()}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary work folder and delete it on exit."""
    folder = new_work_folder(spark, label)
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to zstd."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to Parquet under a work folder and read it back.

    This truncates its lineage and, unlike caching, survives executor loss.
    """
    path = f"{folder}/{generate_unique_name()}"
    rows.write.parquet(path, compression=parquet_codec(rows.sparkSession))
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that picks up every new file, regardless of modification time.

    By default Spark silently skips files more than a week older than the newest it has seen.
    """
    return spark.readStream.option("maxFileAge", "365000d")


def iter_path_groups(files_df: DataFrame) -> Iterator[list[str]]:
    """Yield all ``file_path`` values of a file listing in groups of about `PATHS_PER_GROUP`."""
    with scratch_folder(files_df.sparkSession, "paths") as folder:
        paths_df = materialize(files_df.select("file_path"), folder)
        group_count = math.ceil(paths_df.count() / PATHS_PER_GROUP)
        for group_id in range(group_count):
            group_df = paths_df.filter(
                pmod(xxhash64("file_path"), lit(group_count)) == group_id
            )
            yield [path for (path,) in group_df.collect()]


@cache
def _local_work_root() -> str:
    """Return a temporary work root for local-mode sessions with no checkpoint directory."""
    return tempfile.mkdtemp(prefix="landfall-")


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
