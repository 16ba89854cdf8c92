"""Parquet tables with atomic writes.

Spark's built-in catalog does not guarantee atomicity: an overwrite drops the table before the new
rows are written, and an append exposes its files one at a time. Each write here is therefore staged
in a new folder that readers cannot see, then committed with one small version file that lists the
table's folders. Data files are never moved or deleted, which suits object stores and lets readers
of an earlier version finish. Each table is registered as a view over its current folders.
"""

from __future__ import annotations

import dataclasses
import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from landfall.operators.bags import compute_checksums
from landfall.sources import files

MAX_FOLDERS = 64
# A table retains idempotency keys for this many of its most recent writers.
MAX_WRITERS = 1_000

_PARTITION_COLUMN = "table_part"


class TableError(Exception):
    """Raised when a table is missing or a write is incompatible with it."""


class IdempotencyKey(NamedTuple):
    """Identifies a write so that retrying it is a no-op. Committed together with the data."""

    writer: str
    sequence: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    split_by: str | None = None
    folders: list[str] = field(default_factory=list)
    receipts: dict[str, int] = field(default_factory=dict)


class Database:
    """A catalog database, created if needed, and the folder that holds its tables."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = _validate_identifier(name)
        if location:
            self.location = files.qualify_path(spark, location)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_text(self.location)}"
            )
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
            self.location = spark.catalog.getDatabase(name).locationUri

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty database in the cluster's shared work folder."""
        return cls(
            spark,
            f"landfall_{files.generate_unique_name()}",
            files.new_work_folder(spark, "database"),
        )

    def table(self, name: str) -> StoredTable:
        """Open a table at its current version. The table does not have to exist yet."""
        return StoredTable(self, name)

    def tables(self) -> list[StoredTable]:
        """List the tables in the database's folder, including any not registered in the catalog."""
        log_dirs = files.glob_paths(
            self.spark, f"{files.literal(self.location)}/*/_versions"
        )
        candidates = (self.table(log_dir.split("/")[-2]) for log_dir in log_dirs)
        return [table for table in candidates if table.exists]


class StoredTable:
    """A snapshot of a table taken when it was opened, plus the writes made through this object.

    A write raises `FileExistsError` if another writer has committed in the meantime.

    A table may be partitioned by a SQL expression with bounded cardinality, such as a month.
    Partitions can then be read and overwritten independently.
    """

    def __init__(self, database: Database, name: str) -> None:
        self.spark = database.spark
        self.name = f"{database.name}.{_validate_identifier(name)}"
        self.location = f"{database.location}/{name}"
        latest_version = self._newest_number()
        version_json = (
            files.read_text(self.spark, self._version_path(latest_version))
            if latest_version
            else "{}"
        )
        self._version = _Version(**json.loads(version_json))

    @property
    def version(self) -> int:
        """The number of writes committed to the table."""
        return self._version.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise TableError(f"{self.name} does not exist")
        return StructType.fromJson(self._version.schema)

    @property
    def split_by(self) -> str | None:
        """The SQL partition expression, or None if the table is unpartitioned."""
        return self._version.split_by

    @property
    def folders(self) -> list[str]:
        """The data folders of the current version."""
        return [f"{self.location}/{folder}" for folder in self._version.folders]

    @property
    def parts(self) -> set[str]:
        """The values of the non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._version.folders}

    def unused_folders(self) -> list[str]:
        """List the folders left by earlier versions and uncommitted writes.

        They are safe to delete once all jobs that started earlier have finished reading or writing.
        """
        current = set(self._version.folders)
        partition_roots = {
            folder.partition("/")[0] for folder in current if "/" in folder
        }
        written = set(self._names_in("", "[^_]*")) - partition_roots
        for root in partition_roots:
            written.update(
                f"{root}/{partition}"
                for partition in self._names_in(root, f"{_PARTITION_COLUMN}=*")
            )
        return [f"{self.location}/{folder}" for folder in sorted(written - current)]

    @property
    def writers(self) -> list[str]:
        """The writers with a stored idempotency key, ordered by their latest commit."""
        return list(self._version.receipts)

    def last_sequence(self, writer: str) -> int:
        """Return the writer's last committed sequence number, or -1 if there is none."""
        return self._version.receipts.get(writer, -1)

    def has(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether this write, or a later one from the same writer, has been committed."""
        return idempotency_key.sequence <= self.last_sequence(idempotency_key.writer)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = [
            f
            for f in self._version.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return self._read(folders, self.schema)

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of the given rows."""
        partitions_df = rows.select(expr(self.split_by).cast("string")).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def create_if_missing(
        self, schema: StructType, split_by: str | None = None
    ) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._refuse_foreign_table()
            self._publish(
                None, schema=schema.toNullable().jsonValue(), split_by=split_by
            )
        return self

    def replace(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        split_by: str | None = None,
        before_publishing: Callable[[DataFrame], None] | None = None,
    ) -> StoredTable:
        """Atomically overwrite the table's data and schema.

        `before_publishing` is called with the staged rows. If it raises, the table is unchanged.
        """
        if not self._is_repeat(idempotency_key):
            schema = rows.schema.toNullable()
            folders = self._write(rows, split_by)
            if before_publishing:
                before_publishing(self._read(folders, schema))
            self._publish(
                idempotency_key,
                schema=schema.jsonValue(),
                split_by=split_by,
                folders=folders,
            )
        return self

    def append(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> StoredTable:
        """Append rows to an existing table in a new folder, matching columns by position."""
        return self.replace_parts((), rows, idempotency_key)

    def join_small_folders(self) -> StoredTable:
        """Compact the smaller half of an unpartitioned table's folders once it has `MAX_FOLDERS`.

        This is maintenance for jobs that append continuously. It commits only if checksums match.
        """
        if self.split_by or len(self._version.folders) < MAX_FOLDERS:
            return self
        folders_by_size = sorted(
            self._version.folders,
            key=lambda folder: files.size_in_bytes(
                self.spark, f"{self.location}/{folder}"
            ),
        )
        midpoint = len(folders_by_size) // 2
        source_df = self._read(folders_by_size[:midpoint], self.schema)
        compacted_folders = self._write(source_df, split_by=None)
        if (
            compute_checksums(self._read(compacted_folders, self.schema), []).first()
            != compute_checksums(source_df, []).first()
        ):
            raise TableError(f"the rewrite of {self.name} does not hold the same rows")
        self._publish(None, folders=folders_by_size[midpoint:] + compacted_folders)
        return self

    def replace_parts(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
    ) -> StoredTable:
        """Atomically drop the given partitions and append rows, matching columns by position."""
        if partitions and not self.split_by:
            raise TableError(f"{self.name} is not split into parts")
        if not self._is_repeat(idempotency_key):
            retained_folders = [
                folder
                for folder in self._version.folders
                if _parse_partition_value(folder) not in partitions
            ]
            self._publish(
                idempotency_key,
                folders=retained_folders
                + self._write(self._fitted(rows), self.split_by),
            )
        return self

    def register(self) -> None:
        """Create or update the catalog view over the table's current folders."""
        if self._version.folders:
            folders_glob = files.glob_any_of(self._version.folders)
            query = (
                f"SELECT * FROM parquet.`{files.literal(self.location)}/{folders_glob}`"
            )
        else:
            query = _empty_select_sql(self.schema)
        action = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{action} VIEW {self.name} AS {query}")

    def _version_path(self, number: int) -> str:
        return f"{self.location}/_versions/{number:010d}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search; contiguous numbering avoids a listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _refuse_foreign_table(self) -> None:
        """Reject an externally created table with this name, as it may share the same location."""
        catalog = self.spark.catalog
        if self.exists or not catalog.tableExists(self.name):
            return
        if catalog.getTable(self.name).tableType != "VIEW":
            raise TableError(
                f"{self.name} was not made by this library; drop or rename it first"
            )

    def _is_repeat(self, idempotency_key: IdempotencyKey | None) -> bool:
        if idempotency_key is None or not self.has(idempotency_key):
            return False
        # The first attempt may have failed after committing but before updating the catalog.
        self.register()
        return True

    def _fitted(self, rows: DataFrame) -> DataFrame:
        schema = self.schema
        if len(rows.schema) != len(schema):
            raise TableError(
                f"{self.name} has {len(schema)} columns, not {len(rows.schema)}"
            )
        for actual, expected in zip(rows.schema, schema):
            if actual.dataType.simpleString() != expected.dataType.simpleString():
                raise TableError(
                    f"{self.name}: {actual.simpleString()} does not fit {expected.name}"
                )
        return rows.toDF(*schema.names)

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.sql(_empty_select_sql(schema))
        paths = [files.literal(f"{self.location}/{folder}") for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, split_by: str | None) -> list[str]:
        self._refuse_foreign_table()
        folder = files.generate_unique_name()
        path = f"{self.location}/{folder}"
        codec = files.parquet_codec(self.spark)
        if split_by is None:
            rows.write.parquet(path, compression=codec)
            return [folder]
        writer = rows.withColumn(_PARTITION_COLUMN, expr(split_by)).write.partitionBy(
            _PARTITION_COLUMN
        )
        writer.parquet(path, compression=codec)
        return [
            f"{folder}/{partition}"
            for partition in self._names_in(folder, f"{_PARTITION_COLUMN}=*")
        ]

    def _names_in(self, folder: str, pattern: str) -> list[str]:
        paths = files.glob_paths(
            self.spark, f"{files.literal(self.location)}/{folder}/{pattern}"
        )
        return [path.rpartition("/")[2] for path in paths]

    def _publish(self, idempotency_key: IdempotencyKey | None, **changes) -> None:
        writer_sequences = self._version.receipts
        if idempotency_key:
            other_entries = [
                entry
                for entry in writer_sequences.items()
                if entry[0] != idempotency_key.writer
            ]
            writer_sequences = dict([*other_entries, idempotency_key][-MAX_WRITERS:])
        number = self.version + 1
        version = dataclasses.replace(
            self._version, number=number, receipts=writer_sequences, **changes
        )
        version_json = json.dumps(dataclasses.asdict(version))
        files.write_new_text(self.spark, self._version_path(number), version_json)
        self._version = version
        self.register()


def sql_text(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition(f"/{_PARTITION_COLUMN}=")[2])


def _empty_select_sql(schema: StructType) -> str:
    columns = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    )
    return f"SELECT {', '.join(columns)} WHERE false"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and '_'")
    return name
