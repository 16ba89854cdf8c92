from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from landfall.sources import files, tables
from landfall.sources.tables import Database, IdempotencyKey, StoredTable, TableError
from tests.support import assert_rows


def id_rows(*ids):
    return [(row_id,) for row_id in ids]


def test_replace_updates_rows_and_schema_for_sql_readers(spark, database):
    table = database.table("t").replace(spark.range(2))
    table.replace(spark.sql("SELECT 'x' AS a, 'y' AS b"))
    assert spark.table(table.name).columns == ["a", "b"]
    assert_rows(spark.table(table.name), [("x", "y")])


def test_existing_reader_keeps_snapshot_after_replace(spark, database):
    table = database.table("t").replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert_rows(snapshot_df, id_rows(0, 1))


def test_append_resolves_columns_by_position(spark, database):
    table = database.table("t").replace(spark.sql("SELECT 'a1' AS a, 'b1' AS b"))
    table.append(spark.sql("SELECT 'a2' AS b, 'b2' AS a"))
    assert_rows(spark.table(table.name), [("a1", "b1"), ("a2", "b2")])


def test_compaction_merges_small_folders_and_skips_large_ones(
    spark, database, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    table = database.table("t").replace(spark.range(10_000))
    [large_folder] = table.folders
    for row_id in range(10_000, 10_007):
        table.append(
            spark.range(row_id, row_id + 1, numPartitions=1),
            IdempotencyKey("a", row_id),
        )
        table.join_small_folders()
    assert len(table.folders) == 3
    assert large_folder in table.folders
    assert_rows(spark.table(table.name), id_rows(*range(10_007)))


def test_rejected_or_duplicate_append_at_folder_limit_does_not_commit(
    spark, database, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table = (
        database.table("t")
        .replace(spark.range(1))
        .append(spark.range(1), IdempotencyKey("a"))
    )
    table.append(spark.range(1), IdempotencyKey("a"))
    with pytest.raises(TableError):
        table.append(spark.sql("SELECT 'text'"))
    assert database.table("t").version == 2


def test_compaction_aborts_if_rows_would_be_lost(spark, database, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table = database.table("t").replace(spark.range(3)).append(spark.range(3))
    original_write = table._write
    monkeypatch.setattr(
        table, "_write", lambda df, split_by: original_write(df.limit(2), split_by)
    )
    with pytest.raises(TableError, match="same rows"):
        table.join_small_folders()
    assert database.table("t").version == 2


def test_table_opens_without_listing_files_and_evicts_old_writers(
    spark, database, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITERS", 3)
    monkeypatch.delattr(files, "_glob")
    for sequence, writer in enumerate("abcadaef", start=1):
        database.table("t").replace(spark.range(1), IdempotencyKey(writer, sequence))
        assert database.table("t").version == sequence
    assert database.table("t").writers == ["a", "e", "f"]


def test_append_rejects_missing_table_and_schema_mismatch(spark, database):
    with pytest.raises(TableError, match="does not exist"):
        database.table("t").append(spark.range(1))
    table = database.table("t").replace(spark.range(1))
    with pytest.raises(TableError, match="1 columns, not 2"):
        table.append(spark.sql("SELECT 1L, 2L"))
    with pytest.raises(TableError, match="does not fit"):
        table.append(spark.sql("SELECT 'text'"))


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_write_is_atomic_when_last_task_fails(spark, database, write):
    table = database.table("t").replace(spark.range(2))
    failing_df = spark.range(0, 100, numPartitions=20).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        write(table, failing_df)
    assert_rows(database.table("t").read(), id_rows(0, 1))
    assert_rows(spark.table(table.name), id_rows(0, 1))


def test_skips_write_with_committed_idempotency_key(spark, database):
    database.table("t").replace(spark.range(1))
    for writer, sequence in [("a", 1), ("a", 1), ("a", 2), ("a", 1), ("b", 1)]:
        database.table("t").append(
            spark.range(sequence, sequence + 1), IdempotencyKey(writer, sequence)
        )
    assert_rows(database.table("t").read(), id_rows(0, 1, 2, 1))


def test_retried_write_updates_stale_catalog(spark, database, monkeypatch):
    table = database.table("t").replace(spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "register", lambda self: None)
        table.append(spark.range(1, 2), IdempotencyKey("a"))
    database.table("t").append(spark.range(1, 2), IdempotencyKey("a"))
    assert_rows(spark.table(table.name), id_rows(0, 1))


def test_rejects_writes_to_table_created_outside_landfall(spark, database):
    table = database.table("t")
    spark.range(1).write.saveAsTable(table.name)
    original_paths = files.glob_paths(spark, f"{table.location}/*")
    with pytest.raises(TableError, match="drop or rename"):
        table.replace(spark.range(2))
    with pytest.raises(TableError, match="drop or rename"):
        table.create_if_missing(spark.range(2).schema)
    assert files.glob_paths(spark, f"{table.location}/*") == original_paths != []


def test_rejects_stale_writer_after_concurrent_commit(spark, database):
    stale_table = database.table("t").replace(spark.range(1))
    database.table("t").append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        stale_table.replace(stale_table.read())
    assert_rows(database.table("t").read(), id_rows(0, 1))


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, database):
    table = database.table("t").replace(
        spark.range(6), split_by="concat('a/{b},', id % 3)"
    )
    original_folders = set(table.folders)
    replacement_df = spark.range(9, 10)
    table.replace_parts(table.parts_of(replacement_df), replacement_df)
    assert len(original_folders & set(table.folders)) == 2
    assert_rows(table.read(["a/{b},1"]), id_rows(1, 4))
    assert_rows(spark.table(table.name), id_rows(1, 2, 4, 5, 9))


def test_unused_folders_lists_old_versions_and_overwritten_partitions(spark, database):
    table = database.table("t").replace(spark.range(1))
    assert table.unused_folders() == []
    previous_folders = {
        *table.folders,
        *table.replace(spark.range(6), split_by="id % 3").folders,
    }
    table.replace_parts(["0"], spark.range(9, 10))
    assert table.unused_folders() == sorted(previous_folders - set(table.folders))
    assert len(table.unused_folders()) == 2


def test_empty_table_preserves_schema(spark, database):
    table = database.table("t").replace(spark.range(0), split_by="id % 2")
    assert spark.table(table.name).columns == table.read().columns == ["id"]
    assert_rows(table.read(), [])


def test_table_survives_catalog_loss_with_special_characters_in_path(spark, tmp_path):
    location = str(tmp_path / "it's [a], {b}")
    Database(spark, "forgotten", location).table("t").replace(spark.range(2))
    table = Database(spark, "found_again", location).table("t").append(spark.range(1))
    assert_rows(spark.table(table.name), id_rows(0, 1, 0))


def test_scratch_folder_is_removed_and_checkpoint_dir_is_unchanged(spark):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with files.scratch_folder(spark, "test") as folder:
        assert_rows(files.materialize(spark.range(2), folder), id_rows(0, 1))
    assert not Path(folder.removeprefix("file:")).exists()
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


def test_work_folder_is_under_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert files.new_work_folder(spark, "test").startswith(f"file:{tmp_path}/")


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, database):
    def write_and_get_codecs():
        table = database.table("compressed").replace(spark.range(2))
        return {path.split(".")[-2] for path in table.read().inputFiles()}

    assert write_and_get_codecs() == {"zstd"}
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        assert write_and_get_codecs() == {"snappy"}
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
