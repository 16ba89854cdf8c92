"""Tests for raw table maintenance. All input files, including malformed ones, are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, input_file_name, lit, when

from landfall.plans import audits, upkeep
from landfall.plans.load import load
from landfall.sources import files
from landfall.sources.landing import LayoutError, read_external
from landfall.sources.tables import StoredTable, TableError
from tests.support import (
    TOY_FEED,
    SimulatedCrash,
    assert_rows,
    row_multiset,
    fail_on_call,
    land_files,
    land_ids,
    read_raw_ids,
)

MALFORMED_CSV = "A,B,C\nonly one field\n"


def test_backfill_is_idempotent_and_reads_only_missing_years(database, tmp_path):
    root = land_ids(tmp_path, {"2013/01/a": "1", "2014/01/a": "2", "2015/7/a": "33"})
    load(database, root, TOY_FEED)
    land_files(
        tmp_path, TOY_FEED, {"year=2013/month=02/never-opened.csv": MALFORMED_CSV}
    )
    assert upkeep.backfill_years(database, root, TOY_FEED) == ["2014", "2015"]
    assert upkeep.backfill_years(database, root, TOY_FEED) == []
    assert read_raw_ids(database) == "11233"


def test_backfill_writes_no_rows_for_year_with_malformed_file(database, tmp_path):
    root = land_ids(tmp_path, {"2013/01/a": "1", "2014/01/a": "2", "2015/01/a": "3"})
    land_files(tmp_path, TOY_FEED, {"year=2015/month=02/b.csv": MALFORMED_CSV})
    load(database, root, TOY_FEED)
    with pytest.raises(SparkRuntimeException, match="b.csv"):
        upkeep.backfill_years(database, root, TOY_FEED)
    assert read_raw_ids(database) == "112"
    land_ids(tmp_path, {"2015/02/b": "4"})
    assert upkeep.backfill_years(database, root, TOY_FEED) == ["2015"]
    assert read_raw_ids(database) == "11234"


def test_reload_replaces_padded_and_unpadded_partitions_of_target_month_only(
    database, tmp_path
):
    root = land_ids(tmp_path, {"2013/05/a": "1", "2013/06/a": "2", "2013/6/a": "3"})
    load(database, root, TOY_FEED)
    may_files = set(database.table(TOY_FEED.raw_name).read(["2013-05"]).inputFiles())
    land_files(
        tmp_path, TOY_FEED, {"year=2013/month=05/never-opened.csv": MALFORMED_CSV}
    )
    upkeep.reload_month(database, root, TOY_FEED, 2013, 6)
    assert read_raw_ids(database) == "1123"

    land_ids(tmp_path, {"2013/6/b": "4"})
    upkeep.reload_month(database, root, TOY_FEED, 2013, 6)
    assert read_raw_ids(database) == "11234"
    assert (
        set(database.table(TOY_FEED.raw_name).read(["2013-05"]).inputFiles())
        == may_files
        != set()
    )


def test_reload_drops_rows_of_missing_partition_only_with_allow_missing(
    database, tmp_path
):
    load(
        database,
        land_ids(tmp_path / "then", {"2013/05/a": "1", "2013/06/a": "2"}),
        TOY_FEED,
    )
    current_root = land_ids(tmp_path / "now", {"2013/05/a": "1"})
    with pytest.raises(LayoutError, match="month=06 is gone"):
        upkeep.reload_month(database, current_root, TOY_FEED, 2013, 6)
    assert read_raw_ids(database) == "1122"
    upkeep.reload_month(database, current_root, TOY_FEED, 2013, 6, allow_missing=True)
    assert read_raw_ids(database) == "11"


def test_reload_from_invalid_root_preserves_existing_rows(database, tmp_path):
    load(database, land_ids(tmp_path, {"2013/06/a": "1"}), TOY_FEED)
    with pytest.raises(LayoutError):
        upkeep.reload_month(database, str(tmp_path / "typo"), TOY_FEED, 2013, 6)
    assert read_raw_ids(database) == "11"


def test_each_run_loads_only_new_files(database, tmp_path):
    root = str(tmp_path)
    assert upkeep.load_new_files(database, root, TOY_FEED) == 0
    land_ids(tmp_path, {"2013/01/a [1], 50%": "1", "2014/01/a": "9"})
    assert upkeep.load_new_files(database, root, TOY_FEED) == 1
    land_files(tmp_path, TOY_FEED, {"year=2013/month=01/a [1], 50%.csv": MALFORMED_CSV})
    land_ids(tmp_path, {"2013/01/sent-again": "1", "2013/02/a": "2"})
    assert upkeep.load_new_files(database, root, TOY_FEED) == 2
    assert upkeep.load_new_files(database, root, TOY_FEED) == 0
    loaded_df = database.table(TOY_FEED.raw_name).read().select("A", "load_run")
    assert_rows(loaded_df, [("1", 2), ("1", 3), ("2", 3)])


def test_new_files_are_loaded_in_batches_and_ledger_is_append_only(
    database, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "PATHS_PER_GROUP", 3)
    upkeep.load_new_files(database, land_ids(tmp_path, {"2013/01/0": "0"}), TOY_FEED)
    [first_folder] = database.table("loaded_files_toy").folders
    root = land_ids(tmp_path, {f"2013/02/{n}": n for n in "1234567"})
    assert upkeep.load_new_files(database, root, TOY_FEED) == 7
    assert read_raw_ids(database) == "01234567"
    ledger = database.table("loaded_files_toy")
    assert first_folder in ledger.folders and len(ledger.folders) == 4


@pytest.mark.parametrize(
    ("owner", "function"), [(files, "write_new_text"), (StoredTable, "register")]
)
def test_incremental_load_retry_after_crash_loads_files_exactly_once(
    database, tmp_path, monkeypatch, owner, function
):
    root = land_ids(tmp_path, {"2013/01/a": "1"})
    upkeep.load_new_files(database, root, TOY_FEED)
    land_ids(tmp_path, {"2013/01/b": "2"})
    fail_on_call(monkeypatch, owner, function, {2}, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        upkeep.load_new_files(database, root, TOY_FEED)
    land_ids(tmp_path, {"2013/01/c": "3"})
    upkeep.load_new_files(database, root, TOY_FEED)
    assert read_raw_ids(database) == "123"


def test_undo_double_load_preserves_source_duplicates_and_is_idempotent_per_run(
    database, tmp_path
):
    load(database, land_ids(tmp_path, {"2013/01/a": "122333"}), TOY_FEED)
    for _ in range(2):
        upkeep.undo_double_load(database.table(TOY_FEED.raw_name), run_id="r")
    assert read_raw_ids(database) == "122333"


def test_reconciliation_counts_missing_and_surplus_rows(database, tmp_path):
    load(database, land_ids(tmp_path, {"2013/01/a": "12"}), TOY_FEED)
    land_ids(tmp_path, {"2013/01/b": "2223", "2013/1/a": "4"})
    diff_df = audits.reconcile(
        read_external(database, TOY_FEED), database.table("raw_toy").read()
    )
    assert_rows(diff_df, [("2013", "01", 6, 4, 3, 1), ("2013", "1", 1, 0, 1, 0)])


@pytest.fixture
def grown(spark, database):
    """Create a skewed raw table of many small files, dominated by duplicates of one January row."""
    month = when(col("id") < 5, "6").when(col("id") < 10, "06").otherwise("01")
    df = spark.range(0, 3000, numPartitions=10).select(
        when(col("id") < 9, col("id").cast("string")).alias("A"),
        lit("2013").alias("year"),
        month.alias("month"),
    )
    return database.table(TOY_FEED.raw_name).replace(df).append(df)


def test_compaction_writes_one_file_per_partition_and_preserves_rows(grown):
    rows_before = row_multiset(grown.read())
    upkeep.compact(grown)
    assert row_multiset(grown.read()) == rows_before
    expected_layout = [
        ("2013", "01", 5980, 1),
        ("2013", "06", 10, 1),
        ("2013", "6", 10, 1),
    ]
    assert_rows(upkeep.summarize_file_layout(grown), expected_layout)


def test_compaction_splits_large_partition_evenly_across_files(spark, grown):
    total_bytes = sum(files.size_in_bytes(spark, folder) for folder in grown.folders)
    upkeep.compact(grown, target_file_bytes=total_bytes // 4)
    rows_per_file = grown.read(["2013-01"]).groupBy(input_file_name()).count().collect()
    assert len(rows_per_file) == 4
    assert all(1200 < count < 1800 for _, count in rows_per_file)


def test_compaction_preserves_original_table_on_data_mismatch(
    database, grown, monkeypatch
):
    original_write = StoredTable._write
    monkeypatch.setattr(
        StoredTable,
        "_write",
        lambda self, df, split_by: original_write(self, df.fillna(""), split_by),
    )
    with pytest.raises(TableError, match="same rows"):
        upkeep.compact(database.table(TOY_FEED.raw_name))
    assert database.table(TOY_FEED.raw_name).folders == grown.folders
