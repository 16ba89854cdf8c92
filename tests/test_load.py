"""Tests for the define/replace/append load. All files, including malformed ones, are synthetic."""

from dataclasses import replace

import pytest

from landfall.plans import load as loading
from landfall.plans.audits import compute_control_totals
from landfall.plans.load import (
    APPEND,
    DEFINE,
    REPLACE,
    STEPS,
    LoadError,
    load,
    load_all,
)
from landfall.sources import files
from landfall.sources.tables import Database, StoredTable
from tests.support import (
    TOY_FEED,
    SimulatedCrash,
    assert_rows,
    fail_on_call,
    land_files,
    land_ids,
    read_raw_ids,
)


@pytest.fixture
def root(tmp_path):
    return land_ids(tmp_path, {"2013/01/a": "122"})


def test_full_load_is_idempotent_and_writes_each_row_twice(database, root):
    for _ in range(2):
        assert load(database, root + "/", TOY_FEED) == list(STEPS)
        assert read_raw_ids(database) == "112222"


def test_replace_and_append_steps_each_write_one_copy(database, root):
    load(database, root, TOY_FEED, [DEFINE, REPLACE])
    assert read_raw_ids(database) == "122"
    for _ in range(2):
        assert load(database, root, TOY_FEED, [APPEND]) == [APPEND]
    assert read_raw_ids(database) == "111222222"


def test_append_includes_files_landed_after_replace(database, root, tmp_path):
    load(database, root, TOY_FEED, [DEFINE, REPLACE])
    land_ids(tmp_path, {"2013/01/b": "3", "2013/02/a": "4"})
    load(database, root, TOY_FEED, [APPEND])
    assert read_raw_ids(database) == "11222234"


def test_append_requires_existing_raw_table(database, root):
    with pytest.raises(LoadError, match="does not exist"):
        load(database, root, TOY_FEED, [APPEND])


def test_rejects_unknown_step(database, root):
    with pytest.raises(ValueError, match="insert"):
        load(database, root, TOY_FEED, ["insert"])


@pytest.mark.parametrize(("steps", "failing"), [(STEPS, REPLACE), ([APPEND], APPEND)])
def test_reports_malformed_file_and_preserves_table(
    database, root, tmp_path, steps, failing
):
    load(database, root, TOY_FEED)
    land_ids(tmp_path, {"2013/02/good": "3"})
    land_files(tmp_path, TOY_FEED, {"year=2013/month=12/long.csv": "A,B,C\n1,2,3,4\n"})
    with pytest.raises(LoadError, match="month=12/long.csv") as exc_info:
        load(database, root, TOY_FEED, steps)
    assert exc_info.value.step == failing
    assert read_raw_ids(database) == "112222"


def test_reports_unexpected_partition_level(database, root, tmp_path):
    land_files(
        tmp_path, TOY_FEED, {"year=2013/month=02/day=03/a.csv": "A,B,C\n1,2,3\n"}
    )
    with pytest.raises(LoadError, match="month=02/day=03") as exc_info:
        load(database, root, TOY_FEED)
    assert "org.apache" not in str(exc_info.value)


def test_load_aborts_after_step_fails_twice(database, root, monkeypatch):
    calls = fail_on_call(monkeypatch, loading, "replace_raw", {1, 2, 3}, OSError)
    with pytest.raises(LoadError):
        load(database, root, TOY_FEED)
    assert len(calls) == 2
    assert not database.table(TOY_FEED.raw_name).exists


def test_retrying_committed_append_is_idempotent(database, root, monkeypatch):
    fail_on_call(monkeypatch, StoredTable, "register", {2}, OSError)
    load(database, root, TOY_FEED)
    assert read_raw_ids(database) == "112222"


@pytest.mark.parametrize(
    ("owner", "function", "call", "resumed"),
    [
        pytest.param(files, "write_new_text", 1, list(STEPS), id="replace written"),
        pytest.param(StoredTable, "register", 1, [APPEND], id="replace published"),
        pytest.param(files, "write_new_text", 2, [APPEND], id="append written"),
        pytest.param(StoredTable, "register", 2, [], id="append published"),
    ],
)
def test_run_resumes_after_crash(
    database, root, monkeypatch, owner, function, call, resumed
):
    fail_on_call(monkeypatch, owner, function, {call}, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        load(database, root, TOY_FEED, run_id="r")
    assert load(database, root, TOY_FEED, run_id="r") == resumed
    assert load(database, root, TOY_FEED, run_id="r") == []
    assert read_raw_ids(database) == "112222"


def test_resuming_superseded_run_is_noop(database, root, monkeypatch):
    fail_on_call(monkeypatch, files, "write_new_text", {2}, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        load(database, root, TOY_FEED, run_id="stopped")
    load(database, root, TOY_FEED, run_id="later")
    assert load(database, root, TOY_FEED, run_id="stopped") == []
    assert read_raw_ids(database) == "112222"


def test_uncommitted_append_is_not_visible(spark, database, root, monkeypatch):
    fail_on_call(monkeypatch, files, "write_new_text", {2}, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        load(database, root, TOY_FEED, run_id="r")
    assert read_raw_ids(database) == "122"

    fresh_catalog_db = Database(spark, f"{database.name}_again", database.location)
    assert load(fresh_catalog_db, root, TOY_FEED, run_id="r") == [DEFINE, APPEND]
    assert read_raw_ids(fresh_catalog_db) == "112222"


def test_load_all_reports_failed_feed_and_continues(database, root):
    missing_feed = replace(TOY_FEED, name="absent", folder="csv/absent")
    failures = load_all(database, root, [missing_feed, TOY_FEED])
    assert {name: failure.step for name, failure in failures.items()} == {
        "absent": DEFINE
    }
    assert_rows(
        compute_control_totals(database, [TOY_FEED]),
        [("raw_toy", "2013", "01", 6, 6, 6)],
    )
