from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from landfall.sources.tables import Database
from tests import odd_exports
from tests.support import fixture_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with daylight saving time to expose results that depend on the time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return Database.scratch(spark)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a session setting for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings) -> None:
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def export_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the export folders for the typical, edge-case and empty datasets."""
    return {
        "ordinary": fixture_data_dir("sf0.001"),
        "odd": odd_exports.write(tmp_path_factory.mktemp("odd")),
        "empty": odd_exports.write(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture(params=["ordinary", "odd", "empty"])
def export_dir(request: pytest.FixtureRequest, export_dirs: dict[str, str]) -> str:
    return export_dirs[request.param]
