"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import FORCE_SHUFFLE_CONF, Crash, write_inputs
from viatica.session import STARTUP_CONFIG
from viatica.sources.folders import Folder
from viatica.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **STARTUP_CONFIG,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    configure(FORCE_SHUFFLE_CONF)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def crash_at(monkeypatch):
    """Make the next write to a table fail once, after its files are written and before they are published."""
    tables_to_fail = set()
    add_edition = Folder.add_edition

    def add_or_crash(folder, name, write, label=None):
        def write_and_crash(path: str) -> None:
            write(path)
            if (table := name.partition("/")[0]) in tables_to_fail:
                tables_to_fail.remove(table)
                raise Crash(table)

        return add_edition(folder, name, write_and_crash, label)

    monkeypatch.setattr(Folder, "add_edition", add_or_crash)
    return tables_to_fail.add


@pytest.fixture(scope="session")
def supplied_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(supplied_dir):
    """Return the sample data directory, at a scale factor large enough to evaluate model quality."""
    return f"{supplied_dir}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(supplied_dir):
    return f"{supplied_dir}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over all datasets. Edge-case data is shuffled across all partitions to simulate a large input."""
    if request.param == "awkward":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(f"{request.param}_dir")
