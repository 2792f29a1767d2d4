import os
from pathlib import Path

import pytest

from tests import awkward
from tillhouse.session import build_session
from tillhouse.sources import scratch

TABLE_WRITERS = {"awkward": awkward.write_tables, "empty": awkward.write_empty_tables}
AQE_UPDATE_EVENT = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="the sets of tables to run every job on: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting to test under",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", "awkward").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    session = build_session(
        settings={
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": AQE_UPDATE_EVENT,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            **dict(
                setting.split("=", 1)
                for setting in pytestconfig.getoption("--conf", [])
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scratch_dir(spark, tmp_path, monkeypatch):
    """Provide a per-test checkpoint directory. Patches the config key, as Spark's own cannot be set at runtime."""
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "tests.checkpoint.dir")
    spark.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path / "shared"))
    return tmp_path / "shared"


@pytest.fixture(scope="session")
def built_tables(tmp_path_factory):
    dataset_dirs = {name: tmp_path_factory.mktemp(name) for name in TABLE_WRITERS}
    for name, writer in TABLE_WRITERS.items():
        writer(dataset_dirs[name])
    return {name: str(path) for name, path in dataset_dirs.items()}


@pytest.fixture
def data_dir(request, built_tables):
    return built_tables.get(request.param) or get_test_data_path(request.param)


@pytest.fixture
def sample_dir():
    return get_test_data_path("sf0.01")


def get_test_data_path(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)
