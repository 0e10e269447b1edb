import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.helpers import LARGE_INPUT_CONFIG
from tillwatch.session import start_session
from tillwatch.sources.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "tillwatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # Tests run thousands of plans once each, so the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Fault-injection tests lose shuffle files far more often than a real cluster does.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_config = {}

    def set_config(overrides):
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_config
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_way(request, configure):
    """Run a test twice: on the small-input code path, and with large groups treated as hot keys."""
    if request.param == "sliced groups":
        configure(LARGE_INPUT_CONFIG)


@pytest.fixture
def at(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def crash_on_commit(monkeypatch):
    """Return a function that makes the next commit under a path fail after its files are written."""
    original_move, failure_paths = Folder.move, []

    def failing_move(folder, name, new_name):
        if failure_paths and folder.location.startswith(failure_paths[0]):
            raise OSError(f"made-up crash in {failure_paths.pop()}")
        original_move(folder, name, new_name)

    monkeypatch.setattr(Folder, "move", failing_move)
    return failure_paths.append


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def models(sample_dir):
    return f"{sample_dir}/model_nodes.parquet"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), like=sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    return awkward_data.write(tmp_path_factory.mktemp("empty"), like=sample_dir, size=0)
