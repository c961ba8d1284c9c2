import os
import uuid
from contextlib import chdir
from pathlib import Path

import pytest

from stridelake.lake import Lake
from stridelake.session import build_session, session_defaults
from tests.odd_dataset import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
    }
    # Workers inherit the working directory. As on a cluster, it must not contain the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones do."""
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a ViewFS URI for ``tmp_path`` that resolves only with the session's Hadoop config."""
    mount_table = uuid.uuid4().hex
    with session_defaults(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/data"


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="module", params=["sf0.01", "odd rows"])
def folder(request, data_dir, odd_folder):
    """Return a dataset directory, parametrized over the standard and edge-case datasets."""
    return odd_folder if request.param == "odd rows" else str(data_dir / request.param)
