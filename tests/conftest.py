"""Shared Spark session and test data fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ordermill import build_session
from ordermill.operators.joins import BROADCAST_LIMIT_SETTING
from ordermill.storage.scratch import scratch_scope
from ordermill.storage.tables import TableStore
from tests.odd_warehouse import write_edge_case_warehouse

# Force large-table query plans on small data by disabling broadcasts and partition coalescing.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ordermill-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run many small queries, for which large memory pages, detailed explain
            # output and the optimising JIT compiler are not worth the overhead.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, tiny_data) -> str:
    return write_edge_case_warehouse(
        tmp_path_factory.mktemp("warehouse"), like=tiny_data
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session", autouse=True)
def running_comparisons(request, spark):
    """Run the selected SQL comparisons in the background, since other tests leave most cores idle.

    They use separate Spark sessions to isolate them from settings changed by other tests.
    """
    sessions = {False: spark.newSession(), True: spark.newSession()}
    for name, value in LARGE_DATA_SETTINGS.items():
        sessions[True].conf.set(name, value)
    selected_cases = [
        item.callspec.params["comparison"]
        for item in request.session.items
        if "comparison" in item.fixturenames and "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        case: pool.submit(
            case.run,
            sessions[case.as_if_large],
            request.getfixturevalue(case.data_fixture),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
