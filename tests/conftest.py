import os
from collections.abc import Callable
from concurrent.futures import Future
from functools import partial
from pathlib import Path

import pytest

from signalyard.session import build_session, run_concurrently
from signalyard.storage.files import Folder
from signalyard.storage.store import Store
from tests.support import LandingFolder


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def for_each_job(spark):
    """Let a fixture run an action concurrently for the ``name`` parameter of each selected test that uses it.

    Query planning dominates jobs on small tables, so this is much faster than running them sequentially.
    """

    def run_jobs(
        request: pytest.FixtureRequest, action: Callable[[str], object]
    ) -> dict[str, Future]:
        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        names = [test.callspec.params["name"] for test in tests]
        return dict(
            zip(
                names,
                run_concurrently(
                    spark, [partial(action, name) for name in names], threads=6
                ),
            )
        )

    return run_jobs


@pytest.fixture
def raw(spark, tmp_path) -> LandingFolder:
    """Return a landing folder in which every raw table exists and is empty."""
    return LandingFolder(tmp_path / "raw")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def store(spark, store_dir) -> Store:
    """Open the store at ``store_dir`` as a subsequent run would."""
    return Store(spark, store_dir)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Inject a one-time failure, after the data is written, into loads whose path contains a given substring."""
    original_write_json = Folder.write_json
    pending_failures = set()

    def write_or_fail(folder, path, metadata):
        if matches := {
            substring
            for substring in tuple(pending_failures)
            if substring in metadata["load"]
        }:
            pending_failures.difference_update(matches)
            raise OSError("stopped by the test")
        original_write_json(folder, path, metadata)

    monkeypatch.setattr(Folder, "write_json", write_or_fail)
    return lambda *substrings: pending_failures.update(substrings)


@pytest.fixture
def set_conf(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(set_conf):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
