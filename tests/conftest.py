import logging
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.tables import EDGE_CASE_ROWS, write_sources
from touchline.runtime import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("touchline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small source tables plus edge-case rows."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS, base=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    """Map each `job` used by the module's selected tests to a future of its columns and rows.

    On data this small, single-threaded query planning dominates the runtime, so the jobs run concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = [
        item.callspec.params["job"]
        for item in tests
        if request.fixturename in item.fixturenames
    ]

    def run_job(job):
        result = job(spark, awkward_dir)
        return result.columns, result.collect()

    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        previous = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(configured):
    """Force large-table code paths on small inputs: no broadcasts, partition coalescing or single-task execution."""
    settings = {
        BROADCAST_BYTES_KEY: "-1",
        TASK_ROWS_KEY: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(settings):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="touchline")
    return caplog
