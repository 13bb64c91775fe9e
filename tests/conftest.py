"""Shared fixtures, and hooks that run each module's tests concurrently.

One small Spark query leaves most cores idle, so a module's tests run in a thread pool on one
session. Each gets its own ``tmp_path`` and ``site``; all other fixtures are shared. Tests that use
``monkeypatch`` or ``capsys`` run serially, as do all tests with ``--threads 1``.
"""

import contextlib
import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from footfall.operators import skew
from footfall.session import build_session
from tests import awkward_shop
from tests.helpers import StreamJobHarness

OUTCOME_KEY = pytest.StashKey()


def pytest_addoption(parser):
    parser.addoption("--threads", type=int, help="how many tests to run at once")


def can_run_concurrently(test):
    return not {"monkeypatch", "capsys"} & set(test.fixturenames)


def resolve_test_arguments(test, request):
    callspec = getattr(test, "callspec", None)
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp(test.originalname[:40])
    overrides = {
        "tmp_path": tmp_dir,
        "site": StreamJobHarness(request.getfixturevalue("spark"), tmp_dir),
    }
    overrides.update(callspec.params if callspec else {})
    arg_names = inspect.signature(test.function).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in arg_names
    }


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    num_threads = pyfuncitem.config.getoption("threads", None) or min(6, os.cpu_count())
    if num_threads == 1 or not can_run_concurrently(pyfuncitem):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        tests = [
            t
            for t in pyfuncitem.session.items
            if t.path == pyfuncitem.path and can_run_concurrently(t)
        ]
        calls = []
        for test in tests:
            # If a fixture skips, pytest reports the skip when it reaches that test.
            with contextlib.suppress(pytest.skip.Exception):
                calls.append(
                    (test, resolve_test_arguments(test, pyfuncitem.funcargs["request"]))
                )
        with ThreadPoolExecutor(num_threads) as pool:
            for test, kwargs in calls:
                test.stash[OUTCOME_KEY] = pool.submit(test.function, **kwargs)
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    # Thousands of tiny queries run fastest without the JVM's optimising compiler.
    jvm_options = "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    os.environ.setdefault("_JAVA_OPTIONS", jvm_options)
    session = build_session(
        "footfall-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.shuffle.partitions": "4",
            # On a local disk, the default manager starts several processes for each rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            # Share one class loader across sessions so restarted streams reuse compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def tiny_slices(request):
    """Lower the hot-key threshold to about 60 rows so that small tables exercise skew handling."""
    patch = pytest.MonkeyPatch()
    patch.setattr(skew, "LEAST_ROWS_OF_SLICE", skew.SAMPLES_PER_SLICE)
    request.addfinalizer(patch.undo)


@pytest.fixture
def site(spark, tmp_path):
    return StreamJobHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward_shop.make_tables(seed=7)


@pytest.fixture(scope="session")
def odd_shop(awkward_tables, tmp_path_factory):
    return awkward_shop.write_tables(awkward_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_shop(awkward_tables, tmp_path_factory):
    empty_tables = {name: table.slice(0, 0) for name, table in awkward_tables.items()}
    return awkward_shop.write_tables(empty_tables, tmp_path_factory.mktemp("empty"))


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


class DatasetDirs(dict):
    """Maps dataset names to directories. Sample datasets are resolved lazily, on access."""

    def __missing__(self, name):
        return get_sample_data_dir({"small": "sf0.01", "large": "sf0.1"}[name])


@pytest.fixture(scope="session")
def small_shop():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def shops(odd_shop, empty_shop):
    """Return all dataset directories by name, for parametrized tests."""
    return DatasetDirs(odd=odd_shop, empty=empty_shop)
