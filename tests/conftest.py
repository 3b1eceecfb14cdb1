"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark import SparkConf

from edgelog.plans.reports import register_views
from edgelog.session import start_session
from tests import odd_tables
from tests.support import routes_for_huge_tables, run_to_arrow, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = SparkConf().setMaster("local[*]")
    conf.set("spark.sql.shuffle.partitions", "8")
    conf.set("spark.driver.memory", "4g")
    conf.set("spark.ui.enabled", "false")
    conf.set("spark.ui.showConsoleProgress", "false")
    # Use a large, fractional UTC offset with DST to verify that results are time zone independent.
    conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    session = start_session("edgelog-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample() -> str:
    """The sample site's dataset, with about 24,000 requests."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """A dataset ten times the size of ``sample``, for tests of statistical quality."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """A small synthetic dataset with nulls, ties, boundary values and skew toward one client."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


def table_sets(module) -> tuple[str, ...]:
    return getattr(module, "TABLE_SETS", ("sample", "odd", "empty"))


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        metafunc.parametrize("folder", table_sets(metafunc.module), indirect=True)


@pytest.fixture
def folder(request) -> str:
    """The current dataset's directory. Test modules can select datasets with ``TABLE_SETS``."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark):
    """Cache a plan's results per dataset. Small jobs mostly wait, so datasets run concurrently."""
    data_dirs = [request.getfixturevalue(name) for name in table_sets(request.module)]

    @cache
    def run_on_all_datasets(plan) -> dict[str, Future]:
        # register_views uses fixed view names, so it must run serially.
        with ThreadPoolExecutor(
            1 if plan is register_views else len(data_dirs)
        ) as pool:
            return {
                data_dir: pool.submit(run_to_arrow, plan, spark, data_dir)
                for data_dir in data_dirs
            }

    return run_on_all_datasets


@pytest.fixture
def run(spark, results, folder):
    """Run a plan on the current dataset."""
    return lambda plan: spark.createDataFrame(results(plan)[folder].result())


@pytest.fixture
def as_if_huge(spark):
    with routes_for_huge_tables(spark):
        yield
