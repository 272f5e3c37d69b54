"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from restitch.session import build_session
from tests.odd_rows import write_with_edge_cases
from tests.plain.tables import Tables

EDGE_CASE_DATASET = "odd-rows"

# Each example runs a Spark job, so use a few large examples rather than many small ones.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help=f"a folder below TEST_DATA_DIR to run the query tests on, or {EDGE_CASE_DATASET}; may be given several times",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("data", None) or [EDGE_CASE_DATASET],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session whose time zone has DST and a half-hour offset, to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the datasets for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory) -> Tables:
    """Return the requested dataset. Defaults to a stored dataset plus the edge cases from `tests.odd_rows`."""
    if request.param != EDGE_CASE_DATASET:
        return Tables(data_root / request.param)
    data_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_with_edge_cases(data_root / "sf0.01", data_dir)
    return Tables(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
