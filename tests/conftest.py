"""Shared fixtures. Sample tables are read from the directory set in TEST_DATA_DIR."""

from __future__ import annotations

import os

import pytest

from millbook import Store, Tables
from millbook.plans.session import build_session
from tests.company import write_company


def sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = build_session(
        "local[4]",
        settings | {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.1")


@pytest.fixture
def company_dir(spark, tmp_path_factory):
    """Return a factory that writes the test company data, with per-table overrides, and returns its directory."""
    return lambda **overrides: write_company(
        tmp_path_factory.mktemp("company"), overrides
    )


@pytest.fixture
def company(spark, company_dir):
    """Return a factory that writes the test company data and loads it as `Tables`."""
    return lambda **overrides: Tables(spark, company_dir(**overrides))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
