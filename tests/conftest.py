"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from eventlens.session import build_session
from tests import awkward_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # A non-UTC zone with a DST transition in the test data: results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_recorded_tables_dir(scale_factor):
    """Return the directory of the recorded tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def recorded():
    """Directory of the smallest recorded tables."""
    return get_recorded_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def recorded_medium():
    """Directory of recorded tables with enough rides for model training."""
    return get_recorded_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Directory of tables with hot keys, ties, nulls and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def small_groups_can_be_hot():
    """Split hot groups of any size, so that small tables exercise the skew handling used for large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("eventlens.operators.ordered.MIN_HOT_ROWS", 1)
        yield


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
