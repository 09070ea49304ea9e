import os
import uuid
from pathlib import Path

import pytest

from spokelake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            # A time zone with a half-hour offset and DST exposes any step that does not use UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
            # ANSI mode turns any overflow or invalid cast into an error.
            "spark.sql.ansi.enabled": "true",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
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


@pytest.fixture
def table_name():
    return f"trips_{uuid.uuid4().hex}"


def _sample_data_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
