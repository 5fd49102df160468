"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os
from pathlib import Path

import pytest

from fjordtally.operators.labels import LabelDomains
from fjordtally.session import build_session
from fjordtally.sources.tables import TABLE_SCHEMAS
from tests import awkward
from tests.builders import (
    LARGE_DATA_CONF,
    make_domain_rows,
    session_settings,
    table,
    write_tables,
)

FAST_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start in a temp directory so that Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session(
            {
                "spark.master": "local[4,2]",
                "spark.driver.memory": "4g",
                "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
                "spark.sql.shuffle.partitions": "4",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the sample with nulls and duplicate rows, falling back to the smallest sample."""
    path = get_sample_dir("odd")
    return path if Path(path).is_dir() else get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.make_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["large_sample", "awkward"])
def model_dir(request) -> str:
    """Return a sample large enough to make sketches and fits approximate, or the edge-case data."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def domains(spark) -> LabelDomains:
    return LabelDomains(table(spark, "label_domains", make_domain_rows()))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "ny utgave [1]" / "output")


@pytest.fixture
def nothing_is_small(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
