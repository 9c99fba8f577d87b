import os
from pathlib import Path

import pytest

from newsframe.session import build_session
from tests.odd_data import make_edge_case_tables
from tests.support import MIN_THRESHOLD_SETTINGS, write_dataset


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Jakarta",
        "spark.driver.memory": "4g",
        # Spark's generated code for thousands of queries needs a larger JVM code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override session options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_options
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(MIN_THRESHOLD_SETTINGS)


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    """Run a test with both the default and the minimum size thresholds."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "odd as if large"])
def dataset(request, data_root) -> str:
    """Provide the sample dataset, then the edge-case dataset at default and minimum thresholds."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    if request.param == "odd as if large":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dataset")
