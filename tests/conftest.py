import os

import pytest

from linkshed.session import build_session
from linkshed.toolkit.ordered import GROUP_LIMIT_SETTING
from tests.support.messy_region import generate_messy_region
from tests.support.tables import write_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages",
    "spark.driver.memory": "3g",
    "spark.buffer.pageSize": "500k",
}
TINY_GROUP_SPARK_CONF = {
    GROUP_LIMIT_SETTING: "6",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_region_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample regions",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample region."""
    return sample_region_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to a sample region with enough routes and localities to evaluate estimates and models."""
    return sample_region_path("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Write a small region with many data quality issues and return its path."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_region())


@pytest.fixture
def tiny_groups(spark):
    """Simulate oversized groups by lowering the group size limit and disabling partition coalescing."""
    for key, value in TINY_GROUP_SPARK_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in TINY_GROUP_SPARK_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def tiny_group_session(spark):
    """Create a separate session with the ``tiny_groups`` settings always applied."""
    session = spark.newSession()
    for key, value in TINY_GROUP_SPARK_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(
    params=["spark", "tiny_group_session"], ids=["whole groups", "split groups"]
)
def either_session(request):
    """Run a test with regular groups, and again with all groups split."""
    return request.getfixturevalue(request.param)
