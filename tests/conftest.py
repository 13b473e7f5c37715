import pytest

from tallyard.session import build_session, temporary_settings
from tests import odd_tables, worked_example
from tests.support import LARGE_SCALE_SPARK_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_SCALE_SPARK_CONF):
        yield


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), worked_example.TABLES)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
