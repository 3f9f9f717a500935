import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerlens import build_session
from ledgerlens.operators.skew import PIECE_ROWS
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

TINY_PIECE_ROWS = 6


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which is faster without the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(PIECE_ROWS, TINY_PIECE_ROWS)
    yield
    spark.conf.unset(PIECE_ROWS)
