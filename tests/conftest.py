import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dinecast import build_session
from tests import odd_tables
from tests.support import NO_BROADCAST_CONF, settings, write_tables

# The suite runs thousands of tiny jobs, so fast startup and fewer files matter more than peak throughput.
FAST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:MetaspaceSize=512m -Xms2g"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session_conf = {
        **FAST_SPARK_CONF,
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Some tests simulate shuffle file loss far more often than it occurs on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone is far from UTC and skipped a day in 2011, which exposes any time zone dependence.
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    session = build_session("local[*]", session_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcasting so that small tables exercise the large-table code paths."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["small", "as_if_large"])
def any_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_data_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
