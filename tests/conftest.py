"""Shared Spark session and dataset fixtures."""

import os

import pytest

from carrel import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "3g",
            # The tables are tiny, so per-job and per-file overhead dominates the test runtime.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # A time zone with daylight saving time exposes jobs that treat local times as instants.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A realistic dataset, large enough for model evaluation."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data set sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small edge-case dataset whose warehouse is missing the placeholder student and room members."""
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_TABLES, ())
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def location(tmp_path):
    """A path for a table store that has not been created yet."""
    return str(tmp_path / "store")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and shuffle partition coalescing to simulate large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
