"""Spark session and dataset fixtures shared by all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from castgraph.operators.joins import BROADCAST_ROWS_SETTING
from castgraph.session import build_session
from tests import samples
from tests.running import Outcome, Runner


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # The tests are too short-lived to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled, so small tables use the shuffle path."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def runner(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    shuffling_spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[Runner]:
    """Submit all selected tests' queries up front, so each test only waits for its own result."""
    scenarios = {
        "sample": (spark, samples.get_sample_dir("sf0.001")),
        "medium": (spark, samples.get_sample_dir("sf0.01")),
        "awkward": (
            shuffling_spark,
            samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        ),
        "sparse": (
            spark,
            samples.write_sparse_tables(tmp_path_factory.mktemp("sparse")),
        ),
        "bare": (spark, samples.write_minimal_tables(tmp_path_factory.mktemp("bare"))),
    }
    with Runner(scenarios) as query_runner:
        for item in request.session.items:
            if "outcome" in item.fixturenames:
                query_runner.submit(*item.callspec.params["outcome"])
        yield query_runner


@pytest.fixture
def outcome(request: pytest.FixtureRequest, runner: Runner) -> Outcome:
    """Return the result of the query selected with :func:`tests.running.parametrize_query`."""
    return runner.submit(*request.param).result()
