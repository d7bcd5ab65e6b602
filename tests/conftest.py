"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from encore.session import get_session
from tests.odd_tables import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Asia/Taipei",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return get_session("local[*]", conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def side_by_side(request) -> Callable[[Callable, Callable], dict[frozenset, Future]]:
    """Run a function concurrently for all selected cases of a test, since small Spark jobs leave most cores idle.

    Futures are keyed by the set of each case's parameter values. An exception fails only the case that raised it.
    """

    def run_cases(test_func: Callable, run_case: Callable) -> dict[frozenset, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        with ThreadPoolExecutor(4) as pool:
            return {
                frozenset(case.values()): pool.submit(run_case, **case)
                for case in cases
            }

    return run_cases


@pytest.fixture
def fixed_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span many partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def without_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the join strategy used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
