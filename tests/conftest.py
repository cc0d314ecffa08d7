import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from awardlens.session import build_session
from tests import registers


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Run regular tests first, then those that use ``prefetched``, then those that use ``monkeypatch``."""
    items.sort(
        key=lambda item: (
            "monkeypatch" in item.fixturenames,
            "prefetched" in item.fixturenames,
        )
    )


@pytest.fixture(scope="session", autouse=True)
def _prefetching(request) -> Iterator[dict[str, Future]]:
    """Start a background task for each test that uses ``prefetched``, concurrently with the other tests.

    These tasks mostly wait on small Spark jobs. The test's module must define
    ``prefetch(fixture, **parameters)``, which returns the callable to run.
    """
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(
            item.module.prefetch(request.getfixturevalue, **item.callspec.params)
        )
        for item in request.session.items
        if "prefetched" in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def prefetched(request, _prefetching):
    return _prefetching.pop(request.node.nodeid).result()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "5g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcast(spark: SparkSession) -> SparkSession:
    """A session that treats every lookup as too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample registers sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return registers.write_edge_case_register(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def another_awkward(tmp_path_factory) -> str:
    return registers.write_edge_case_register(
        tmp_path_factory.mktemp("awkward"), seed=1
    )


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return registers.write_empty_register(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["large", "awkward", "empty"])
def any_register(request, data_root) -> str:
    """Parametrized over a sample large enough to fill a sketch, the edge-case register and the empty register."""
    return (
        f"{data_root}/sf0.1"
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )
