import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tallyflow.operators import ordered
from tests import by_hand
from tests.builders import write_tables
from tests.odd_tables import EdgeCaseTables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "6g")
        # Tests run a lot of cold code on few rows, so the optimizing JIT compiler is not worth its overhead.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A zone with a half-hour offset and daylight saving time exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        # AQE would otherwise coalesce small shuffles into one partition, leaving cross-partition logic untested.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def _small_tasks():
    """Lower the per-task row limit so that small test tables trigger the same hot-key handling as large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MAX_TASK_ROWS", 20)
        yield


@pytest.fixture(scope="session")
def _running_ahead():
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def ahead(request, _running_ahead):
    """Run parametrized cases concurrently: ``ahead(func)`` submits all cases and returns this one's ``func(**params)``.

    On small tables, single-threaded query planning dominates Spark's runtime, so this is several times faster.
    """
    pool, futures = _running_ahead

    def get_result(func):
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(func, **case.callspec.params)
        return futures[request.node.nodeid].result()

    return get_result


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as "sf0.01" to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def odd_tables():
    return EdgeCaseTables(seed=1).all()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def report(spark, tmp_path):
    """``report(name, columns, **tables)`` runs a report on the given tables and returns ``columns`` as sorted rows."""
    return partial(by_hand.report, spark, tmp_path)
