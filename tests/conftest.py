"""Shared fixtures: a session-scoped SparkSession and isolated storage for each test."""

from types import SimpleNamespace

import pytest

from gridweather.queries.catalog import QUERIES
from gridweather.session import build_session
from gridweather.sources.raw_zone import RawZone
from gridweather.sources.warehouse import Warehouse
from tests.building import write_snapshot

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled(spark):
    """Return a function that runs a callable and reports its total shuffle write ``rows`` and ``bytes``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    def measure_shuffle_write(action):
        previous_job_ids = get_job_ids()
        action()
        stage_ids = {
            stage
            for job in get_job_ids() - previous_job_ids
            for stage in tracker.getJobInfo(job).stageIds
        }
        stages = [context.statusStore().lastStageAttempt(stage) for stage in stage_ids]
        return SimpleNamespace(
            rows=sum(stage.shuffleWriteRecords() for stage in stages),
            bytes=sum(stage.shuffleWriteBytes() for stage in stages),
        )

    return measure_shuffle_write


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a named query on the given tables.

    Rows are returned as a set by default, with floats rounded to six decimal places.
    """

    def run_query(name, gather=set, **tables):
        rows = QUERIES[name](
            spark, write_snapshot(tmp_path_factory.mktemp(name), tables)
        ).collect()
        result = gather(
            tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows
        )
        assert len(result) == len(rows)
        return result

    return run_query
