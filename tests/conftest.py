"""Shared fixtures: a Spark session and three warehouses (sample data, synthetic edge cases and empty)."""

import contextlib
import io
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from citeflow.session import build_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("citeflow tests", "local[4]", settings)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths by disabling broadcasts and shuffle partition coalescing."""
    configure(
        {
            "spark.citeflow.broadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample():
    return Warehouse(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def make_warehouse(sample, tmp_path_factory):
    """Return a factory that writes the given rows to a new warehouse. Unspecified tables are empty."""
    return lambda **tables: sample.with_rows(
        tmp_path_factory.mktemp("warehouse"), tables
    )


@pytest.fixture(scope="session")
def odd(make_warehouse):
    return make_warehouse(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(make_warehouse):
    return make_warehouse()


@pytest.fixture(params=["odd", "sample"])
def warehouse(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored_plans(monkeypatch, configure):
    """Capture the physical plan of every DataFrame written during a test, including intermediate results."""
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        plans.append(plan.getvalue())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def shuffled_rows(spark, request):
    """Return a function that counts the test's shuffle write records so far: the stage maximum, or total with ``sum``."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", request.node.nodeid)

    def count_shuffled_rows(aggregate=max):
        context._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = context._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.nodeid))
        stage_ids = (
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        )
        return aggregate(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    yield count_shuffled_rows
    context.setLocalProperty("spark.jobGroup.id", None)
