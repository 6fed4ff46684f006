import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from routehealth.session import build_session
from tests.awkward import write_tables
from tests.helpers import everything_is_skewed

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "routehealth-tests",
        {
            # Allow two attempts per task, as on a cluster that retries after executor loss.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST exposes any arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory):
    """Return a directory of the smallest sample tables, with edge-case rows appended to each."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def tiny_blocks():
    with everything_is_skewed():
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Collect the optimized plan of every DataFrame that is written."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return plans
