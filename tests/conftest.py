import os
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tablewright.frames import create_small_df
from tablewright.operators.joins import BROADCAST_SETTING
from tablewright.session import build_session, override_settings
from tests.comparison import connect

cloudpickle.register_pickle_by_value(sys.modules["tests"])

JVM_OPTIONS = (
    # The tests run thousands of short jobs, which the optimizing JIT compiler only slows down.
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Executors often run under a POSIX locale, so results must not depend on the default encoding.
    "-Dfile.encoding=US-ASCII",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        # Many clusters disable _SUCCESS markers, so the code must not depend on them.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tablewright tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows; single-column rows may be scalars."""
    return lambda schema, rows: create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to force the shuffle joins used when both sides are large."""
    with override_settings(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
