import random

import pytest

from tablewright.session import override_settings


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so that group and shard boundaries fall in the middle of the data."""
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield
