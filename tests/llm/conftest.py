import pytest


@pytest.fixture
def frame(spark):
    """A small DataFrame from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
