import pytest


@pytest.fixture
def table(spark):
    """Build a small table from rows and a schema."""
    def build(rows, schema):
        return spark.createDataFrame(rows, schema)
    return build
