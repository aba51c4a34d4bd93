import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Build a small table from tuples; every test states its own rows."""

    def build(data, schema):
        return spark.createDataFrame(data, schema)

    return build
