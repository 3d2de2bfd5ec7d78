import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Build a DataFrame over several partitions from plain tuples."""
    return lambda data, schema, parts=3: spark.createDataFrame(data, schema).repartition(parts)
