from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def fewer_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the session's number of shuffle partitions."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
