"""Hash bucketing of tables by symbol into a fixed number of buckets.

Windows, joins and aggregations by symbol need no shuffle on a table that is bucketed this way.
Spark only gets bucketing metadata from its catalog, so a folder is registered there temporarily
for each read or write. The entry is an external table, so dropping it does not delete the files.
"""

import math
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barframe.sources.files import FileSystemClient

# One task sorts each bucket to compute features, using about 40x its compressed size in memory.
_INPUT_BYTES_PER_BUCKET = 8 << 20
_MIN_BYTES_PER_BUCKET = 256 << 10
_LAYOUT_FILE = "layout.json"


def estimate_bucket_count(spark: SparkSession, input_path: str) -> int:
    """Estimate a bucket count that keeps tasks to a few hundred MB and uses the available cores."""
    input_bytes = FileSystemClient(spark).size(input_path)
    parallelism = min(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_BYTES_PER_BUCKET
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(1, parallelism, math.ceil(input_bytes / _INPUT_BYTES_PER_BUCKET)),
        max_buckets,
    )


def resolve_bucket_count(
    spark: SparkSession, folder: str, requested_count: int | None
) -> int:
    """Return a folder's stored bucket count, or initialise it with ``requested_count``.

    Raises ``ValueError`` if the two counts conflict. Only an empty folder can be initialised, so
    that unrelated files are never overwritten.
    """
    stored_count = read_bucket_count(spark, folder)
    if stored_count is not None:
        if requested_count not in (None, stored_count):
            raise ValueError(
                f"{folder} has {stored_count} buckets, not {requested_count}"
            )
        return stored_count
    if requested_count is None:
        raise FileNotFoundError(
            f"{folder} holds no tables yet; a new one needs a bucket count"
        )
    if FileSystemClient(spark).glob(folder, "*"):
        raise FileExistsError(
            f"{folder} already holds other files; choose an empty folder"
        )
    write_bucket_count(spark, folder, requested_count)
    return requested_count


def read_bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the bucket count from a folder's layout file, or ``None`` if it is not set."""
    return (FileSystemClient(spark).read_record(f"{folder}/{_LAYOUT_FILE}") or {}).get(
        "buckets"
    )


def write_bucket_count(spark: SparkSession, folder: str, num_buckets: int) -> None:
    """Write a folder's bucket count. Any existing tables in the folder must then be rewritten."""
    if num_buckets < 1:
        raise ValueError(f"there must be at least one bucket, got {num_buckets}")
    FileSystemClient(spark).write_record(
        f"{folder}/{_LAYOUT_FILE}", {"buckets": num_buckets}
    )


def symbol_bucket(num_buckets: int) -> Column:
    """Return a row's bucket ID, using the same hash as Spark's bucketing and ``repartition``."""
    return expr(f"pmod(hash(symbol), {num_buckets})")


def bucket_filter(bucket_ids: Collection[int]) -> Column:
    """Build a predicate that selects the given IDs from the ``bucket`` partition column."""
    return expr(f"bucket IN ({', '.join(map(str, sorted(bucket_ids))) or 'NULL'})")


def save_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, num_buckets: int
) -> None:
    """Save a writer's output bucketed by symbol and sorted by symbol and date."""
    with _temp_catalog_entry(spark, path) as (table_name, location):
        writer.bucketBy(num_buckets, "symbol").sortBy("symbol", "date").saveAsTable(
            table_name, path=location
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read a folder written by :func:`save_bucketed`."""
    with _temp_catalog_entry(spark, path) as (table_name, location):
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY (symbol) INTO {num_buckets} BUCKETS LOCATION :location",
            args={"location": location},
        )
        df = spark.table(table_name)
    # toDF strips the table qualifier from the columns; otherwise a union loses the bucketing.
    return df.toDF(*df.columns)


@contextmanager
def _temp_catalog_entry(spark: SparkSession, path: str) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the fully qualified path, then drop the table on exit.

    The path is qualified because the catalog resolves relative paths against its own base.
    """
    table_name = f"barframe_{uuid.uuid4().hex}"
    try:
        yield table_name, FileSystemClient(spark).full_path(path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
