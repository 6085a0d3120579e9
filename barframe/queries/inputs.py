"""Input DataFrames and helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators.cleaning import (
    clean_bars,
    clean_deduplicated_bars,
    first_bars,
    deduplicate_feed_bars,
    merge_feed,
    filter_by_symbols,
    valid_bars,
)
from barframe.operators.features import (
    add_features,
    with_moving_averages,
    with_rsi,
    with_volatility,
)
from barframe.operators.instruments import symbol_time_zones
from barframe.operators.labels import training_set, with_next_close
from barframe.plans.warehouse import Options, Warehouse
from barframe.session import ensure_min_partitions
from barframe.sources.bucketing import estimate_bucket_count
from barframe.sources.scratch import new_output_folder
from barframe.sources.tables import read_table, table_path

COMPRESSED_OPTIONS = Options(compress_csv=True)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, valid historical bars, including weekends and with gaps unfilled."""
    ensure_min_partitions(spark, buckets(spark, data_dir))
    return valid_bars(read_table(spark, data_dir, "raw_bars"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean historical bars.

    The partition count is explicit because Spark sizes tasks by their small input size and
    ignores the cost of downstream window functions.
    """
    return clean_bars(
        read_table(spark, data_dir, "raw_bars"), partitions=buckets(spark, data_dir)
    )


def ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean bars with their daily price range."""
    return with_volatility(clean(spark, data_dir))


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean bars with only the features the views need, to reduce planning time."""
    return with_rsi(with_moving_averages(ranges(spark, data_dir)))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the historical bars."""
    return add_features(clean(spark, data_dir))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the historical bars."""
    return training_set(add_features(with_next_close(clean(spark, data_dir))))


def feed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the feed."""
    return read_table(spark, data_dir, "bar_updates").select("symbol").distinct()


def clean_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the history and return clean bars for the symbols in the feed."""
    history_df = first_bars(read_table(spark, data_dir, "raw_bars"))
    affected_df = filter_by_symbols(history_df, feed_symbols(spark, data_dir))
    feed_df = deduplicate_feed_bars(read_table(spark, data_dir, "bar_updates"))
    return clean_deduplicated_bars(
        merge_feed(affected_df, feed_df, buckets(spark, data_dir))
    )


def time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zone of each listed symbol."""
    instruments_df = read_table(spark, data_dir, "instruments")
    return symbol_time_zones(instruments_df, read_table(spark, data_dir, "exchanges"))


def buckets(spark: SparkSession, data_dir: str, source_table: str = "raw_bars") -> int:
    """Estimate the number of buckets, or partitions, to use for an input table."""
    return estimate_bucket_count(spark, table_path(data_dir, source_table))


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    source_table: str = "raw_bars",
    options: Options | None = None,
) -> Warehouse:
    """Create an empty warehouse with a bucket count sized for the given input table."""
    output_dir = new_output_folder(spark, "warehouse")
    return Warehouse(spark, output_dir, buckets(spark, data_dir, source_table), options)
