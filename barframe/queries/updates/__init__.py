"""Queries that load tables from the history and then apply incremental updates from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions.dates import utc_date
from barframe.operators.calendar import fill_calendar
from barframe.operators.cleaning import filter_by_symbols
from barframe.operators.features import with_volatility
from barframe.operators.spikes import diff_spike_flags
from barframe.plans.bar_stores import (
    CorrectedBarStore,
    DownloadedHistoryStore,
    FirstBarStore,
)
from barframe.plans.stages import select_training_rows
from barframe.plans.warehouse import Options, Warehouse
from barframe.queries import inputs
from barframe.schemas import BAR_KEY
from barframe.sources.csv_files import get_earliest_downloads
from barframe.sources.scratch import new_output_folder
from barframe.sources.tables import read_table


def history_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each symbol's earliest download, then overwrite its history with any newer valid one."""
    files_df = read_table(spark, data_dir, "bar_files")
    store = DownloadedHistoryStore(
        spark, new_output_folder(spark, "downloaded-history")
    )
    store.load(get_earliest_downloads(files_df))
    store.load(files_df)
    return store.read()


def bar_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new days into an insert-only bar store. The merge is idempotent."""
    feed_df = read_table(spark, data_dir, "bar_updates")
    store = FirstBarStore(spark, new_output_folder(spark, "first-bars"))
    store.load(read_table(spark, data_dir, "raw_bars"))
    store.merge(feed_df)
    store.merge(feed_df)
    return store.read()


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a store of current bars, so corrections overwrite earlier values."""
    store = CorrectedBarStore(spark, new_output_folder(spark, "corrected-bars"))
    store.load(read_table(spark, data_dir, "raw_bars"))
    store.upsert(read_table(spark, data_dir, "bar_updates"))
    return store.read()


def spike_flag_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spike flags that the feed adds, or sets or clears by changing a symbol's threshold."""
    affected_df = filter_by_symbols(
        inputs.valid(spark, data_dir), inputs.feed_symbols(spark, data_dir)
    )
    before_df = fill_calendar(affected_df)
    after_df = inputs.clean_after_feed(spark, data_dir)
    return diff_spike_flags(with_volatility(before_df), with_volatility(after_df))
