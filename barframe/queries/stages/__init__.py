"""Queries that run some or all pipeline stages in a new warehouse and return the saved output."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators.charts import CHARTS
from barframe.operators.instruments import clean_stamped_bars, with_bar_timestamp
from barframe.plans import stages
from barframe.plans.warehouse import Options, Warehouse
from barframe.queries import inputs
from barframe.sources.csv_files import build_ingestion_report
from barframe.sources.download_archive import (
    read_download_archive,
    write_download_archive,
)
from barframe.sources.scratch import new_output_folder
from barframe.sources.tables import read_table

_NON_REFRESHABLE_OPTIONS = Options(refreshable=False)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded CSV files using their headers and save the raw stage."""
    warehouse = inputs.create_warehouse(spark, data_dir, "bar_files")
    stages.save_raw(warehouse, read_table(spark, data_dir, "bar_files"))
    return warehouse.raw.history().drop("extras")


def download_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downloads to a folder, ingest it and return a per-file ingestion report."""
    download_dir = new_output_folder(spark, "downloads")
    write_download_archive(read_table(spark, data_dir, "bar_files"), download_dir)
    files_df = read_download_archive(spark, download_dir)
    warehouse = inputs.create_warehouse(spark, data_dir, "bar_files")
    stages.save_raw(warehouse, files_df)
    return build_ingestion_report(files_df, warehouse.raw.history())


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each symbol's deduplicated, validated and gap-free business-day series."""
    warehouse = inputs.create_warehouse(spark, data_dir)
    stages.save_clean(warehouse, read_table(spark, data_dir, "raw_bars"))
    return warehouse.clean.read()


def clean_timestamped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save timestamped raw bars and clean them by each exchange's local trading date."""
    warehouse = inputs.create_warehouse(spark, data_dir)
    raw_df = read_table(spark, data_dir, "raw_bars")
    stages.save_raw(
        warehouse, with_bar_timestamp(raw_df, inputs.time_zones(spark, data_dir))
    )
    warehouse.clean.overwrite(
        clean_stamped_bars(warehouse.raw.history(), warehouse.buckets)
    )
    return warehouse.clean.read()


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean bars with all 19 features."""
    return _build_feature_warehouse(spark, data_dir).features.read()


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the complete feature rows, labelled with the next day's direction."""
    warehouse = _build_feature_warehouse(spark, data_dir)
    stages.save_training(warehouse)
    return warehouse.training.read()


def training_set_unadjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training table without the adjusted close, so that gap-filled days are retained."""
    warehouse = _build_feature_warehouse(spark, data_dir, "adj_close")
    stages.save_training(warehouse)
    return warehouse.training.read()


def features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table as CSV without its key columns."""
    warehouse = _build_feature_warehouse(spark, data_dir)
    stages.save_training(warehouse)
    stages.save_export(warehouse)
    return warehouse.export.read()


def _build_feature_warehouse(
    spark: SparkSession, data_dir: str, *excluded_columns: str
) -> Warehouse:
    warehouse = inputs.create_warehouse(spark, data_dir)
    stages.save_clean(
        warehouse, read_table(spark, data_dir, "raw_bars").drop(*excluded_columns)
    )
    stages.save_features(warehouse)
    return warehouse
