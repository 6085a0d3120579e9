"""Data quality reports on the raw inputs and the cleaned output."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import quality, views
from barframe.operators.calendar import fill_calendar
from barframe.operators.features import with_volatility
from barframe.queries import inputs
from barframe.sources.csv_files import audit_files
from barframe.sources.parquet import save_parquet
from barframe.sources.scratch import new_output_folder
from barframe.sources.tables import read_table


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops and return them with the rejection reason."""
    rejected_df = quality.find_rejected_rows(read_table(spark, data_dir, "raw_bars"))
    quarantine_df = save_parquet(rejected_df, new_output_folder(spark, "quarantine"))
    return quarantine_df.selectExpr("seq", "symbol", "date AS date_text", "reason")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw, valid and filled row counts, date bounds and the longest gap per symbol."""
    return quality.series_coverage(read_table(spark, data_dir, "raw_bars"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each downloaded file's status and bad lines, to identify downloads to retry."""
    return audit_files(read_table(spark, data_dir, "bar_files"))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose duplicate rows have conflicting values."""
    return quality.find_restated_days(read_table(spark, data_dir, "raw_bars"))


def inconsistent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent bars that pass cleaning and would distort ranges and indicators."""
    return quality.find_inconsistent_bars(inputs.valid(spark, data_dir))


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of gap-filled days and attribute each to exchange holidays or missing data."""
    return quality.find_gap_runs(
        inputs.clean(spark, data_dir),
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "exchange_holidays"),
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more traded days with an unchanged close."""
    return quality.find_stale_price_runs(inputs.valid(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large changes in the close and attribute each to a corporate action or market move."""
    return quality.find_price_jumps(inputs.valid(spark, data_dir))


def view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's volume across valid bars, clean bars and weekly and monthly views."""
    valid_df = inputs.valid(spark, data_dir)
    daily_df = with_volatility(fill_calendar(valid_df))
    weekly_df = views.weekly_summary(daily_df)
    monthly_df = views.monthly_summary(daily_df)
    return quality.reconcile_volume(valid_df, daily_df, weekly_df, monthly_df)
