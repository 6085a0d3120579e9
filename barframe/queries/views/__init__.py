"""Queries for the core analytical views: trend, abnormal volatility and volume."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import spikes, views
from barframe.queries import inputs
from barframe.schemas import BAR_KEY


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's close, 30-day moving average and RSI."""
    return views.daily_trend(inputs.trend_features(spark, data_dir))


def volatility_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's price range, flagged if it is abnormally wide for the symbol."""
    return views.volatility_spikes(inputs.ranges(spark, data_dir))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first, last and mean close, total volume and maximum range per symbol and week."""
    return views.weekly_summary(inputs.ranges(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first, last and mean close and total volume per symbol and month."""
    return views.monthly_summary(inputs.clean(spark, data_dir))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's gap-free weekly volume series with week-over-week changes."""
    return views.weekly_volume(inputs.clean(spark, data_dir))


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day in the trend view as overbought, oversold or neutral."""
    return views.rsi_zones(daily_trend(spark, data_dir))


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's range mean and standard deviation, and its spike threshold."""
    return spikes.compute_range_statistics(inputs.ranges(spark, data_dir)).drop(
        "last_date"
    )


def spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spike with its magnitude and the time since the previous spike."""
    return spikes.spike_days(inputs.ranges(spark, data_dir))


def trailing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spike flags based only on prior days alongside the full-history flags."""
    flagged_df = spikes.with_trailing_spike_flag(
        spikes.with_spike_flag(inputs.ranges(spark, data_dir))
    )
    return flagged_df.selectExpr(
        *BAR_KEY,
        "volatility_abs",
        "trailing_threshold",
        "is_trailing_spike",
        "is_spike"
    )


def robust_spike_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-symbol spike threshold that is robust to outliers."""
    return spikes.compute_robust_thresholds(inputs.ranges(spark, data_dir))
