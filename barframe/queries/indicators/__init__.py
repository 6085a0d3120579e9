"""Queries for individual indicators, including their intermediate values."""

from pyspark.sql import DataFrame, SparkSession

from barframe.functions.dates import calendar_parts, month_end, week_end
from barframe.operators import features, labels
from barframe.operators.as_of import with_latest_features
from barframe.operators.instruments import with_local_date
from barframe.operators.intraday import bar_indicators
from barframe.queries import inputs
from barframe.schemas import BAR_KEY
from barframe.sources.tables import read_table


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price range, both absolute and as a fraction of the low."""
    return inputs.ranges(spark, data_dir).selectExpr(
        *BAR_KEY, "volatility_abs", "volatility_pct"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the close (10 and 30 days) and volume (7 days)."""
    df = features.with_moving_averages(inputs.clean(spark, data_dir))
    return df.selectExpr(*BAR_KEY, "sma_10", "ma_close_30d", "ma_vol_7d")


def ema_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span-10 exponential moving average of the close over each symbol's history."""
    return features.with_ema(inputs.clean(spark, data_dir)).selectExpr(
        *BAR_KEY, "close", "ema_10"
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD (12, 26) and its span-9 signal line."""
    df = features.with_macd(inputs.clean(spark, data_dir))
    return df.selectExpr(*BAR_KEY, "ema_12", "ema_26", "macd", "macd_signal")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index from 14-day simple averages of gains and losses."""
    df = features.with_rsi(inputs.clean(spark, data_dir))
    return df.selectExpr(*BAR_KEY, "avg_gain", "avg_loss", "rsi_14")


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day standard deviation of the close and the two-sigma Bollinger Bands."""
    df = features.with_bollinger_bands(inputs.clean(spark, data_dir))
    return df.selectExpr(*BAR_KEY, "std_20", "bb_upper", "bb_lower")


def atr_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily true range and its 14-day simple moving average."""
    df = features.with_average_true_range(inputs.clean(spark, data_dir))
    return df.selectExpr(*BAR_KEY, "true_range", "atr_14")


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume: the running total of volume signed by the price change."""
    df = features.with_on_balance_volume(inputs.clean(spark, data_dir))
    return df.selectExpr(*BAR_KEY, "signed_volume", "obv")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous day's close and volume, and the change in close."""
    df = features.with_moves(inputs.clean(spark, data_dir))
    return df.selectExpr(*BAR_KEY, "lag_close_1d", "lag_volume_1d", "close_diff")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's calendar features and the end dates of its week and month."""
    date_columns = {
        **calendar_parts(),
        "week_end": week_end(),
        "month_end": month_end(),
    }
    return inputs.clean(spark, data_dir).selectExpr(*BAR_KEY).withColumns(date_columns)


def target_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's label and whether the next day is traded, filled or unknown."""
    df = labels.with_label_basis(labels.with_label(inputs.clean(spark, data_dir)))
    return df.selectExpr(*BAR_KEY, "close", "next_close", "target_up", "label_basis")


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bar indicators on intraday series of any length."""
    return bar_indicators(read_table(spark, data_dir, "intraday_bars"))


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each intraday bar to its symbol's latest daily indicators before that date."""
    intraday_df = (
        read_table(spark, data_dir, "intraday_bars")
        .select("seq", "symbol", "bar_time")
        .dropna()
    )
    dated_df = with_local_date(
        intraday_df, inputs.time_zones(spark, data_dir), "bar_time"
    )
    feature_columns = (
        "ma_close_30d",
        "rsi_14",
        "macd",
        "macd_signal",
        "bb_upper",
        "bb_lower",
        "atr_14",
    )
    daily_df = inputs.features(spark, data_dir)
    age_expr = "datediff(date, feature_date) AS age_days"
    return with_latest_features(
        dated_df, daily_df, ["close AS daily_close", *feature_columns]
    ).selectExpr(
        "seq", *BAR_KEY, "feature_date", age_expr, "daily_close", *feature_columns
    )
