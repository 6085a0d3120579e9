"""Market-wide queries across symbols, exchanges, sectors and events."""

from pyspark.sql import DataFrame, SparkSession

from barframe.functions.dates import is_business_day
from barframe.operators import comovement, events, market, shapes
from barframe.queries import inputs, views
from barframe.sources.tables import read_table

BENCHMARK_SYMBOL = "ZOVUQ.NH"


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancers, decliners, RSI extremes, spikes and the A/D line per exchange and day."""
    return market.breadth(
        inputs.trend_features(spark, data_dir), _read_instruments(spark, data_dir)
    )


def weekly_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by volume per exchange and week."""
    weekly_df = views.weekly_summary(spark, data_dir)
    return market.volume_leaders(weekly_df, _read_instruments(spark, data_dir))


def weekly_volume_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of weekly volume per exchange and year."""
    weekly_df = views.weekly_summary(spark, data_dir)
    return market.volume_distribution(weekly_df, _read_instruments(spark, data_dir))


def volume_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each exchange's volume by weekday and around the turn of the month."""
    return market.volume_seasonality(
        inputs.valid(spark, data_dir), _read_instruments(spark, data_dir)
    )


def sector_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns and volume per sector and for the whole market."""
    monthly_df = views.monthly_summary(spark, data_dir)
    return market.sector_returns(monthly_df, _read_instruments(spark, data_dir))


def latest_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each symbol, one row per symbol."""
    features_df = inputs.trend_features(spark, data_dir)
    return market.latest_screen(features_df, _read_instruments(spark, data_dir))


def spike_event_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match volatility spikes to earnings releases and macroeconomic events."""
    return events.align_with_events(
        views.volatility_spikes(spark, data_dir).filter("is_spike"),
        _load_release_days(spark, data_dir),
        read_table(spark, data_dir, "macro_events"),
    )


def earnings_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile range, spikes and volume for five trading days before and after earnings releases."""
    return events.release_profile(
        inputs.ranges(spark, data_dir), _load_release_days(spark, data_dir)
    )


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute the beta of daily returns against the benchmark, per symbol and year."""
    return comovement.benchmark_betas(_load_daily_returns(spark, data_dir), benchmark)


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each peer group."""
    return comovement.peer_correlations(
        _load_daily_returns(spark, data_dir), _read_instruments(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively correlated peers into connected components."""
    weekday_bars_df = inputs.valid(spark, data_dir).filter(is_business_day())
    return comovement.comovement_groups(
        weekday_bars_df, peer_correlations(spark, data_dir)
    )


def similar_price_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbours by the shape of its last 30 closes."""
    return shapes.find_similar_shapes(
        shapes.price_shapes(inputs.valid(spark, data_dir))
    )


def _read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def _load_release_days(spark: SparkSession, data_dir: str) -> DataFrame:
    releases_df = read_table(spark, data_dir, "earnings_releases")
    return events.latest_release_per_day(
        releases_df, inputs.time_zones(spark, data_dir)
    )


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return comovement.daily_returns(inputs.valid(spark, data_dir))
