"""Backtest of a trend-following strategy across all symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, product

from barframe.functions.numbers import exceeds
from barframe.functions.windows import DAILY
from barframe.operators.adjustments import with_adjustment_factor


def backtest_trend_strategy(bars: DataFrame) -> DataFrame:
    """Compute daily returns and equity curves for the market and the strategy, excluding costs.

    ``bars`` are clean bars with ``ma_close_30d``. Symbols are equally weighted. The strategy holds
    a symbol until its next traded day if it closed above its moving average, and otherwise keeps
    that allocation in cash. Returns are adjusted for splits and dividends. ``drawdown`` is the
    strategy's decline from peak equity. Compounding runs in a single task, on one row per date.
    """
    traded_bars = with_adjustment_factor(bars).filter("volume > 0 AND close > 0")
    symbol_returns = traded_bars.withColumn(
        "is_above", exceeds("close", "ma_close_30d")
    ).select(
        "date",
        (expr("close * factor") / DAILY.previous("close * factor") - 1).alias("gain"),
        DAILY.previous("IF(ma_close_30d IS NULL, NULL, is_above)").alias("is_held"),
    )
    daily_returns = (
        symbol_returns.filter("is_held IS NOT NULL")
        .groupBy("date")
        .agg(
            expr("count(*) AS symbol_count"),
            expr("count_if(is_held) AS held_count"),
            expr("avg(gain) AS market_return"),
            expr("avg(IF(is_held, gain, 0)) AS strategy_return"),
        )
    )
    running_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    equity_curves = {
        f"{name}_equity": product(1 + col(f"{name}_return")).over(running_window)
        for name in ("market", "strategy")
    }
    peak = greatest(F.max("strategy_equity").over(running_window), lit(1.0))
    return daily_returns.withColumns(equity_curves).withColumn(
        "drawdown", 1 - col("strategy_equity") / peak
    )
