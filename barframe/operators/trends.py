"""Moving-average trend analysis: crossovers, regimes and crossover trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from barframe.functions.numbers import exceeds
from barframe.functions.windows import DAILY, Series

SWEEP_WINDOWS = (5, 10, 20, 30, 50, 100, 200)


def is_above_trend() -> Column:
    """Return whether the close is strictly above its 30-row moving average."""
    return exceeds("close", "ma_close_30d")


def with_crossover(rows: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``is_above`` and, on days when it changes, the crossover ``direction`` (up or down).

    Days without a moving average or an RSI are excluded from the trend. They get nulls, and the
    next trend day is compared with the last one before them.
    """
    has_indicators = expr("ma_close_30d IS NOT NULL AND rsi_14 IS NOT NULL")
    return (
        rows.withColumn("is_above", when(has_indicators, is_above_trend()))
        .withColumn("_was_above", series.before("last(is_above, true)"))
        .selectExpr(
            "* EXCEPT (_was_above)",
            "CASE WHEN is_above != _was_above THEN IF(is_above, 'up', 'down') END AS direction",
        )
    )


def find_crossovers(trend: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return the days on which the close crosses its moving average."""
    return (
        with_crossover(trend, series)
        .filter("direction IS NOT NULL")
        .selectExpr(*series.row_key, "close", "ma_close_30d", "direction")
    )


def _aggregate_trend_runs(trend: DataFrame, series: Series) -> DataFrame:
    """Aggregate consecutive days on one side of the moving average, indexed from 0 by ``stretch``."""
    time_col = series.time
    return (
        with_crossover(trend, series)
        .withColumn("stretch", series.so_far("count(direction)"))
        .groupBy(*series.keys, "stretch", "is_above")
        .agg(
            expr(f"min({time_col}) AS start_date"),
            expr(f"max({time_col}) AS end_date"),
            expr("count(*) AS row_count"),
            expr(f"min_by(close, {time_col}) AS close_first"),
            expr(f"max_by(close, {time_col}) AS close_last"),
            expr("min(close) AS close_min"),
            expr("max(abs(close - ma_close_30d)) AS peak_gap"),
        )
    )


def regimes(trend: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return each period above or not above the moving average, with length, closes and peak gap."""
    regime_series = Series(series.keys, "stretch")
    return (
        _aggregate_trend_runs(trend, series)
        .withColumn("next_stretch", regime_series.following("stretch"))
        .selectExpr(
            *series.keys,
            "start_date",
            "end_date",
            "IF(is_above, 'above', 'below') AS side",
            "row_count",
            "close_first",
            "close_last",
            "peak_gap",
            "next_stretch IS NULL AS is_current",
        )
    )


def crossover_trades(trend: DataFrame, series: Series = DAILY) -> DataFrame:
    """Backtest buying at each upward crossover and selling at the next downward one, without costs.

    Days that the trend view omits during a trade repeat the previous close, so they cannot lower
    ``lowest_close``.
    """
    regime_series = Series(series.keys, "stretch")
    return (
        _aggregate_trend_runs(trend, series)
        .withColumns(
            {
                "exit_date": regime_series.following("start_date"),
                "exit_close": regime_series.following("close_first"),
            }
        )
        .filter("is_above AND stretch > 0")
        .selectExpr(
            *series.keys,
            "start_date AS entry_date",
            "close_first AS entry_close",
            "exit_date",
            "exit_close",
            "datediff(exit_date, start_date) AS days_held",
            "IF(close_first > 0, try_divide(exit_close, close_first) - 1, NULL) AS trade_return",
            "least(close_min, exit_close) AS lowest_close",
        )
    )


def sweep_ma_windows(
    clean: DataFrame,
    window_sizes: Sequence[int] = SWEEP_WINDOWS,
    series: Series = DAILY,
) -> DataFrame:
    """Count crossovers and correct next-day predictions per series and moving-average window."""
    moving_averages = {
        f"mean_{size}": series.rolling_mean("close", size) for size in window_sizes
    }
    above_flags = {
        f"above_{size}": when(
            isnotnull(f"mean_{size}"), exceeds("close", f"mean_{size}")
        )
        for size in window_sizes
    }
    score_structs = ", ".join(f"""named_struct(
            'window_rows', {size},
            'row_count', count(above_{size}),
            'above_rows', count_if(above_{size}),
            'crossovers', count_if(above_{size} != was_above_{size}),
            'scored_rows', count(above_{size} = rises),
            'hits', count_if(above_{size} = rises))""" for size in window_sizes)
    return (
        clean.withColumns(
            {**moving_averages, "rises": series.following("close") > expr("close")}
        )
        .withColumns(above_flags)
        .withColumns({f"was_{flag}": series.previous(flag) for flag in above_flags})
        .groupBy(*series.keys)
        .agg(expr(f"array({score_structs}) AS scores"))
        .selectExpr(*series.keys, "inline(scores)")
        .filter("row_count > 0")
    )
