"""Technical indicators over clean bars, computed individually or as the full feature table.

No function drops rows. Rolling indicators are null until their window is full. RSI and average
true range use simple moving averages, not Wilder's smoothing.

EMAs and on-balance volume depend on the full history, but can resume mid-series from the
:func:`running_state` of the starting row. ``start`` names a column that holds this state on every
row of the series, or null for a series whose full history is present.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barframe.functions import indicators
from barframe.functions.dates import calendar_parts
from barframe.functions.windows import DAILY, Series
from barframe.operators.exponential import (
    ExponentialMean,
    Level,
    assign_blocks,
    with_exponential_means,
)
from barframe.schemas import FEATURES, MEASURES

# The feature table's window lengths and spans, in rows.
TREND_ROWS = 30
BAND_ROWS = 20
RSI_ROWS = 14
ATR_ROWS = 14
EMA_SPAN = 10
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

# Rows beyond this lookback affect only on-balance volume.
LOOKBACK_ROWS = sum(
    ExponentialMean("close", span).memory_rows for span in (MACD_SLOW, MACD_SIGNAL)
)

_BLOCK_ROWS = ExponentialMean(
    "close", min(EMA_SPAN, MACD_FAST, MACD_SIGNAL)
).longest_block
_STATEFUL_INDICATORS = ("ema_10", "ema_12", "ema_26", "macd_signal", "obv")


def with_volatility(bars: DataFrame) -> DataFrame:
    """Add ``volatility_abs`` (the high-low range) and ``volatility_pct`` (range divided by low)."""
    return bars.withColumns(
        {
            "volatility_abs": indicators.price_range(),
            "volatility_pct": indicators.relative_range(),
        }
    )


def with_moving_averages(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add 10- and 30-row moving averages of the close and a 7-row moving average of volume."""
    return bars.withColumns(
        {
            "sma_10": series.rolling_mean("close", 10),
            "ma_close_30d": series.rolling_mean("close", TREND_ROWS),
            "ma_vol_7d": series.rolling_mean("volume", 7),
        }
    )


def with_moves(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add lag columns and changes relative to the previous bar.

    Adds ``position``, ``lag_close_1d``, ``lag_volume_1d``, ``close_diff``, ``gain``, ``loss``,
    ``true_range`` and ``signed_volume``. Indicators that need these columns call this function
    themselves; repeated calls are no-ops.
    """
    if "close_diff" in bars.columns:
        return bars
    close_diff = "close - lag_close_1d"
    window_columns = {
        "position": series.position(),
        "lag_close_1d": series.previous("close"),
        "lag_volume_1d": series.previous("volume"),
    }
    return bars.withColumns(window_columns).withColumns(
        {
            "close_diff": expr(close_diff),
            "gain": indicators.gain(close_diff),
            "loss": indicators.loss(close_diff),
            "true_range": indicators.true_range("lag_close_1d"),
            "signed_volume": indicators.signed_volume(close_diff),
        }
    )


def with_rsi(
    bars: DataFrame, rows: int = RSI_ROWS, series: Series = DAILY
) -> DataFrame:
    """Add ``avg_gain``, ``avg_loss`` and ``rsi_<rows>`` over the last ``rows`` price changes."""
    return (
        with_moves(bars, series)
        .withColumns(
            {
                f"avg_{name}": series.rolling_mean(name, rows)
                for name in ("gain", "loss")
            }
        )
        .withColumn(
            f"rsi_{rows}", indicators.relative_strength_index("avg_gain", "avg_loss")
        )
    )


def with_bollinger_bands(
    bars: DataFrame, rows: int = BAND_ROWS, num_std: float = 2, series: Series = DAILY
) -> DataFrame:
    """Add ``std_<rows>`` and bands ``num_std`` standard deviations around the rolling mean."""
    std_column = f"std_{rows}"
    return bars.withColumns(
        {
            "_middle": series.rolling_mean("close", rows),
            std_column: series.rolling_std("close", rows),
        }
    ).selectExpr(
        "* EXCEPT (_middle)",
        f"_middle + {num_std} * {std_column} AS bb_upper",
        f"_middle - {num_std} * {std_column} AS bb_lower",
    )


def with_average_true_range(
    bars: DataFrame, rows: int = ATR_ROWS, series: Series = DAILY
) -> DataFrame:
    """Add ``atr_<rows>``, the rolling mean of the true range."""
    atr = series.rolling_mean("true_range", rows)
    return with_moves(bars, series).withColumn(f"atr_{rows}", atr)


def with_on_balance_volume(
    bars: DataFrame, series: Series = DAILY, start: str | None = None
) -> DataFrame:
    """Add ``obv``, the running total of the signed volume; null on a series' first row."""
    bars_with_obv = with_moves(bars, series).withColumn(
        "obv", series.running_sum("signed_volume")
    )
    if start is None:
        return bars_with_obv
    return bars_with_obv.withColumn(
        "obv", expr(f"coalesce({start}.obv + obv, {start}.obv, obv)")
    )


def with_ema(
    bars: DataFrame, span: int = EMA_SPAN, series: Series = DAILY
) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of the close over the full history."""
    return with_exponential_means(
        bars, {f"ema_{span}": ExponentialMean("close", span)}, series=series
    )


def with_macd(
    bars: DataFrame,
    fast_span: int = MACD_FAST,
    slow_span: int = MACD_SLOW,
    signal_span: int = MACD_SIGNAL,
    series: Series = DAILY,
    other_spans: tuple[int, ...] = (),
    start: str | None = None,
) -> DataFrame:
    """Add ``ema_<fast_span>``, ``ema_<slow_span>``, ``macd`` and ``macd_signal``.

    ``macd`` is the fast EMA minus the slow EMA, and ``macd_signal`` is the EMA of ``macd``. EMAs of
    the close for ``other_spans`` are added in the same pass.
    """

    def build_ema(name: str, value: str, span: int) -> tuple[str, ExponentialMean]:
        level = Level("close", "close_diff") if value == "close" else None
        if start is None:
            return name, ExponentialMean(value, span, level=level)
        seeded_value = f"coalesce(IF(position = 0, {start}.{name}, NULL), {value})"
        return name, ExponentialMean(
            seeded_value, span, _initial_row_count_sql(start), level
        )

    macd_line = f"ema_{fast_span} - ema_{slow_span}"
    return with_exponential_means(
        with_moves(bars, series),
        dict(
            build_ema(f"ema_{span}", "close", span)
            for span in (*other_spans, fast_span, slow_span)
        ),
        dict([build_ema("macd_signal", macd_line, signal_span)]),
        series=series,
        position="position",
    ).withColumn("macd", expr(macd_line))


def with_indicators(
    bars: DataFrame, series: Series = DAILY, start: str | None = None
) -> DataFrame:
    """Add all indicators and their intermediate columns. Spark prunes any that are not selected."""
    # Each sort buffers another copy of a task's rows. The EMAs need a sort by block, so do it while
    # the rows are still narrow and let all other windows reuse that order.
    bars, series = assign_blocks(bars, _BLOCK_ROWS, series)
    # Spark collapses adjacent independent windows into one pass over the series, so apply the
    # windows over the input columns first, then those over the columns from with_moves.
    return (
        bars.transform(with_moves, series=series)
        .transform(with_moving_averages, series=series)
        .transform(with_bollinger_bands, series=series)
        .transform(with_average_true_range, series=series)
        .transform(with_on_balance_volume, series=series, start=start)
        .transform(with_rsi, series=series)
        .transform(with_macd, series=series, other_spans=(EMA_SPAN,), start=start)
        .transform(with_volatility)
        .drop("_block", "_slot")
    )


def running_state(start: str | None = None) -> Column:
    """Return a struct of the cumulative ``row_count`` and stateful indicator values at each row."""
    row_count = f"bigint(position + {_initial_row_count_sql(start)}) AS row_count"
    return expr(f"struct({row_count}, {', '.join(_STATEFUL_INDICATORS)})")


def add_features(cleaned_bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Append the 19 volatility, trend, momentum, volume, lag and calendar features.

    All other columns pass through unchanged, even if their names collide with intermediate columns.
    """
    bars, restore_exprs = set_aside(cleaned_bars, series)
    bars = with_indicators(bars, series).withColumns(calendar_parts(series.time))
    return bars.selectExpr(*restore_exprs, *FEATURES)


def set_aside(
    cleaned_bars: DataFrame, series: Series = DAILY
) -> tuple[DataFrame, list[str]]:
    """Give pass-through columns temporary names to avoid collisions with indicator columns.

    Also returns the select expressions that restore the original columns, excluding any existing
    feature columns.
    """
    input_columns = [name for name in cleaned_bars.columns if name not in FEATURES]
    passthrough_columns = [
        name for name in input_columns if name not in (*series.row_key, *MEASURES)
    ]
    temp_names = {
        name: f"_aside_{index}" for index, name in enumerate(passthrough_columns)
    }
    restore_exprs = [
        f"`{temp_names.get(name, name)}` AS `{name}`" for name in input_columns
    ]
    return cleaned_bars.withColumnsRenamed(temp_names), restore_exprs


def _initial_row_count_sql(start: str | None) -> str:
    return "1" if start is None else f"coalesce({start}.row_count, 1)"
