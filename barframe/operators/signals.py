"""Signal events derived from the indicators, and their forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barframe.functions.indicators import OVERBOUGHT, OVERSOLD
from barframe.functions.numbers import TOLERANCE
from barframe.functions.windows import DAILY, Series
from barframe.operators.medians import aggregate_with_median

# A signal's condition is true when its first operand exceeds its second.
SIGNALS = {
    "trend_up": ("close", "ma_close_30d"),
    "trend_down": ("ma_close_30d", "close"),
    "macd_up": ("macd", "macd_signal"),
    "macd_down": ("macd_signal", "macd"),
    "band_high": ("close", "bb_upper"),
    "band_low": ("bb_lower", "close"),
    "overbought": ("rsi_14", OVERBOUGHT),
    "oversold": (OVERSOLD, "rsi_14"),
}
HORIZONS = (1, 5, 20)


def signal_events(features: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return one row per feature row and ``signal_name`` whose condition becomes true on it.

    The condition must be false, not null, on the previous row, so the end of an indicator's
    warm-up does not trigger an event.
    """
    flags = {
        f"_{name}": expr(f"{left} - {right} > {TOLERANCE}")
        for name, (left, right) in SIGNALS.items()
    }
    previous_flags = {f"_was{name}": series.previous(name) for name in flags}
    triggered = ", ".join(
        f"IF(_{name} AND NOT _was_{name}, '{name}', NULL)" for name in SIGNALS
    )
    return (
        features.withColumns(flags)
        .withColumns(previous_flags)
        .selectExpr("*", f"explode(array({triggered})) AS signal_name")
        .filter("signal_name IS NOT NULL")
        .drop(*flags, *previous_flags)
    )


def signal_outcomes(
    features: DataFrame, horizons: Sequence[int] = HORIZONS, series: Series = DAILY
) -> DataFrame:
    """Compute the count, mean and exact median of forward returns per signal and horizon.

    Events are pooled across all series.
    """
    stack_args = ", ".join(f"{horizon}, close_after_{horizon}" for horizon in horizons)
    forward_returns = (
        features.withColumns(
            {
                f"close_after_{horizon}": series.following("close", horizon)
                for horizon in horizons
            }
        )
        .transform(signal_events, series)
        .selectExpr(
            "signal_name",
            "close",
            f"stack({len(horizons)}, {stack_args}) AS (horizon, later)",
        )
        .filter("close > 0 AND later IS NOT NULL")
        .selectExpr("signal_name", "horizon", "try_divide(later, close) - 1 AS return")
    )
    return aggregate_with_median(
        forward_returns,
        ("signal_name", "horizon"),
        "return",
        expr("count(*) AS signal_count"),
        expr(f"count_if(return > {TOLERANCE}) AS up_count"),
        expr("avg(return) AS mean_return"),
    )
