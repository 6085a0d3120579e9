"""Latest indicator values per symbol, with checkpoints for incremental updates.

The ``resume`` checkpoint holds the running ``state`` of a traded day some rows before the end of
the series. As long as no bar up to its ``settled_until`` date changes, the next update needs only
the rows from its ``date`` onwards. The checkpoint lags the end of the series to leave room for
rolling windows and for bars that arrive a few days late.
"""

from pyspark.sql import DataFrame

from barframe.functions.windows import DAILY
from barframe.operators import features
from barframe.schemas import BAR_KEY

LATEST_VALUE_COLUMNS = (
    "close",
    "ema_10",
    "macd",
    "macd_signal",
    "rsi_14",
    "bb_upper",
    "bb_lower",
    "atr_14",
    "obv",
)
UNSETTLED_BARS = 20


def latest_indicators(
    cleaned_bars: DataFrame, checkpoints: DataFrame | None = None
) -> DataFrame:
    """Return each symbol's last date, ``row_count``, :data:`LATEST_VALUE_COLUMNS` and ``resume``.

    A symbol with a ``resume`` in ``checkpoints`` must start at ``resume.date`` in ``cleaned_bars``.
    All other symbols must include their full history. Short series get no checkpoint.
    """
    start, previous_checkpoint = None, "NULL"
    if checkpoints is not None:
        cleaned_bars = cleaned_bars.join(
            checkpoints.select("symbol", "resume"), "symbol", "left"
        )
        start = "resume.state"
        previous_checkpoint = "resume"

    traded_count = "count_if(volume > 0)"
    checkpoint_lag = UNSETTLED_BARS + features.BAND_ROWS
    recent_bars = (
        cleaned_bars.withColumn(
            "later_bars", DAILY.whole(traded_count) - DAILY.so_far(traded_count)
        )
        .transform(features.with_on_balance_volume, start=start)
        .transform(features.with_macd, other_spans=(features.EMA_SPAN,), start=start)
        .filter(f"later_bars <= {checkpoint_lag}")
        .withColumn("state", features.running_state(start))
    )
    checkpoint_columns = {
        "last_date": DAILY.whole("max(date)"),
        "settled_until": DAILY.whole(
            _nth_last_traded_value_sql("date", UNSETTLED_BARS)
        ),
        "point": DAILY.whole(
            _nth_last_traded_value_sql("struct(date, state)", checkpoint_lag)
        ),
    }
    return (
        recent_bars.withColumns(checkpoint_columns)
        .transform(features.with_average_true_range)
        .transform(features.with_bollinger_bands)
        .transform(features.with_rsi)
        .filter("date = last_date")
        .selectExpr(
            *BAR_KEY,
            "state.row_count",
            *LATEST_VALUE_COLUMNS,
            f"IF(point IS NULL, {previous_checkpoint}, struct(settled_until, point.*)) AS resume",
        )
    )


def _nth_last_traded_value_sql(value_expr: str, offset: int) -> str:
    """Build a SQL aggregate selecting ``value_expr`` at ``offset`` traded days before the last."""
    return f"max(IF(volume > 0 AND later_bars = {offset}, {value_expr}, NULL))"
