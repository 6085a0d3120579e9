"""Incremental recomputation of each series, from the first day that new bars can affect.

That day is the series' cutoff (the ``cut`` column). Earlier rows are not recomputed; they provide
the warm-up rows for window functions and the initial state for running indicators.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barframe.functions.dates import calendar_parts
from barframe.functions.windows import DAILY
from barframe.operators.cleaning import filter_traded
from barframe.operators.features import (
    TREND_ROWS,
    running_state,
    set_aside,
    with_indicators,
)
from barframe.operators.labels import with_label
from barframe.operators.spikes import with_spike_flag
from barframe.schemas import BAR_KEY, FEATURES, LABEL, OHLCV

SAVED_LABEL = f"_{LABEL}"
# Stored with the features: the running state that cannot be derived from them, and the label.
HIDDEN_COLUMNS = ("_row_count", "_ema_26", SAVED_LABEL)
# Six weeks cover the longest window, as well as the full week and month containing a cutoff.
WARMUP_DAYS = TREND_ROWS // 5 * 7


def find_changed_days(
    existing: DataFrame, incoming: DataFrame, buckets: int
) -> DataFrame:
    """Return the keys of the ``incoming`` feed bars that no ``existing`` bar takes precedence over.

    Corrections and re-downloaded days are excluded so that they do not move a cutoff earlier.
    A replay of a stored bar still counts, because the refresh that wrote it may have failed.
    """
    earliest_dates = incoming.groupBy("symbol").agg(expr("min(date) AS cut"))
    existing_keys = filter_from_cutoff(existing, earliest_dates).selectExpr(
        *BAR_KEY, "feed_seq", "false AS is_new"
    )
    incoming_keys = incoming.selectExpr(*BAR_KEY, "feed_seq", "true AS is_new")
    is_first_arrival = "every(feed_seq IS NOT NULL) AND min(feed_seq) = min(feed_seq) FILTER (WHERE is_new)"
    return (
        existing_keys.unionByName(incoming_keys.repartition(buckets, "symbol"))
        .groupBy(*BAR_KEY)
        .agg(expr(f"{is_first_arrival} AS is_won"))
        .filter("is_won")
        .drop("is_won")
    )


def last_traded_days(clean: DataFrame, period: Column) -> DataFrame:
    """Return the ``date`` of each symbol's last traded day in each ``period``."""
    by_period = filter_traded(clean).groupBy("symbol", period)
    return by_period.agg(expr("max(date) AS date")).select(*BAR_KEY)


def find_first_mutable_date(bars: DataFrame) -> DataFrame:
    """Return a single row with the earliest ``date`` that upcoming deliveries are likely to need.

    Uses a percentile of the symbols' last dates, so it tracks the active series and is robust to a
    few mistyped dates or delisted symbols.
    """
    last_dates = bars.groupBy("symbol").agg(expr("max(date) AS date"))
    return last_dates.selectExpr(
        f"date_sub(percentile_approx(date, 0.9), {WARMUP_DAYS}) AS date"
    )


def find_cutoffs(traded_days: DataFrame, changed_days: DataFrame) -> DataFrame:
    """Return each changed symbol's cutoff: its last traded day before its earliest changed day.

    That day's label and the gap-filled days after it can change; earlier rows cannot. A symbol
    without such a day has no earlier rows either, so its cutoff is the earliest changed day.
    """
    earliest_dates = changed_days.groupBy("symbol").agg(expr("min(date) AS earliest"))
    return (
        traded_days.join(earliest_dates.hint("shuffle_hash"), "symbol", "right")
        .groupBy("symbol")
        .agg(
            expr(
                "coalesce(max(date) FILTER (WHERE date < earliest), min(earliest)) AS cut"
            )
        )
    )


def filter_from_cutoff(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Filter deduplicated rows to the symbols in ``cutoffs``, on or after their cutoff."""
    return rows.join(cutoffs, "symbol").filter("date >= cut").drop("cut")


def run_in(stored: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the stored rows in the warm-up period before each cutoff."""
    in_warmup = f"datediff(cut, date) BETWEEN 1 AND {WARMUP_DAYS}"
    return stored.join(cutoffs, "symbol").filter(in_warmup).drop("cut")


def find_changed_spike_flags(
    stored: DataFrame, new_days: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Return the spike view rows for ``new_days`` and for earlier days whose flag they change."""
    before_cutoff = stored.join(cutoffs, "symbol").filter("date < cut")
    all_days = before_cutoff.selectExpr(
        *BAR_KEY, "volatility_abs", "is_spike AS was_spike"
    ).unionByName(new_days.select(*BAR_KEY, "volatility_abs"), allowMissingColumns=True)
    return (
        with_spike_flag(all_days)
        .filter("NOT is_spike <=> was_spike")
        .select(*stored.columns)
    )


def build_incremental_features(
    clean: DataFrame, warmup: DataFrame | None = None
) -> DataFrame:
    """Build the feature table with :data:`HIDDEN_COLUMNS`, so that it can be resumed from any row.

    ``warmup`` is the :func:`run_in` of such a table; if given, ``clean`` must start at the cutoffs.
    Warm-up rows are included in the result, but only their prices, volumes and ranges are usable.
    """
    (bars, columns), start_col = set_aside(clean), None
    if warmup is not None:
        state_exprs = [
            "_row_count - 1 AS position",
            "_ema_26 AS ema_26",
            "_ema_26 + macd AS ema_12",
        ]
        states = warmup.selectExpr(*BAR_KEY, *OHLCV, *FEATURES, *state_exprs)
        states = states.select(*BAR_KEY, *OHLCV, running_state().alias("_state"))
        start_col = "_start"
        bars = states.unionByName(bars, allowMissingColumns=True)
        bars = bars.withColumn(start_col, DAILY.so_far("first(_state)"))
    return (
        with_indicators(with_label(bars), start=start_col)
        .withColumns(
            {**calendar_parts(), "_row_count": running_state(start_col)["row_count"]}
        )
        .selectExpr(
            *columns,
            *FEATURES,
            "_row_count",
            "ema_26 _ema_26",
            f"{LABEL} {SAVED_LABEL}",
        )
    )
