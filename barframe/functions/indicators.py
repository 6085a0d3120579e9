"""Row-level expressions for technical indicators."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from barframe.functions.numbers import exceeds, falls_below

# Standard RSI thresholds.
OVERSOLD = 30
OVERBOUGHT = 70


def price_range(high: str = "high", low: str = "low") -> Column:
    """Return high minus low, which is negative for an inverted bar."""
    return expr(f"({high}) - ({low})")


def relative_range(high: str = "high", low: str = "low") -> Column:
    """Return the bar's range as a fraction of its low, or null if the low is 0."""
    return expr(f"try_divide(({high}) - ({low}), {low})")


def true_range(previous_close: str, high: str = "high", low: str = "low") -> Column:
    """Return the range including any gap from the previous close, or high - low if that is null."""
    high = f"({high})"
    low = f"({low})"
    previous_close = f"({previous_close})"
    return expr(
        f"greatest({high} - {low}, abs({high} - {previous_close}), abs({low} - {previous_close}))"
    )


def gain(change: str) -> Column:
    """Return the change if it is positive, otherwise 0. Nulls are preserved."""
    return expr(f"CASE WHEN ({change}) <= 0 THEN 0 ELSE {change} END")


def loss(change: str) -> Column:
    """Return the absolute change if it is negative, otherwise 0. Nulls are preserved."""
    return gain(f"-({change})")


def relative_strength_index(mean_gain: str, mean_loss: str) -> Column:
    """Return the RSI, gains as a percentage of gains plus losses, or null if both are 0."""
    return expr(f"100 * try_divide({mean_gain}, ({mean_gain}) + ({mean_loss}))")


def rsi_zone(
    rsi: str, oversold: float = OVERSOLD, overbought: float = OVERBOUGHT
) -> Column:
    """Classify the RSI as ``overbought``, ``oversold`` or ``neutral`` (thresholds included)."""
    return (
        when(exceeds(rsi, overbought), "overbought")
        .when(falls_below(rsi, oversold), "oversold")
        .otherwise("neutral")
    )


def signed_volume(change: str, volume: str = "volume") -> Column:
    """Return the volume with the sign of the price change, or 0 if the price is unchanged."""
    return expr(f"signum({change}) * ({volume}) + 0")
