"""A stop-and-reverse level that trails the close by a multiple of the average true range (ATR).

Each day's stop depends on the previous day's result, which window functions cannot express, so the
recurrence runs in Python as a grouped map over each symbol.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from barframe.functions.numbers import TOLERANCE
from barframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_STOPS_SCHEMA = (
    "symbol STRING, date DATE, is_long BOOLEAN, stop_price DOUBLE, is_reversal BOOLEAN"
)


def trailing_stops(features: DataFrame, atr_multiplier: float = 3) -> DataFrame:
    """Return ``side``, ``stop_price`` and ``is_reversal`` for each day with a non-null ``atr_14``.

    Each series starts long. The stop only moves towards the close, and a close beyond it reverses
    the position.
    """
    return (
        features.filter("atr_14 IS NOT NULL")
        .selectExpr("symbol", "date", "close", f"{atr_multiplier} * atr_14 AS distance")
        .groupBy("symbol")
        .applyInArrow(_compute_series_stops, _STOPS_SCHEMA)
        .selectExpr(
            "symbol",
            "date",
            "IF(is_long, 'long', 'short') AS side",
            "stop_price",
            "is_reversal",
        )
    )


def _compute_series_stops(days: pa.Table) -> pa.Table:
    days = days.sort_by("date")
    closes, distances = (
        days[name].to_numpy().tolist() for name in ("close", "distance")
    )
    is_long, stop = True, float("-inf")
    results = []
    for close, distance in zip(closes, distances):
        is_reversal = (stop - close if is_long else close - stop) > TOLERANCE
        if is_reversal:
            is_long = not is_long
            stop = close - distance if is_long else close + distance
        else:
            stop = (
                max(stop, close - distance) if is_long else min(stop, close + distance)
            )
        results.append((is_long, stop, is_reversal))
    return pa.table(
        [days["symbol"], days["date"], *map(pa.array, zip(*results))],
        names=["symbol", "date", "is_long", "stop_price", "is_reversal"],
    )
