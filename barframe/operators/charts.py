"""Data for the four standard charts, in long format for any plotting tool."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame


class ChartSeries(NamedTuple):
    """One chart series: a view column, optionally filtered by a boolean flag column."""

    column: str
    flag: str | None = None


class Chart(NamedTuple):
    """A chart definition: its source view and its series, keyed by name."""

    view: str
    lines: Mapping[str, ChartSeries]

    def points(self, view: DataFrame) -> DataFrame:
        """Unpivot the view to one row per point: ``series``, ``symbol``, ``date`` and ``value``."""
        required_cols = {name for line in self.lines.values() for name in line if name}
        missing_cols = sorted({"symbol", "date", *required_cols} - set(view.columns))
        if missing_cols:
            raise ValueError(
                f"view {self.view} lacks the columns {missing_cols} that its chart needs"
            )
        stack_args = ", ".join(
            f"'{name}', IF({line.flag or 'true'}, {line.column}, NULL)"
            for name, line in self.lines.items()
        )
        stack_expr = f"stack({len(self.lines)}, {stack_args}) AS (series, value)"
        return (
            view.selectExpr("symbol", "date", stack_expr)
            .filter("value IS NOT NULL")
            .selectExpr("series", "symbol", "date", "value")
        )


CHARTS = {
    "daily_price_trend": Chart(
        "daily_trend",
        {"close": ChartSeries("close"), "ma_close_30d": ChartSeries("ma_close_30d")},
    ),
    "volatility_spikes": Chart(
        "volatility_spikes",
        {
            "volatility_abs": ChartSeries("volatility_abs"),
            "spike": ChartSeries("volatility_abs", "is_spike"),
        },
    ),
    "weekly_volume": Chart("weekly_summary", {"volume_sum": ChartSeries("volume_sum")}),
    "rsi_zones": Chart("daily_trend", {"rsi_14": ChartSeries("rsi_14")}),
}
