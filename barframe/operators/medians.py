"""Exact medians for groups that are too large for a single task.

Spark's ``median`` collects a group's distinct values and their counts in one aggregation buffer.
Clamping the values to bounds that contain the middle values preserves the median and collapses
everything out of bounds into two buffer entries. Quantile sketches iteratively narrow each group's
bounds until few enough values remain between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from barframe.operators.lookups import join_dimension
from barframe.sources.scratch import materialise

MAX_COLLECTED_VALUES = 100_000

_GRID_STEPS = 1000
# New bounds span the grid step containing the median, plus one step on each side to cover the
# sketch error of a quarter step. After rounding, they span at most this many steps.
_STEPS_KEPT = 5


def aggregate_with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    max_gathered: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Group by ``keys`` and return ``aggregates`` and the exact median, as ``median_<value_col>``.

    No task buffers more than about ``max_gathered`` values per group. Nulls are ignored, and the
    median of an even count is the mean of the two middle values.
    """
    rows = materialise(rows, "median-input")
    group_sizes = rows.groupBy(*keys).agg(count(value_col).alias("size"))
    max_in_bounds = group_sizes.agg(F.max("size")).first()[0] or 0

    bounded_df = rows.selectExpr(
        "*", "double('-Infinity') AS _low", "double('Infinity') AS _high"
    )
    while max_in_bounds > max_gathered:
        bounds = materialise(
            _narrow_median_bounds(bounded_df, keys, value_col), "median-brackets"
        )
        bounded_df = join_dimension(rows, bounds, keys)
        max_in_bounds = max_in_bounds * _STEPS_KEPT // _GRID_STEPS

    clamped = f"CASE WHEN {value_col} < _low THEN _low WHEN {value_col} > _high THEN _high ELSE {value_col} END"
    return bounded_df.groupBy(*keys).agg(
        *aggregates, expr(f"median({clamped}) AS median_{value_col}")
    )


def _narrow_median_bounds(
    bounded_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Narrow each group's current ``_low`` and ``_high`` bounds around its median."""
    in_bounds_value = (
        f"IF({value_col} > _low AND {value_col} < _high, {value_col}, NULL)"
    )
    fractions = ", ".join(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
    summaries = bounded_df.groupBy(*keys, "_low", "_high").agg(
        expr(f"count({value_col}) AS total"),
        expr(f"count_if({value_col} <= _low) AS below"),
        expr(f"count({in_bounds_value}) AS inside"),
        expr(
            f"percentile_approx({in_bounds_value}, array({fractions}), {4 * _GRID_STEPS}) AS grid"
        ),
    )
    # The middle ranks are (total + 1) div 2 and total div 2 + 1. Pad by one rank on each side, as
    # the sketch rounds to whole ranks. An out-of-range grid index keeps the current bound.
    low_step = (
        f"floor(try_divide((total + 1) div 2 - 1 - below, inside) * {_GRID_STEPS}) - 1"
    )
    high_step = f"ceil(try_divide(total div 2 + 2 - below, inside) * {_GRID_STEPS}) + 1"
    return summaries.selectExpr(
        *keys,
        f"coalesce(get(grid, int(greatest(-1, least({low_step}, {_GRID_STEPS})))), _low) AS _low",
        f"coalesce(get(grid, int(greatest(0, least({high_step}, {_GRID_STEPS + 1})))), _high)"
        " AS _high",
    )
