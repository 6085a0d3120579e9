"""Exponential moving averages (EMAs) computed from running sums.

An EMA of span ``s`` weights the value ``k`` rows back by ``r**k``, with ``r = (s-1)/(s+1)``, and
normalises by the sum of the weights. The usual recurrence depends on its own previous output,
which a window function cannot read. Scaling row ``j`` by ``r**-j`` turns it into a running sum,
but that scale factor overflows after a few thousand rows.

Each series is therefore split into blocks. The scale factor resets in each block, and the previous
block's final sum is carried over. Blocks are long enough that a value two blocks back has a weight
below 1e-30, far below double precision relative to the newer values.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.functions.windows import DAILY, BlockedSeries, Series

_MAX_SCALE_FACTOR = 1e100
_NEGLIGIBLE_WEIGHT = 1e-30


class Level(NamedTuple):
    """A value and its ``change`` from the previous row."""

    value: str
    change: str


class ExponentialMean(NamedTuple):
    """Specification of an EMA over ``value``, a non-null column name or SQL expression.

    To resume an earlier computation, set the series' first value to the EMA reached so far, and
    ``head_rows`` to an expression for the number of rows that EMA covers.

    If ``level`` is given, only the EMA's offset from the level is summed, using row-to-row changes.
    Rounding error then scales with the changes rather than the price, and is zero for a constant
    series.
    """

    value: str
    span: float
    head_rows: str = "1"
    level: Level | None = None

    @property
    def decay(self) -> float:
        """The per-row decay factor of the weights."""
        if self.span <= 1:
            raise ValueError(
                f"an exponential mean needs a span above 1, got {self.span}"
            )
        return (self.span - 1) / (self.span + 1)

    @property
    def memory_rows(self) -> int:
        """The number of rows after which a value's weight is negligible."""
        return math.ceil(math.log(_NEGLIGIBLE_WEIGHT, self.decay))

    @property
    def longest_block(self) -> int:
        """The maximum block size, in rows, that keeps the scale factor safe from overflow."""
        return math.floor(-math.log(_MAX_SCALE_FACTOR, self.decay))


def assign_blocks(
    rows: DataFrame,
    block_rows: int,
    series: Series = DAILY,
    position: str | None = None,
) -> tuple[DataFrame, BlockedSeries]:
    """Add ``_block`` and ``_slot``, and return the rows with a series ordered by those columns."""
    numbered_rows = rows.withColumn(
        "_row", F.expr(position) if position else series.position()
    )
    block_columns = {
        "_block": F.expr(f"_row div {block_rows}"),
        "_slot": F.expr(f"_row % {block_rows}"),
    }
    blocked_series = BlockedSeries(series.keys, series.time, block_rows=block_rows)
    return numbered_rows.withColumns(block_columns).drop("_row"), blocked_series


def with_exponential_means(
    rows: DataFrame,
    *layers: Mapping[str, ExponentialMean],
    series: Series = DAILY,
    position: str | None = None,
) -> DataFrame:
    """Add one column per named EMA. Each layer may reference columns from earlier layers.

    EMAs with similar spans share blocks and therefore a single sort. ``position`` may name an
    existing zero-based row index within each series, which saves a pass. A ``series`` returned by
    :func:`assign_blocks` keeps its blocks, whose size must be compatible with every span.
    """
    emas = [(name, ema) for layer in layers for name, ema in layer.items()]
    if isinstance(series, BlockedSeries):
        for name, ema in emas:
            if not ema.memory_rows <= series.block_rows <= ema.longest_block:
                raise ValueError(
                    f"blocks of {series.block_rows} rows do not suit {name}"
                )
        for layer in layers:
            rows = _with_ema_layer(rows, layer, series, series.block_rows)
        return rows

    block_rows = min(ema.longest_block for _, ema in emas)
    if any(ema.memory_rows > block_rows for _, ema in emas):
        for name, ema in emas:
            rows = with_exponential_means(
                rows, {name: ema}, series=series, position=position
            )
        return rows

    rows, blocked_series = assign_blocks(rows, block_rows, series, position)
    return with_exponential_means(rows, *layers, series=blocked_series).drop(
        "_block", "_slot"
    )


def _with_ema_layer(
    rows: DataFrame,
    layer: Mapping[str, ExponentialMean],
    series: Series,
    block_rows: int,
) -> DataFrame:
    # Both windows sort by keys, block and slot, so the second reuses the first one's sort order.
    keys = [f"`{key}`" for key in series.keys]
    by_series = f"PARTITION BY {', '.join(keys)}" if keys else ""
    by_block = f"PARTITION BY {', '.join([*keys, '_block'])}"
    block_window = f"{by_block} ORDER BY _slot ROWS UNBOUNDED PRECEDING"
    preceding_window = f"{by_series} ORDER BY _block, _slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    factor_exprs, sum_exprs, ema_exprs = {}, {}, {}
    for index, (name, ema) in enumerate(layer.items()):
        decay = f"{ema.decay!r}D"
        factor = f"_factor_{index}"
        running_sum = f"_sum_{index}"
        head_decay = f"pow({decay}, {ema.head_rows})"
        weight_correction = f"IF(_block = 0, {head_decay}, 0)"
        base, term = "0", f"({ema.value}) * {factor}"
        if ema.level:
            # A change shifts every earlier value's offset, so it takes their combined weight.
            base = ema.level.value
            term = f"{ema.level.change} * ({weight_correction} - {decay} * {factor}) / (1 - {decay})"
        first_term = f"(({ema.value}) - {base}) * (1 - {head_decay}) / (1 - {decay})"
        carry_out = (
            f"IF(_slot = {block_rows - 1}, {running_sum} / {factor} * {decay}, NULL)"
        )
        carry_in = f"coalesce(last({carry_out}, true) OVER ({preceding_window}), 0)"
        total_weight = f"({factor} - {weight_correction}) / (1 - {decay})"
        factor_exprs[factor] = f"pow({decay}, -_slot)"
        sum_exprs[running_sum] = (
            f"sum(IF(_block + _slot = 0, {first_term}, {term})) OVER ({block_window})"
        )
        ema_exprs[name] = f"{base} + ({running_sum} + {carry_in}) / ({total_weight})"
    for exprs in (factor_exprs, sum_exprs):
        rows = rows.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in exprs.items()]
        )
    ema_columns = {name: F.expr(expr) for name, expr in ema_exprs.items()}
    return rows.withColumns(ema_columns).drop(*factor_exprs, *sum_exprs)
