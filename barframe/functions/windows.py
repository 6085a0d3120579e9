"""Window expressions over a table of time series."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

_LONG_FRAME_ROWS = 40


@dataclass(frozen=True)
class Series:
    """Window specification for time series partitioned by ``keys`` and ordered by ``time``.

    Frames count rows, not calendar days. All windows of one ``Series`` share the same partitioning
    and ordering, so Spark evaluates any number of them with one shuffle and one sort.

    Each series is processed by a single task. This is safe for daily bars, which are limited to
    261 rows a year regardless of how often they were delivered. Unbounded series should go through
    :mod:`barframe.operators.long_series` first.
    """

    keys: tuple[str, ...] = ("symbol",)
    time: str = "date"

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, self.time)

    def split_by(self, *columns: str) -> "Series":
        """Return a ``Series`` that is also partitioned by ``columns``."""
        return Series((*self.keys, *columns), self.time)

    def ordered(self, function: str) -> Column:
        """Apply a ranking or offset function, such as ``lag(close)``, over the series."""
        return expr(f"{function} {self._over()}")

    def whole(self, aggregate: str) -> Column:
        """Aggregate over the entire series, including following rows."""
        return self.between(aggregate, "UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")

    def so_far(self, aggregate: str) -> Column:
        """Aggregate over the current row and all preceding rows."""
        return self.between(aggregate, "UNBOUNDED PRECEDING", "CURRENT ROW")

    def before(self, aggregate: str) -> Column:
        """Aggregate over all preceding rows, excluding the current row."""
        return self.between(aggregate, "UNBOUNDED PRECEDING", "1 PRECEDING")

    def between(self, aggregate: str, start: str, end: str) -> Column:
        """Aggregate over the rows between two SQL frame bounds."""
        return expr(f"{aggregate} {self._over(f'ROWS BETWEEN {start} AND {end}')}")

    def position(self) -> Column:
        """Return the zero-based row number within the series."""
        return expr(f"row_number() {self._over()} - 1")

    def previous(self, value: str, rows: int = 1) -> Column:
        """Return the value ``rows`` rows earlier, or null at the start of the series."""
        return self.ordered(f"lag({value}, {rows})")

    def following(self, value: str, rows: int = 1) -> Column:
        """Return the value ``rows`` rows later, or null at the end of the series."""
        return self.ordered(f"lead({value}, {rows})")

    def next_known(self, value: str) -> Column:
        """Return the next non-null value after the current row.

        ``lead`` finds it in linear time, whereas ``first`` over the following rows would rescan
        the rest of the series for every row.
        """
        return self.ordered(f"lead({value}) IGNORE NULLS")

    def change(self, value: str) -> Column:
        """Return the difference from the previous row's value."""
        return expr(f"({value}) - lag({value}) {self._over()}")

    def running_sum(self, value: str) -> Column:
        """Return the cumulative sum. A null value yields null and is skipped in later sums."""
        total = f"sum({value}) {self._over('ROWS UNBOUNDED PRECEDING')}"
        return expr(f"CASE WHEN ({value}) IS NOT NULL THEN {total} END")

    def rolling_mean(self, value: str, rows: int) -> Column:
        """Return the mean of the last ``rows`` values, or null if any are missing.

        Spark recomputes a sliding frame for every row, so a long frame is built from the partial
        sums of a shorter one.
        """
        chunk_size = 1
        if rows > _LONG_FRAME_ROWS:
            chunk_size = max(
                size for size in range(1, math.isqrt(rows) + 1) if rows % size == 0
            )
        if chunk_size == 1:
            return expr(self._rolling("avg", value, rows))
        chunk_sum = self._rolling("sum", value, chunk_size)
        partial_sums = [
            f"lag({chunk_sum}, {offset}) {self._over()}"
            for offset in range(0, rows, chunk_size)
        ]
        return expr(f"({' + '.join(partial_sums)}) / {rows}")

    def rolling_std(self, value: str, rows: int) -> Column:
        """Return the sample stddev of the last ``rows`` values, or null if any are missing."""
        return expr(self._rolling("stddev_samp", value, rows))

    def _rolling(self, function: str, value: str, rows: int) -> str:
        if rows < 1:
            raise ValueError(f"a rolling window needs at least one row, got {rows}")
        over = self._over(f"ROWS {rows - 1} PRECEDING")
        return f"CASE WHEN count({value}) {over} = {rows} THEN {function}({value}) {over} END"

    def _over(self, frame: str = "") -> str:
        keys = ", ".join(f"`{key}`" for key in self.keys)
        partition_clause = f"PARTITION BY {keys}" if keys else ""
        return f"OVER ({partition_clause} ORDER BY {self._order()} {frame})"

    def _order(self) -> str:
        return f"`{self.time}`"


@dataclass(frozen=True, kw_only=True)
class BlockedSeries(Series):
    """Series ordered by ``_block`` (``block_rows`` rows each), then by ``_slot`` within the block.

    This is equivalent to time order, but Spark cannot infer that. Ordering by these two columns
    lets the windows share a sort with per-block windows.
    """

    block_rows: int

    def _order(self) -> str:
        return "_block, _slot"


DAILY = Series()
