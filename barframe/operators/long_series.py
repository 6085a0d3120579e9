"""Indicator computation for series that are too long for a single task.

A series that fits in one block is computed directly. A longer one is never shuffled to a single
partition: its rows are numbered using per-time-slice counts and split into fixed-size blocks. Each
block is computed independently, with warm-up rows that exceed the longest indicator lookback.
On-balance volume is cumulative, so its running total is carried across blocks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barframe.functions.dates import utc_date
from barframe.functions.windows import Series
from barframe.operators.features import LOOKBACK_ROWS, with_indicators, with_moves
from barframe.operators.lookups import join_dimension
from barframe.sources.scratch import materialise

BLOCK_ROWS = 25_000


def with_indicators_in_blocks(
    bars: DataFrame, series: Series, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``bar_no`` and the columns of :func:`barframe.operators.features.with_indicators`.

    ``bars`` is materialised, so it is evaluated only once.
    """
    dated_bars = materialise(bars, "bars").withColumn("_day", utc_date(series.time))
    widths = slice_widths(dated_bars, series, block_rows)
    if widths.isEmpty():
        return _compute_unblocked(dated_bars.drop("_day"), series)
    joined = join_dimension(
        dated_bars, materialise(widths, "slice-widths"), [*series.keys, "_day"]
    )
    short_series = joined.filter("_width IS NULL").drop("_day", "_width")
    sliced_bars = joined.filter("_width IS NOT NULL").selectExpr(
        "* EXCEPT (_day, _width)",
        f"struct(_day, unix_micros({series.time}) div _width) AS _slice",
    )
    numbered_bars = materialise(_with_bar_number(sliced_bars, series), "numbered-bars")
    return _compute_unblocked(short_series, series).unionByName(
        _compute_blocked(numbered_bars, series, block_rows)
    )


def slice_widths(dated_bars: DataFrame, series: Series, block_rows: int) -> DataFrame:
    """Return the time-slice ``_width`` in microseconds for each ``_day`` of each long series.

    A slice holds about one block of rows, so sparse days get one or two slices and only dense
    days are split further.
    """
    micros = f"unix_micros({series.time})"
    span = f"max({micros}) - min({micros}) + 1"
    return (
        dated_bars.groupBy(*series.keys, "_day")
        .agg(
            expr("count(*) AS _rows"),
            expr(f"ceil(({span}) / ceil(count(*) / {block_rows})) AS _width"),
        )
        .withColumn("_rows", Series(series.keys, "_day").whole("sum(_rows)"))
        .filter(f"_rows > {block_rows}")
        .drop("_rows")
    )


def _with_bar_number(sliced_bars: DataFrame, series: Series) -> DataFrame:
    """Add ``bar_no``, the 1-based row number within each series.

    Each window partition holds only one slice, or the per-slice row counts of one series.
    """
    slice_series = Series(series.keys, "_slice")
    offsets = (
        sliced_bars.groupBy(*slice_series.row_key)
        .count()
        .select(
            *slice_series.row_key, slice_series.before("sum(count)").alias("_earlier")
        )
    )
    return (
        sliced_bars.withColumn("_within", series.split_by("_slice").position())
        .join(offsets, list(slice_series.row_key))
        .withColumn("bar_no", expr("coalesce(_earlier, 0) + _within + 1"))
        .drop("_slice", "_earlier", "_within")
    )


def _compute_unblocked(bars: DataFrame, series: Series) -> DataFrame:
    return with_indicators(bars, series).withColumn(
        "bar_no", expr("bigint(position) + 1")
    )


def _compute_blocked(
    numbered_bars: DataFrame, series: Series, block_rows: int
) -> DataFrame:
    first_block = f"(bar_no - 1) div {block_rows}"
    last_block = f"(bar_no - 1 + {LOOKBACK_ROWS}) div {block_rows}"
    blocks = numbered_bars.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS _part"
    ).selectExpr("*", f"_part > {first_block} AS _is_run_in")
    block_series = Series((*series.keys, "_part"), "bar_no")

    # A block's OBV already includes its warm-up rows, so subtract them from the carried total.
    obv_offsets = (
        with_moves(blocks, block_series)
        .groupBy(*block_series.keys)
        .agg(
            expr("sum(signed_volume) FILTER (WHERE NOT _is_run_in) AS own"),
            expr("sum(signed_volume) FILTER (WHERE _is_run_in) AS run_in"),
        )
        .withColumn("earlier", Series(series.keys, "_part").before("sum(own)"))
        .selectExpr(
            *block_series.keys, "coalesce(earlier, 0) - coalesce(run_in, 0) AS _carried"
        )
    )
    return (
        with_indicators(blocks, block_series)
        .filter("NOT _is_run_in")
        .join(obv_offsets, list(block_series.keys))
        .withColumn("obv", expr("obv + _carried"))
        .drop("_part", "_is_run_in", "_carried")
    )
