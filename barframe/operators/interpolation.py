"""Linear interpolation of null values within a series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from barframe.functions.windows import DAILY, Series
from barframe.schemas import PRICES


def interpolate(
    rows: DataFrame, columns: Sequence[str] = PRICES, series: Series = DAILY
) -> DataFrame:
    """Linearly interpolate the nulls in each column by row position, not by elapsed time.

    Columns are interpolated independently. Leading nulls stay null, and trailing nulls are
    forward-filled with the last value.
    """
    anchor_columns, filled_columns = {}, {}
    for index, name in enumerate(columns):
        point = (
            f"IF(`{name}` IS NULL, NULL, named_struct('x', _position, 'y', `{name}`))"
        )
        left, right = f"_left_{index}", f"_right_{index}"
        anchor_columns[left] = series.so_far(f"last({point}, true)")
        anchor_columns[right] = series.next_known(point)
        slope = f"try_divide({right}.y - {left}.y, {right}.x - {left}.x)"
        filled_columns[name] = expr(
            f"coalesce(`{name}`, {left}.y + {slope} * (_position - {left}.x), {left}.y)"
        )
    return (
        rows.withColumn("_position", series.position())
        .withColumns(anchor_columns)
        .withColumns(filled_columns)
        .drop("_position", *anchor_columns)
    )


def fill_kind(column: str, series: Series = DAILY) -> Column:
    """Classify how :func:`interpolate` treats each row: given, missing, carried or interpolated."""
    running_count = series.so_far(f"count({column})")
    return (
        when(isnotnull(column), "given")
        .when(running_count == 0, "missing")
        .when(running_count == series.whole(f"count({column})"), "carried")
        .otherwise("interpolated")
    )
