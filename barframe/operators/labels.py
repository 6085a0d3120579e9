"""The next-day direction label and the training table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from barframe.functions.windows import DAILY, Series
from barframe.schemas import LABEL

_NEXT_CLOSE_COLUMN = "_close_of_next_row"


def with_next_close(rows: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add the next row's close as a temporary column that :func:`with_label` uses and drops.

    Call this before adding features to share their first sort while the rows are still narrow.
    Calling it afterwards makes each task sort and buffer the wide rows again. Repeated calls are
    no-ops.
    """
    if _NEXT_CLOSE_COLUMN in rows.columns:
        return rows
    return rows.withColumn(_NEXT_CLOSE_COLUMN, series.following("close"))


def with_label(
    rows: DataFrame, series: Series = DAILY, unknown: int | None = 0
) -> DataFrame:
    """Add ``target_up``: 1 if the series' next row closes strictly higher, else 0.

    The last row has no next row and gets ``unknown``. Pass ``None`` to leave it unlabelled.
    """
    label = coalesce(expr(f"bigint({_NEXT_CLOSE_COLUMN} > close)"), lit(unknown))
    return (
        with_next_close(rows, series).withColumn(LABEL, label).drop(_NEXT_CLOSE_COLUMN)
    )


def with_label_basis(rows: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``next_close`` and ``label_basis``: whether the next day is traded, filled or unknown."""
    return rows.withColumns(
        {
            "next_close": series.following("close"),
            "_next_volume": series.following("volume"),
        }
    ).selectExpr(
        "* EXCEPT (_next_volume)",
        """CASE WHEN next_close IS NULL THEN 'unknown'
                WHEN _next_volume = 0 THEN 'filled'
                ELSE 'traded' END AS label_basis""",
    )


def drop_rows_with_nulls(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return rows.dropna()


def training_set(
    features: DataFrame, series: Series = DAILY, unknown: int | None = 0
) -> DataFrame:
    """Label the feature table, then drop rows containing nulls.

    This removes warm-up rows and, if the table has an adjusted close, gap-filled days. Both still
    contribute to the features and labels of the remaining rows.
    """
    return drop_rows_with_nulls(with_label(features, series, unknown))
