"""As-of join of the latest daily features onto later rows, without look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnotnull, last

from barframe.operators.cleaning import filter_traded
from barframe.operators.lookups import MAX_BROADCAST_ROWS, join_dimension
from barframe.schemas import BAR_KEY
from barframe.sources.scratch import materialise


def with_latest_features(
    rows: DataFrame, features: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``feature_date`` and ``value_cols`` from the symbol's last traded day before ``date``.

    Gap-filled days are skipped because their prices are interpolated from later bars. The new
    columns are null if there is no earlier day. Only the distinct keys of ``rows`` go through the
    window sort, so it is unaffected by skew towards one symbol.
    """
    traded_features = filter_traded(features).selectExpr(
        *BAR_KEY, f"struct(date AS feature_date, {', '.join(value_cols)}) AS _known"
    )
    # Lookup keys sort before feature rows of the same date, so they only match earlier dates.
    as_of_window = Window.partitionBy("symbol").orderBy("date", isnotnull("_known"))
    latest_features = (
        traded_features.unionByName(
            rows.select(*BAR_KEY).distinct(), allowMissingColumns=True
        )
        .withColumn("_latest", last("_known", ignorenulls=True).over(as_of_window))
        .filter("_known IS NULL")
        .select(*BAR_KEY, "_latest.*")
    )
    broadcast_limit = MAX_BROADCAST_ROWS // max(1, len(value_cols))
    return join_dimension(
        rows, materialise(latest_features, "latest-features"), BAR_KEY, broadcast_limit
    )
