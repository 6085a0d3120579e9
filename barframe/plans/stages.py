"""Pipeline stages. Each reads the saved output of its upstream stage and overwrites its own.

The clean, feature and training stages are bucketed by symbol to avoid shuffles after cleaning.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    lit,
    map_contains_key,
    when,
)

from barframe.concurrency import map_concurrently
from barframe.functions.numbers import parse_decimal
from barframe.operators import tails
from barframe.operators.charts import CHARTS
from barframe.operators.cleaning import (
    clean_bars,
    clean_deduplicated_bars,
    first_bars,
    deduplicate_feed_bars,
    merge_feed,
    repartition_by_series,
    with_trading_date,
)
from barframe.operators.views import VIEWS
from barframe.plans.warehouse import Warehouse
from barframe.schemas import BAR_COLUMNS, LABEL
from barframe.sources.csv_files import LINE_ORDER, parse_files, refused_files

logger = logging.getLogger(__name__)

# Hidden completeness flag: true, or null if an extra column in the row's source has no value.
_HAS_EXTRAS = "_has_extras"


def save_raw(warehouse: Warehouse, source: DataFrame) -> None:
    """Save the history from a table of bars with a ``seq``, or from a table of CSV files.

    Files that yield no bars are listed in a separate report with their rejection reason.
    """
    if "content" not in source.columns:
        warehouse.raw.overwrite(source)
        return
    writes = [
        lambda: report_rejected_files(source, warehouse.refused_files_path),
        lambda: warehouse.raw.overwrite(parse_files(source)),
    ]
    map_concurrently(warehouse.spark, lambda write: write(), writes)


def report_rejected_files(files: DataFrame, path: str) -> None:
    """Write a report of the files that yield no bars, and log a warning if there are any."""
    observation = Observation()
    report = refused_files(files).observe(observation, expr("count(*) AS files"))
    report.write.mode("overwrite").parquet(path)
    if rejected_count := observation.get.get("files"):
        logger.warning("%d files gave no bars; see %s", rejected_count, path)


def read_deduplicated_raw_bars(warehouse: Warehouse) -> DataFrame:
    """Return the first arrival per symbol and day across the history and all deliveries."""
    history = warehouse.raw.history()
    order_cols = ("seq",) if "seq" in history.columns else LINE_ORDER
    deduplicated = first_bars(
        _normalize_raw_rows(warehouse, history, order_cols), order_cols
    )
    if delivery_names := warehouse.raw.delivery_names():
        feed = deduplicate_feed(warehouse, warehouse.raw.deliveries(delivery_names))
        return merge_feed(deduplicated, feed, warehouse.buckets)
    deduplicated = deduplicated.selectExpr("*", "bigint(NULL) AS feed_seq")
    return repartition_by_series(deduplicated, warehouse.buckets)


def deduplicate_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Deduplicate feed rows, keeping the first arrival per symbol and day."""
    return deduplicate_feed_bars(_normalize_raw_rows(warehouse, feed, ["seq"]))


def save_clean(warehouse: Warehouse, raw: DataFrame | None = None) -> None:
    """Clean the raw stage, or an externally stored table of ``raw`` bars, and save the result."""
    options = warehouse.options
    raw_stage = warehouse.raw
    if raw is not None:
        clean = clean_bars(
            raw, partitions=warehouse.buckets, time_zone=options.time_zone
        )
        warehouse.clean.overwrite(clean)
    elif options.refreshable:
        bar_dates = with_trading_date(raw_stage.history(), time_zone=options.time_zone)
        bar_dates = bar_dates.select("symbol", "date")
        if delivery_names := raw_stage.delivery_names():
            feed = with_trading_date(
                raw_stage.deliveries(delivery_names), time_zone=options.time_zone
            )
            bar_dates = bar_dates.union(feed.select("symbol", "date"))
        warehouse.periods.start_at(tails.find_first_mutable_date(bar_dates))
        raw_stage.first_bars.overwrite(read_deduplicated_raw_bars(warehouse))
        warehouse.clean.overwrite(
            clean_deduplicated_bars(raw_stage.first_bars.read(with_hidden=True))
        )
        last_traded = tails.last_traded_days(
            warehouse.clean.read(), warehouse.periods.of()
        )
        raw_stage.last_traded.overwrite(last_traded)
    else:
        warehouse.clean.overwrite(
            clean_deduplicated_bars(read_deduplicated_raw_bars(warehouse))
        )


def save_features(warehouse: Warehouse) -> None:
    """Compute features from the clean stage and save them."""
    warehouse.features.overwrite(
        tails.build_incremental_features(warehouse.clean.read(with_hidden=True))
    )


def save_views(warehouse: Warehouse, names: Iterable[str] = VIEWS) -> None:
    """Publish the views of the feature stage as CSV."""
    features = warehouse.features.read()

    def save_view(name: str) -> None:
        warehouse.views[name].overwrite(VIEWS[name](features))

    map_concurrently(warehouse.spark, save_view, names)


def save_charts(warehouse: Warehouse, names: Iterable[str] = CHARTS) -> None:
    """Save each chart's data points, derived from the published views."""

    def save_chart(name: str) -> None:
        chart = CHARTS[name]
        warehouse.charts[name].overwrite(
            chart.points(warehouse.views[chart.view].read())
        )

    map_concurrently(warehouse.spark, save_chart, names)


def save_training(warehouse: Warehouse) -> None:
    """Save the complete rows of the feature stage, with their labels, as the training set."""
    features = warehouse.features.read(with_hidden=True)
    warehouse.training.overwrite(select_training_rows(warehouse, features))


def select_training_rows(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Return the complete, labelled rows of ``features``, which must include the hidden columns."""
    labelled = features.withColumnRenamed(tails.SAVED_LABEL, LABEL).drop(
        *tails.HIDDEN_COLUMNS
    )
    required_cols = [
        name for name in labelled.columns if name not in warehouse.options.extra_columns
    ]
    return labelled.dropna(subset=required_cols).drop(_HAS_EXTRAS)


def save_export(warehouse: Warehouse) -> None:
    """Export the training stage as CSV."""
    warehouse.export.overwrite(warehouse.training.read())


def _normalize_raw_rows(
    warehouse: Warehouse, raw: DataFrame, order_cols: Iterable[str]
) -> DataFrame:
    """Select the order, bar and configured extra columns, and assign each row its trading date."""
    extra_cols, completeness_checks = {}, []
    for name, sql_type in warehouse.options.extra_columns.items():
        value, is_in_source = lit(None), lit(False)
        if name in raw.columns:
            value, is_in_source = col(f"`{name}`"), lit(True)
        elif "extras" in raw.columns:
            text_expr = f"nullif(try_element_at(extras, {name!r}), '')"
            value = (
                parse_decimal(text_expr)
                if sql_type.upper() == "DOUBLE"
                else expr(text_expr)
            )
            is_in_source = map_contains_key("extras", name).eqNullSafe(True)
        extra_cols[name] = value.try_cast(sql_type)
        completeness_checks.append(extra_cols[name].isNotNull() | ~is_in_source)
    if extra_cols:
        extra_cols[_HAS_EXTRAS] = when(array_min(array(*completeness_checks)), True)
    bar_cols = [name for name in BAR_COLUMNS if name in raw.columns]
    projected = raw.select(
        *order_cols,
        *bar_cols,
        *(value.alias(name) for name, value in extra_cols.items()),
    )
    return with_trading_date(projected, time_zone=warehouse.options.time_zone)
