"""Detection of volatility spikes: days whose price range is abnormally wide for their series.

All functions require a ``volatility_abs`` column. The threshold is the mean range plus ``num_std``
sample standard deviations, and only ranges above it count as spikes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barframe.functions.numbers import TOLERANCE, exceeds
from barframe.functions.windows import DAILY, Series

SPIKE_DEVIATIONS = 2

_MEAN_EXPR = "avg(volatility_abs)"
_STD_EXPR = "stddev_samp(volatility_abs)"


def compute_range_statistics(
    rows: DataFrame, num_std: float = SPIKE_DEVIATIONS, series: Series = DAILY
) -> DataFrame:
    """Return each series' row count, range mean and standard deviation, threshold and last date."""
    return rows.groupBy(*series.keys).agg(
        expr("count(*) AS row_count"),
        expr(f"{_MEAN_EXPR} AS range_mean"),
        expr(f"{_STD_EXPR} AS range_std"),
        expr(f"{_MEAN_EXPR} + {num_std} * {_STD_EXPR} AS threshold"),
        expr(f"max({series.time}) AS last_date"),
    )


def with_spike_flag(
    rows: DataFrame, num_std: float = SPIKE_DEVIATIONS, series: Series = DAILY
) -> DataFrame:
    """Add ``is_spike`` and the per-series ``range_mean``, ``range_std`` and ``threshold``.

    The statistics cover the whole series, so the flag has look-ahead bias and must not be used for
    forecasting; use :func:`with_trailing_spike_flag` instead.
    """
    return (
        rows.withColumns(
            {
                "range_mean": series.whole(_MEAN_EXPR),
                "range_std": series.whole(_STD_EXPR),
            }
        )
        .selectExpr("*", f"range_mean + {num_std} * range_std AS threshold")
        .withColumn("is_spike", exceeds("volatility_abs", "threshold"))
    )


def with_trailing_spike_flag(
    rows: DataFrame, num_std: float = SPIKE_DEVIATIONS, series: Series = DAILY
) -> DataFrame:
    """Add ``trailing_threshold``, computed from preceding rows only, and ``is_trailing_spike``."""
    threshold = series.before(_MEAN_EXPR) + num_std * series.before(_STD_EXPR)
    return rows.withColumn("trailing_threshold", threshold).withColumn(
        "is_trailing_spike", exceeds("volatility_abs", "trailing_threshold")
    )


def spike_days(
    rows: DataFrame, num_std: float = SPIKE_DEVIATIONS, series: Series = DAILY
) -> DataFrame:
    """Return each spike with its z-score and the number of days since the previous spike."""
    return (
        with_spike_flag(rows, num_std, series)
        .filter("is_spike")
        .withColumn("previous_spike", series.previous(series.time))
        .selectExpr(
            *series.row_key,
            "volatility_abs",
            "try_divide(volatility_abs - range_mean, range_std) AS z_score",
            f"datediff({series.time}, previous_spike) AS days_since_previous",
        )
    )


def compute_robust_thresholds(
    rows: DataFrame, num_std: float = SPIKE_DEVIATIONS, series: Series = DAILY
) -> DataFrame:
    """Compute each series' threshold by sigma clipping: remove spikes until none remain.

    Each iteration retains the smallest ranges, so cumulative statistics ordered by range give every
    candidate threshold. A single fold in descending order of range then evaluates any number of
    iterations without rescanning the table.
    """
    by_range = Series(series.keys, "volatility_abs")
    candidates = rows.withColumns(
        {
            "kept": by_range.so_far("count(*)"),
            "threshold": by_range.so_far(_MEAN_EXPR)
            + num_std * by_range.so_far(_STD_EXPR),
        }
    )
    sorted_candidates = candidates.groupBy(*series.keys).agg(
        expr(
            "sort_array(collect_list(struct(kept, volatility_abs, threshold)), false) AS ladder"
        )
    )
    # The largest retained range starts the next iteration. If that retains it too, it has converged.
    clipping_expr = f"""aggregate(
        ladder,
        named_struct('passes', 0, 'threshold', double('Infinity'), 'kept', bigint(NULL)),
        (state, day) -> IF(
            state.kept IS NOT NULL OR day.volatility_abs - state.threshold > {TOLERANCE},
            state,
            named_struct(
                'passes', state.passes + 1,
                'threshold', day.threshold,
                'kept', IF(day.volatility_abs - day.threshold > {TOLERANCE}, NULL, day.kept))))"""
    return (
        sorted_candidates.filter("size(ladder) >= 2")
        .selectExpr(*series.keys, "size(ladder) AS days", f"{clipping_expr} AS outcome")
        .selectExpr(
            *series.keys,
            "outcome.passes AS rounds",
            "outcome.threshold AS threshold",
            "outcome.kept AS kept_days",
            "days - outcome.kept AS spike_days",
        )
    )


def diff_spike_flags(
    before: DataFrame, after: DataFrame, series: Series = DAILY
) -> DataFrame:
    """Return the days flagged as a spike in exactly one of two versions of their series.

    ``revision`` is ``new`` for a day missing from ``before``, otherwise ``raised`` or ``withdrawn``.
    """
    columns = (*series.row_key, "volatility_abs")
    versions = (
        before.selectExpr(*columns, "false AS is_new")
        .unionByName(after.selectExpr(*columns, "true AS is_new"))
        .transform(with_spike_flag, series=series.split_by("is_new"))
    )
    return (
        versions.groupBy(*series.row_key)
        .agg(
            expr("max(volatility_abs) FILTER (WHERE is_new) AS volatility_abs"),
            expr("max(is_spike) FILTER (WHERE NOT is_new) AS was_spike"),
            expr("max(is_spike) FILTER (WHERE is_new) AS is_spike"),
            expr("max(threshold) FILTER (WHERE NOT is_new) AS old_threshold"),
            expr("max(threshold) FILTER (WHERE is_new) AS new_threshold"),
        )
        .withColumn("old_threshold", series.whole("max(old_threshold)"))
        .filter("coalesce(was_spike, false) != coalesce(is_spike, false)")
        .selectExpr(
            *series.row_key,
            """CASE WHEN was_spike IS NULL THEN 'new'
                    WHEN is_spike THEN 'raised'
                    ELSE 'withdrawn' END AS revision""",
            "volatility_abs",
            "old_threshold",
            "new_threshold",
        )
    )
