"""Table profiling: summary statistics, quantiles, correlations and distinct counts.

Each profile takes a single pass. Tasks compute small, mergeable partial aggregates before any
shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from barframe.operators.cleaning import has_key, with_trading_date
from barframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_MOMENTS_SCHEMA = "a INT, b INT, n BIGINT, mean_a DOUBLE, mean_b DOUBLE, aa DOUBLE, bb DOUBLE, ab DOUBLE"


def _unpivot_columns(
    rows: DataFrame, columns: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot to one row per ``value``, with its column's position in ``columns`` as ``index``."""
    pairs = ", ".join(f"{index}, double({name})" for index, name in enumerate(columns))
    return rows.selectExpr(
        *id_exprs, f"stack({len(columns)}, {pairs}) AS (index, value)"
    )


def _column_name_sql(columns: Sequence[str], index_col: str) -> str:
    return f"array({', '.join(map(repr, columns))})[{index_col}]"


def yearly_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row and null counts, min, max, mean and sample stddev per feature and year."""
    return (
        _unpivot_columns(rows, columns, "year(date) AS year")
        .groupBy("index", "year")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(*) - count(value) AS null_count"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean_value"),
            expr("stddev_samp(value) AS std_value"),
        )
        .selectExpr(
            f"{_column_name_sql(columns, 'index')} AS feature", "* EXCEPT (index)"
        )
    )


def quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Return an ``estimate`` per ``feature`` and ``pct``, with rank error at most 1 / accuracy."""
    fractions = ", ".join(str(pct / 100) for pct in percentiles)
    return (
        _unpivot_columns(rows, columns)
        .groupBy("index")
        .agg(
            expr("count(value) AS value_count"),
            expr(
                f"percentile_approx(value, array({fractions}), {accuracy}) AS estimates"
            ),
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            f"{_column_name_sql(columns, 'index')} AS feature",
            f"array({', '.join(map(str, percentiles))})[place] AS pct",
            "value_count",
            "estimate",
        )
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the pairwise Pearson correlations of ``columns``, which must not contain nulls.

    Each pair appears once, with ``feature_a <= feature_b``, so each column is also paired with
    itself. A constant column has null correlations.

    Hundreds of ``corr`` aggregates would exceed codegen limits, so each task computes its centred
    cross products by matrix multiplication and Spark merges the partial results by pair.
    """
    names = sorted(columns)
    num_cols = len(names)
    partial_moments = rows.selectExpr(
        *[f"double({name}) AS {name}" for name in names]
    ).mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    all_pairs = (
        rows.sparkSession.range(0, num_cols * num_cols, 1, 1)
        .selectExpr(
            f"int(id div {num_cols}) AS a", f"int(id % {num_cols}) AS b", "0L AS n"
        )
        .filter("a <= b")
    )
    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"offset_{side}": expr(f"mean_{side}")
        - try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    both_vary = " AND ".join(
        f"(sum({x}{x}) > 0 OR min(mean_{x}) < max(mean_{x}))" for x in "ab"
    )
    return (
        partial_moments.unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            expr("sum(n) AS row_count"),
            expr(f"{both_vary} AS both_vary"),
            expr("sum(aa + n * offset_a * offset_a) AS aa"),
            expr("sum(bb + n * offset_b * offset_b) AS bb"),
            expr("sum(ab + n * offset_a * offset_b) AS ab"),
        )
        .selectExpr(
            f"{_column_name_sql(names, 'a')} AS feature_a",
            f"{_column_name_sql(names, 'b')} AS feature_b",
            "row_count",
            "IF(both_vary, greatest(-1, least(1, ab / sqrt(aa) / sqrt(bb))), NULL) AS correlation",
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count, means and centred cross products, one row per column pair."""
    count, mean, comoments = 0, 0.0, 0.0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = np.stack([column.to_numpy() for column in batch.columns], axis=1)
        # Shift by the first row so that the mean of a constant column has no rounding error.
        batch_mean = values[0] + (values - values[0]).mean(axis=0)
        centred = values - batch_mean
        delta = batch_mean - mean
        weight = len(values) / (count + len(values))
        comoments = (
            comoments + centred.T @ centred + np.outer(delta, delta) * count * weight
        )
        count = count + len(values)
        mean = mean + delta * weight
    if count:
        a, b = np.array(np.triu_indices(len(mean)), dtype=np.int32)
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": np.full(len(a), count, dtype=np.int64),
                "mean_a": mean[a],
                "mean_b": mean[b],
                "aa": comoments[a, a],
                "bb": comoments[b, b],
                "ab": comoments[a, b],
            }
        )


def estimate_distinct_counts(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per month, per year and for ``all``.

    The HyperLogLog standard error is ``1.04 / sqrt(2 ** precision)``. Sketches are built once per
    month. Longer periods merge the symbol sketches and sum the bar estimates, since each bar
    belongs to exactly one month.
    """
    monthly_sketches = (
        with_trading_date(raw)
        .filter(has_key())
        .groupBy(expr("trunc(date, 'month') AS month"))
        .agg(
            expr("count(*) AS rows"),
            # Hash first, because the sketch would ignore an empty-string symbol.
            expr(f"hll_sketch_agg(xxhash64(symbol), {precision}) AS symbols"),
            expr(f"hll_sketch_agg(xxhash64(symbol, date), {precision}) AS bars"),
        )
    )
    period_labels = "array(left(string(month), 7), left(string(month), 4), 'all')"
    return (
        monthly_sketches.selectExpr("*", f"explode({period_labels}) AS period_label")
        .groupBy("period_label")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(symbols)) AS symbol_estimate"),
            expr("sum(hll_sketch_estimate(bars)) AS bar_estimate"),
        )
    )
