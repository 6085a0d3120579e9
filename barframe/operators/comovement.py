"""Co-movement analysis: benchmark betas, peer correlations and groups of correlated symbols."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from barframe.functions.dates import business_day_number, is_business_day
from barframe.functions.windows import DAILY
from barframe.operators.graphs import connected_components
from barframe.shipping import register_pickle_by_value
from barframe.sources.scratch import materialise

register_pickle_by_value(__name__)

SYMBOLS_PER_TILE = 200

_CORRELATIONS_SCHEMA = "symbol_a STRING, symbol_b STRING, peer_group_id BIGINT, common_days BIGINT, correlation DOUBLE"
# A variance below this fraction of its sum of squares has lost too much precision to cancellation.
_MIN_RELIABLE_VARIANCE = 1e-4


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``return`` between consecutive business days that both traded at a positive close.

    Gap-filled days have no return, so valid bars and clean bars give the same result.
    """
    return (
        bars.where(is_business_day() & expr("volume > 0 AND close > 0"))
        .withColumn("day", business_day_number())
        .withColumns(
            {"previous": DAILY.previous("close"), "days_since": DAILY.change("day")}
        )
        .where("days_since = 1")
        .selectExpr("symbol", "date", "close / previous - 1 AS return")
    )


def benchmark_betas(
    returns: DataFrame, benchmark: str, min_pairs: int = 30
) -> DataFrame:
    """Compute the yearly beta and correlation of every other symbol against the benchmark."""
    is_benchmark = col("symbol") == benchmark
    # Safe to broadcast: the benchmark has at most one return per business day.
    benchmark_returns = broadcast(
        returns.where(is_benchmark).selectExpr("date", "return AS market")
    )
    moments = (
        returns.where(~is_benchmark)
        .join(benchmark_returns, "date")
        .groupBy("symbol", expr("year(date) AS year"))
        .agg(
            expr("count(*) AS pair_count"),
            expr("covar_pop(return, market) AS covariance"),
            expr(
                "IF(min(market) < max(market), var_pop(market), NULL) AS market_variance"
            ),
            expr(
                "IF(min(return) < max(return), var_pop(return), NULL) AS own_variance"
            ),
        )
    )
    return moments.where(f"pair_count >= {min_pairs}").selectExpr(
        "symbol",
        "year",
        "pair_count",
        "try_divide(covariance, market_variance) AS beta",
        "try_divide(covariance, sqrt(market_variance * own_variance)) AS correlation",
    )


def peer_correlations(
    returns: DataFrame,
    instruments: DataFrame,
    min_days: int = 60,
    symbols_per_tile: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Correlate each pair of peers over their common days, requiring at least ``min_days``.

    A self-join on group and date would produce a row per pair and day. Instead, each task receives
    a group's series and computes all correlations with a few matrix products. Groups larger than
    ``symbols_per_tile`` are split into tiles, with one task per pair of tiles.
    """
    members = instruments.select("symbol", "peer_group_id").dropna()
    tile_counts = members.groupBy("peer_group_id").agg(
        expr(f"int(ceil(count(*) / {symbols_per_tile})) AS tiles")
    )
    tile_assignments = members.join(tile_counts, "peer_group_id").selectExpr(
        "*", "int(pmod(xxhash64(symbol), tiles)) AS tile"
    )
    return (
        returns.groupBy("symbol")
        .agg(expr("collect_list(struct(unix_date(date) AS day, return)) AS returns"))
        .join(tile_assignments, "symbol")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS partner")
        .selectExpr(
            "*",
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
        )
        .groupBy("peer_group_id", "low_tile", "high_tile")
        .applyInArrow(
            lambda series: _correlate_tiles(series, min_days), _CORRELATIONS_SCHEMA
        )
    )


def comovement_groups(
    symbols: DataFrame, correlations: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Group symbols by connected component, linking peers that reach ``min_correlation``.

    Each group is labelled with its lexicographically smallest symbol. A symbol with no edges forms
    its own group.
    """
    edges = materialise(
        correlations.where(f"correlation >= {min_correlation}").selectExpr(
            "peer_group_id AS island", "symbol_a AS a", "symbol_b AS b"
        ),
        "peer-links",
    )
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(expr("count(*) AS size"))
    node_stats = components.join(component_sizes, "component").join(degrees, "node")
    return (
        symbols.select("symbol")
        .distinct()
        .join(node_stats.withColumnRenamed("node", "symbol"), "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(component, symbol) AS group_symbol",
            "coalesce(size, 1) AS group_size",
            "coalesce(count, 0) AS link_count",
        )
    )


def _correlate_tiles(series: pa.Table, min_days: int) -> pa.Table:
    """Compute pairwise correlations within a single tile or between two tiles."""
    series = series.sort_by("symbol")
    values, observed = _to_returns_matrix(series["returns"].combine_chunks())
    overlap_counts = observed @ observed.T
    pair_mask = np.triu(overlap_counts >= min_days, 1)
    if series["low_tile"][0] != series["high_tile"][0]:
        tile_ids = series["tile"].to_numpy()
        pair_mask &= tile_ids[:, None] != tile_ids
    a, b = np.nonzero(pair_mask)

    common_days = overlap_counts[a, b]
    sums = values @ observed.T
    sum_squares = values**2 @ observed.T
    centred_sum_squares = sum_squares - sums**2 / np.maximum(overlap_counts, 1)
    is_reliable = centred_sum_squares > _MIN_RELIABLE_VARIANCE * sum_squares
    with np.errstate(divide="ignore", invalid="ignore"):
        comoment = (values @ values.T)[a, b] - sums[a, b] * sums[b, a] / common_days
        correlation = comoment / np.sqrt(
            centred_sum_squares[a, b] * centred_sum_squares[b, a]
        )
    for pair_index in np.flatnonzero(~(is_reliable[a, b] & is_reliable[b, a])):
        row_indices = [a[pair_index], b[pair_index]]
        pair_returns = values[row_indices][:, observed[row_indices].all(axis=0)]
        correlation[pair_index] = (
            np.corrcoef(pair_returns)[0, 1]
            if np.ptp(pair_returns, axis=1).all()
            else np.nan
        )

    return pa.table(
        {
            "symbol_a": series["symbol"].take(a),
            "symbol_b": series["symbol"].take(b),
            "peer_group_id": series["peer_group_id"].take(a),
            "common_days": common_days.astype(np.int64),
            "correlation": pa.array(correlation.clip(-1, 1), from_pandas=True),
        }
    )


def _to_returns_matrix(returns: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Build a zero-filled series-by-day matrix of returns and a 0/1 mask of observed values."""
    observations = returns.flatten()
    row_indices = np.repeat(np.arange(len(returns)), returns.value_lengths().to_numpy())
    days, column_indices = np.unique(
        observations.field("day").to_numpy(), return_inverse=True
    )
    values, observed = np.zeros((2, len(returns), len(days)))
    values[row_indices, column_indices] = observations.field("return").to_numpy()
    observed[row_indices, column_indices] = 1
    return values, observed
