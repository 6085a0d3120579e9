"""Tests that fallback paths for oversized groups and dimension tables give the same results."""

from collections import Counter

import numpy as np
import pytest

from barframe.operators import comovement, shapes
from barframe.operators.graphs import connected_components
from barframe.operators.intraday import INTRADAY, bar_indicators
from barframe.operators.long_series import slice_widths
from barframe.operators.lookups import join_dimension
from barframe.operators.medians import aggregate_with_median
from barframe.queries import inputs
from barframe.schemas import OHLCV
from barframe.sources.tables import read_table
from tests.builders import table
from tests.comparison import assert_same_rows, run_reference_sql

pytestmark = pytest.mark.slow


def test_large_group_medians_are_exact(spark):
    rng = np.random.default_rng(3)
    groups = {
        "odd": rng.normal(size=30_001),
        "even": rng.exponential(size=30_000),
        "ties": rng.integers(3, size=9_000),
        "split": np.repeat([-5.0, 7.0], 4_000),
        "lumpy": np.append(np.zeros(5_000), rng.random(5_000)),
        None: [4.0, 1.0],
        **{
            f"size {size}": rng.normal(size=size)
            for size in (1, 2, 3, 4, 999, 1000, 2001)
        },
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    values_df = table(
        spark, [*rows, ("odd", None), ("nulls", None)], "key STRING, value DOUBLE"
    )
    medians_df = aggregate_with_median(
        values_df.repartition(7), ["key"], "value", max_gathered=10
    )
    medians = dict(medians_df.collect())
    assert medians.pop("nulls") is None
    assert medians == pytest.approx(
        {key: np.median(groups[key]) for key in groups}, rel=1e-15
    )


def max_partition_share(rows) -> float:
    partition_id_df = rows.selectExpr("*", "spark_partition_id() AS task")
    partition_sizes = Counter(row.task for row in partition_id_df.collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def test_salted_join_matches_broadcast_join_and_reduces_skew(rigid_spark):
    fact_df = rigid_spark.range(6000).selectExpr(
        "id", "IF(id < 3000, 7, nullif(id % 50, 1)) AS key"
    )
    dimension_df = rigid_spark.range(70).selectExpr("id + 5 AS key", "id * 10 AS value")
    salted_df = join_dimension(
        fact_df, dimension_df, ["key"], broadcast_rows=60, rows_per_salt=100
    )
    assert_same_rows(salted_df, join_dimension(fact_df, dimension_df, ["key"]))
    assert max_partition_share(salted_df) < 0.3


def test_long_intraday_series_is_distributed_across_partitions(rigid_spark):
    bars_df = rigid_spark.range(40_000).selectExpr(
        "id AS seq",
        "IF(id < 39000, 'LONG', 'SHORT') AS symbol",
        "timestamp_millis(id * 100) AS bar_time",
        *[f"double(id % 7 + 1) AS {name}" for name in OHLCV],
    )
    assert max_partition_share(bar_indicators(bars_df, block_rows=1000)) < 0.3


def test_slices_only_dense_days_of_long_series(spark):
    seconds_expr = (
        "CASE WHEN id < 1000 THEN id WHEN id < 1050 THEN 86400 + id ELSE id * 60 END"
    )
    bars_df = spark.range(1100).selectExpr(
        "IF(id < 1050, 'LONG', 'SHORT') AS symbol",
        f"timestamp_seconds({seconds_expr}) AS bar_time",
        f"({seconds_expr}) div 86400 AS _day",
    )
    widths_df = slice_widths(bars_df, INTRADAY, block_rows=100)
    assert sorted(widths_df.collect()) == [
        ("LONG", 0, 99_900_001),
        ("LONG", 1, 49_000_001),
    ]


def test_tiled_peer_correlations_match_reference(spark, odd_dir):
    returns_df = comovement.daily_returns(inputs.valid(spark, odd_dir))
    instruments_df = read_table(spark, odd_dir, "instruments")
    tiled_df = comovement.peer_correlations(
        returns_df, instruments_df, symbols_per_tile=2
    )
    assert_same_rows(tiled_df, run_reference_sql("peer_correlations", odd_dir))


@pytest.mark.parametrize("max_edges", [1000, 20])
def test_connected_components_handles_long_chains(spark, max_edges):
    chain = [(1, f"c{n:03}", f"c{n + 1:03}") for n in range(100)]
    star = [(1, "s99", f"s{n:02}") for n in range(30)]
    edges_df = table(
        spark, [*chain, *star, (2, "y", "x")], "island INT, a STRING, b STRING"
    )
    actual = dict(connected_components(edges_df, max_edges).collect())
    expected_by_prefix = {"c": "c000", "s": "s00", "x": "x", "y": "x"}
    assert len(actual) == 101 + 31 + 2
    assert all(
        component == expected_by_prefix[node[0]] for node, component in actual.items()
    )


@pytest.mark.parametrize("cell_size", [20, 10], ids=["two levels", "three levels"])
def test_shape_search_finds_nearest_neighbours_with_many_cells_and_duplicates(
    spark, cell_size
):
    walks = np.random.default_rng(5).normal(size=(3000, 30)).cumsum(axis=1)
    walks[:1000] = walks[0]
    points = (walks - walks.mean(axis=1, keepdims=True)) / walks.std(
        axis=1, ddof=1, keepdims=True
    )
    rows = [(str(n), point) for n, point in enumerate(points.tolist())]
    actual_pdf = shapes.find_similar_shapes(
        table(spark, rows, "symbol STRING, shape ARRAY<DOUBLE>"),
        shapes_per_cell=cell_size,
    ).toPandas()

    symbol_idx = actual_pdf.symbol.astype(int)
    neighbour_idx = actual_pdf.neighbour.astype(int)
    distances = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
    kth_distances = np.sort(distances, axis=1)[:, 5]
    assert (
        len(actual_pdf.drop_duplicates(["symbol", "neighbour"]))
        == len(actual_pdf)
        == 5 * len(points)
    )
    assert (symbol_idx != neighbour_idx).all()
    np.testing.assert_allclose(
        actual_pdf.distance, distances[symbol_idx, neighbour_idx], atol=1e-6
    )
    assert (actual_pdf.distance <= kth_distances[symbol_idx] + 1e-6)[
        symbol_idx >= 1000
    ].mean() >= 0.95
