"""Approximate nearest-neighbour search for symbols whose recent closes have a similar shape.

An all-pairs comparison does not scale, so the search uses an inverted file (IVF) index. A sample of
the shapes serves as cell centres, each shape is assigned to its nearest centre, and a query probes
only its nearest cells. The centres are indexed recursively, with as many levels as the data needs,
so no query has to scan all centres. The number of probes required depends on the data, so it is
calibrated on a sample first.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from barframe.functions.windows import DAILY
from barframe.operators.calendar import fill_calendar
from barframe.operators.lookups import MAX_BROADCAST_ROWS, join_dimension
from barframe.shipping import register_pickle_by_value
from barframe.sources.scratch import materialise

register_pickle_by_value(__name__)

SHAPES_PER_CELL = 256
TARGET_RECALL = 0.98

# Enough queries to estimate recall to within about half a percent.
_CALIBRATION_QUERIES = 400
_MIN_PROBES = 8
# These limits bound per-task memory usage.
_QUERIES_PER_TASK = 100_000
_DISTANCES_PER_BATCH = 4_000_000
# Shapes equal to this many decimals are deduplicated. Rounding changes a distance by under 1e-6.
_DECIMALS = 7
_MATCHES_SCHEMA = "shape_id STRING, found STRING, distance DOUBLE"


def price_shapes(valid_bars: DataFrame, days: int = 30) -> DataFrame:
    """Return each symbol's last ``days`` clean closes as z-scores, in the array ``shape``.

    Symbols with too few days or a constant close are excluded.
    """
    return (
        fill_calendar(valid_bars.select("symbol", "date", "close"), last_days=days)
        .withColumns(
            {
                "mean": DAILY.whole("avg(close)"),
                "std": DAILY.whole("stddev_samp(close)"),
            }
        )
        .groupBy("symbol")
        .agg(
            expr(
                "sort_array(collect_list(struct(date, try_divide(close - mean, std) AS score)))"
                ".score AS shape"
            ),
            expr(f"count(*) = {days} AND min(close) < max(close) AS has_shape"),
        )
        .filter("has_shape")
        .drop("has_shape")
    )


def find_similar_shapes(
    shapes: DataFrame,
    neighbours: int = 5,
    recall: float = TARGET_RECALL,
    shapes_per_cell: int = SHAPES_PER_CELL,
) -> DataFrame:
    """Return each symbol's nearest neighbours by Euclidean ``distance``, ranked by ``place``.

    Ranks start at 1. ``recall`` is the target fraction of true neighbours to find; a value of 1
    probes every cell.
    """
    rounded = f"transform(shape, score -> round(score, {_DECIMALS}))"
    symbol_shapes = materialise(
        shapes.selectExpr(
            "symbol", f"{rounded} AS shape", f"md5(string({rounded})) AS shape_id"
        ),
        "shapes",
    )
    # Each symbol also matches itself, so every step keeps one extra match.
    k = neighbours + 1
    distinct_shapes = materialise(
        _deduplicate_shapes(symbol_shapes, k), "distinct-shapes"
    )
    vectors = distinct_shapes.drop("symbols")
    index = _IvfIndex(vectors, shapes_per_cell)
    matches = (
        index.search(vectors, index.size, k, index.probes_for(recall, k))
        .join(distinct_shapes.selectExpr("shape_id AS found", "symbols"), "found")
        .selectExpr("shape_id", "distance", "explode(symbols) AS neighbour")
        .groupBy("shape_id")
        .agg(
            expr(
                f"slice(sort_array(collect_list(struct(distance, neighbour))), 1, {k})"
                " AS matches"
            )
        )
    )
    matches = materialise(matches, "shape-matches")
    non_self_matches = (
        f"slice(filter(matches, match -> match.neighbour != symbol), 1, {neighbours})"
    )
    return (
        join_dimension(
            symbol_shapes.drop("shape"), matches, ["shape_id"], MAX_BROADCAST_ROWS // k
        )
        .selectExpr("symbol", f"posexplode({non_self_matches}) AS (index, match)")
        .selectExpr("symbol", "index + 1 AS place", "match.neighbour", "match.distance")
    )


def _deduplicate_shapes(symbol_shapes: DataFrame, k: int) -> DataFrame:
    """Return one row per shape with its first ``k`` symbols; any others could only tie."""
    row_number = F.row_number().over(Window.partitionBy("shape_id").orderBy("symbol"))
    return (
        symbol_shapes.withColumn("copy_number", row_number)
        .filter(f"copy_number <= {k}")
        .groupBy("shape_id")
        .agg(expr("first(shape) AS shape"), expr("collect_list(symbol) AS symbols"))
    )


class _IvfIndex:
    """IVF index over distinct shapes, with hash-sampled centres that are indexed recursively.

    Dense regions get more centres, which keeps cell sizes roughly balanced. The top level is a
    single cell, no larger than the minimum a search would scan anyway.
    """

    def __init__(self, shapes: DataFrame, shapes_per_cell: int, level: int = 0) -> None:
        if shapes_per_cell < 2:
            raise ValueError(f"a cell needs room for two shapes, got {shapes_per_cell}")
        self.shapes = shapes
        self.size = shapes.count()
        self.centres = None
        self.filed = shapes.withColumn("cell", lit(""))
        if self.size > _MIN_PROBES * shapes_per_cell:
            sample = shapes.filter(
                f"pmod(xxhash64(shape_id, {level}), {shapes_per_cell}) = 0"
            )
            sample = sample.union(shapes.orderBy("shape_id").limit(1)).distinct()
            self.centres = _IvfIndex(
                materialise(sample, "centres"), shapes_per_cell, level + 1
            )
            self.filed = materialise(
                self._in_cells(shapes, self.size, 1, _MIN_PROBES), "cells"
            )
        self.cells = self.centres.size if self.centres else 1

    def probes_for(self, recall: float, k: int) -> int:
        """Return the number of cells to probe to reach ``recall`` on a sample of queries."""
        probes = max(_MIN_PROBES, k)
        if recall >= 1 or self.cells <= probes:
            return self.cells
        queries = self.shapes.orderBy(desc("shape_id")).limit(_CALIBRATION_QUERIES)
        queries = materialise(queries, "trials")
        exact = materialise(
            self._scan_all(queries, k).filter("distance > 0"), "true-neighbours"
        )
        while probes < self.cells:
            approximate = self.search(queries, _CALIBRATION_QUERIES, k, probes)
            if (
                exact.join(approximate, ["shape_id", "found"]).count()
                >= recall * exact.count()
            ):
                break
            probes += probes // 2
        return probes

    def search(
        self, queries: DataFrame, num_queries: int, k: int, probes: int
    ) -> DataFrame:
        """Return each query's ``k`` nearest shapes in its ``probes`` nearest cells."""
        queries_per_cell = num_queries * min(probes, self.cells) / self.cells
        num_salts = max(1, math.ceil(queries_per_cell / _QUERIES_PER_TASK))
        salted_queries = self._in_cells(
            queries, num_queries, probes, probes
        ).selectExpr(
            "*", f"pmod(hash(shape_id), {num_salts}) AS lane", "true AS is_visit"
        )
        salted_candidates = self.filed.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS lane", "false AS is_visit"
        )

        def search_cell(table: pa.Table) -> pa.Table:
            is_query = table["is_visit"].to_numpy()
            return _find_matches(table.filter(is_query), table.filter(~is_query), k)

        cell_groups = salted_queries.unionByName(salted_candidates).groupBy(
            "cell", "lane"
        )
        return _top_k_matches(cell_groups.applyInArrow(search_cell, _MATCHES_SCHEMA), k)

    def _in_cells(
        self, queries: DataFrame, num_queries: int, num_cells: int, probes: int
    ) -> DataFrame:
        """Assign each query to its ``num_cells`` nearest cells, one row per ``cell``."""
        if self.centres is None:
            return queries.withColumn("cell", lit(""))
        nearest_centres = self.centres.search(queries, num_queries, num_cells, probes)
        return queries.join(
            nearest_centres.selectExpr("shape_id", "found AS cell"), "shape_id"
        )

    def _scan_all(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the exact ``k`` nearest neighbours by brute force.

        ``queries`` must be small: it is collected to the driver and sent to every task.
        """
        query_table = queries.toArrow()

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_matches(query_table, pa.table(batch), k).to_batches()

        return _top_k_matches(
            self.shapes.mapInArrow(scan_partition, _MATCHES_SCHEMA), k
        )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    distance_rank = F.row_number().over(
        Window.partitionBy("shape_id").orderBy("distance", "found")
    )
    return (
        matches.withColumn("place", distance_rank).filter(f"place <= {k}").drop("place")
    )


def _find_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    dim = len((queries if len(queries) else candidates)["shape"][0])
    query_vecs, candidate_vecs = (
        table["shape"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        for table in (queries, candidates)
    )
    nearest = _knn_indices(query_vecs, candidate_vecs, k)
    query_idx = np.repeat(np.arange(len(queries)), nearest.shape[1])
    match_idx = nearest.ravel()
    return pa.table(
        {
            "shape_id": queries["shape_id"].take(query_idx),
            "found": candidates["shape_id"].take(match_idx),
            "distance": np.linalg.norm(
                query_vecs[query_idx] - candidate_vecs[match_idx], axis=1
            ),
        }
    )


def _knn_indices(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest candidates, nearest first."""
    k = min(k, len(candidates))
    nearest = np.empty((len(queries), k), dtype=np.int32)
    if k == 0:
        return nearest
    half_sq_norms = (candidates**2).sum(axis=1) / 2
    batch_size = max(1, _DISTANCES_PER_BATCH // len(candidates))
    for start in range(0, len(queries), batch_size):
        distance_scores = (
            half_sq_norms - queries[start : start + batch_size] @ candidates.T
        )
        top_k = np.argpartition(distance_scores, k - 1)[:, :k]
        order = np.take_along_axis(distance_scores, top_k, axis=1).argsort()
        nearest[start : start + batch_size] = np.take_along_axis(top_k, order, axis=1)
    return nearest
