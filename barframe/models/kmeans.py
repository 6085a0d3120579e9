"""K-means with explicit initialisation, using one aggregation over the table per iteration.

MLlib's DataFrame estimator initialises randomly and can produce empty clusters. Starting from a
given assignment makes the result reproducible and never worse than that assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barframe.models import NotConvergedError

Centre = tuple[float, ...]

_CONVERGENCE_THRESHOLD = 0.995


def nearest_centre(columns: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    distances = _squared_distances(columns, centres)
    return expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    start: Column,
    clusters: int,
    max_steps: int = 1000,
) -> tuple[Column, dict[int, Centre]]:
    """Run Lloyd's algorithm from the assignment ``start`` until almost no points change cluster.

    Returns the final assignment and the mean of each cluster. There are ``clusters`` clusters
    unless there are fewer distinct points. ``points`` is scanned once per iteration. Points that
    differ only by rounding can oscillate, so ``NotConvergedError`` is raised after ``max_steps``.
    """
    assignment = start
    means, _ = _lloyd_step(points, columns, assignment, assignment)
    if not means:
        return assignment, means
    for _ in range(max_steps):
        centres = list(dict.fromkeys(means.values()))
        while len(centres) < clusters and (
            farthest := _find_farthest_point(points, columns, centres)
        ):
            centres.append(farthest)
        map_entries = ", ".join(
            f"{label}, {centres.index(mean)}" for label, mean in means.items()
        )
        current_centre = expr(f"map({map_entries})")[assignment]
        next_assignment = nearest_centre(columns, centres)
        next_means, unchanged_ratio = _lloyd_step(
            points, columns, next_assignment, current_centre
        )
        if unchanged_ratio >= _CONVERGENCE_THRESHOLD and centres == list(
            means.values()
        ):
            return assignment, means
        assignment, means = next_assignment, next_means
    raise NotConvergedError(f"k-means has not settled after {max_steps} steps")


def _lloyd_step(
    points: DataFrame,
    columns: Sequence[str],
    assignment: Column,
    prev_assignment: Column,
) -> tuple[dict[int, Centre], float]:
    """Return each cluster's mean and the fraction of points whose assignment is unchanged."""
    # Use the exact value for identical points; rounding in avg() could make them differ from it.
    means = [
        expr(f"IF(min({c}) = max({c}), min({c}), avg({c})) AS {c}") for c in columns
    ]
    rows = (
        points.withColumns({"_cluster": assignment, "_earlier": prev_assignment})
        .groupBy("_cluster")
        .agg(
            expr("count(*) AS size"),
            expr("count_if(_cluster = _earlier) AS unmoved"),
            *means,
        )
        .collect()
    )
    unchanged_ratio = sum(row["unmoved"] for row in rows) / max(
        1, sum(row["size"] for row in rows)
    )
    return {
        row["_cluster"]: tuple(row[c] for c in columns) for row in sorted(rows)
    }, unchanged_ratio


def _find_farthest_point(
    points: DataFrame, columns: Sequence[str], centres: Sequence[Centre]
) -> Centre | None:
    """Return the point farthest from its nearest centre, or ``None`` if every point is a centre."""
    min_dist = f"array_min({_squared_distances(columns, centres)})"
    distance, *point = points.selectExpr(
        f"max(struct({min_dist}, {', '.join(columns)}))"
    ).first()[0]
    return tuple(point) if distance > 0 else None


def _squared_distances(columns: Sequence[str], centres: Sequence[Centre]) -> str:
    def squared_distance_sql(centre: Centre) -> str:
        diffs = [f"({name} - {value!r}D)" for name, value in zip(columns, centre)]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(squared_distance_sql, centres))})"
