"""Dimension lookups that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# A narrow dimension with this many rows takes tens of megabytes of memory.
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 2_000_000


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``rows`` to a narrow dimension that has at most one row per key.

    The dimension is counted, and broadcast if it is small. Otherwise hot keys are salted in
    proportion to their row counts, and only their dimension rows are replicated. Salting is needed
    because AQE does not split a skewed join whose partitioning a later aggregate could reuse.
    The join is null-safe: null keys match each other.
    """
    if dimension.count() <= broadcast_rows:
        return _left_join(rows, broadcast(dimension), keys)

    # There are at most (total rows / rows_per_salt) hot keys. Scaling the threshold with the
    # row count keeps them within the broadcast limit for any input size.
    rows_per_salt = max(rows_per_salt, rows.count() // max(broadcast_rows, 1))
    hot_keys = broadcast(
        rows.groupBy(*keys)
        .agg(expr(f"int(ceil(count(*) / {rows_per_salt})) AS _salts"))
        .filter("_salts > 1")
    )
    salted_rows = _left_join(rows, hot_keys, keys).selectExpr(
        "* EXCEPT (_salts)", "int(pmod(xxhash64(*), coalesce(_salts, 1))) AS _salt"
    )
    salted_dimension = _left_join(dimension, hot_keys, keys).selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return _left_join(salted_rows, salted_dimension, [*keys, "_salt"]).drop("_salt")


def _left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )
