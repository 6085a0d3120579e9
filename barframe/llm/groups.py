"""Skew-resistant alternatives to window functions, for groups that may not fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

# Using several slices per partition evens out the skew caused by hash collisions.
_SLICES_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash monotonically to a number in [0, 1)."""
    return shiftright(hash_value, 11) / 2.0**53 + 0.5


def with_salt(rows: DataFrame, spread_by: Column) -> DataFrame:
    """Add a ``_salt`` in [0, shuffle partitions). ``spread_by`` must vary within a group."""
    num_salts = get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))


def collect_group_salts() -> Column:
    """Aggregate a group's distinct :func:`with_salt` values into ``_salts``."""
    return collect_set("_salt").alias("_salts")


def join_salted(rows: DataFrame, groups_df: DataFrame, key: str) -> DataFrame:
    """Left-join :func:`with_salt` rows to one row per ``key`` with :func:`collect_group_salts`.

    Each group row is replicated only for the salts in use, so large groups are spread across all
    tasks and small ones add no overhead. ``key`` must not be null, but may be a struct of nulls.
    """
    replicated_df = groups_df.withColumn("_salt", explode("_salts")).drop("_salts")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    return rows.join(replicated_df.hint("merge"), [key, "_salt"], "left").drop("_salt")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    spread_by: Column,
    having: str = "true",
) -> DataFrame:
    """Add each group's ``aggregates`` to every row in the group.

    Rows are partially aggregated within each task, and the results are joined back with a salted
    join. Groups that fail ``having`` get nulls. ``rows`` is read twice.
    """
    rows = with_salt(rows, spread_by)
    return join_salted(
        rows,
        rows.groupBy(key).agg(*aggregates, collect_group_salts()).filter(having),
        key,
    )


def with_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add the zero-based row number within each group as ``_number`` and its size as ``_total``.

    Rows are ordered by ``sort_key``, which should be uniform over [0, 1), then by ``tiebreakers``.
    That range is split into slices, which are numbered independently within each group. Only the
    per-slice counts are combined to compute offsets. ``rows`` is read twice and must be the same
    both times.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    sliced_df = rows.withColumn(
        "_cell", struct(*keys, floor(sort_key * num_slices).alias("_slice"))
    )
    group_window = Window.partitionBy(*(col("_cell")[key] for key in keys))
    offsets_df = (
        sliced_df.groupBy("_cell")
        .count()
        .select(
            "_cell",
            (
                F.sum("count").over(group_window.orderBy("_cell._slice")) - col("count")
            ).alias("_offset"),
            F.sum("count").over(group_window).alias("_total"),
        )
    )
    slice_row_number = (
        row_number().over(Window.partitionBy("_cell").orderBy(sort_key, *tiebreakers))
        - 1
    )
    return (
        sliced_df.withColumn("_number", slice_row_number)
        .join(offsets_df, "_cell")
        .withColumn("_number", expr("_offset + _number"))
        .drop("_cell", "_offset")
    )
