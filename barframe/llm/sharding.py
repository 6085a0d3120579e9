"""Stratified sharding: shards have equal row counts and preserve the corpus's source mixture."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barframe.llm.groups import with_group_row_number, uniform
from barframe.llm.rows import (
    pack_row,
    with_random_key,
    row_hash,
    save_with_row_ids,
    unpack_row,
)
from barframe.sources.scratch import materialise


def assign_shards(
    rows: DataFrame, shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add a ``shard`` and a contiguous, zero-based ``slot`` within it by proportional interleaving.

    Each stratum is randomly ordered, and the row with rank r out of n gets the fractional rank
    (r + 1/2) / n. Sorting by it interleaves the strata evenly, so any contiguous range contains
    each in proportion. The sorted rows are split into shards whose counts differ by at most one.
    Both rankings are distributed, so arbitrarily skewed strata are supported.

    The result depends only on the rows and the seed. Null forms its own stratum. Other columns only
    affect the random order, so they may be null, empty or long. Duplicate rows each get a slot.
    Ties in fractional rank are broken by the random key. With fewer rows than shards, some shards
    are empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    indexed_df = save_with_row_ids(
        rows.select(
            pack_row(rows),
            col(stratify_by).alias("_stratum"),
            row_hash(rows).alias("_hash"),
        ),
        "shard-rows",
    )
    random_keys_df = materialise(
        with_random_key(indexed_df.drop("_row"), seed), "shard-lots"
    )
    ranked_df = with_group_row_number(
        random_keys_df, ["_stratum"], uniform(col("_lot")), ["_lot"]
    )
    fractional_ranks_df = materialise(
        ranked_df.selectExpr(
            "_serial", "_lot", "(_number + 0.5D) / _total AS _fraction"
        ),
        "shard-ranks",
    )
    assignments_df = (
        with_group_row_number(fractional_ranks_df, [], col("_fraction"), ["_lot"])
        .withColumn("shard", expr(f"int(_number * {shards} div _total)"))
        .withColumn(
            "slot", expr(f"_number - (shard * _total + {shards - 1}) div {shards}")
        )
    )
    return unpack_row(indexed_df.join(assignments_df, "_serial"), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard.

    Large shards are written by multiple tasks. Reading the files in name order gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
