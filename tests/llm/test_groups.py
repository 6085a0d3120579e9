"""Tests that the shared helpers spread skewed keys across partitions and shuffle text only once."""

from collections import Counter

from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from barframe.llm.groups import with_group_row_number, uniform, with_group_aggregates
from barframe.llm.rows import fetch_full_rows, select_with_row_key
from barframe.sources.scratch import materialise
from tests.llm.corpus import documents


def _make_skewed_df(spark):
    return spark.range(6000).selectExpr(
        "id", "struct(IF(id < 4000, NULL, id % 50) AS k) AS key"
    )


def _collect_with_max_partition_share(rows):
    collected_rows = rows.withColumn("task", spark_partition_id()).collect()
    return collected_rows, max(
        Counter(row.task for row in collected_rows).values()
    ) / len(collected_rows)


def test_group_aggregates_spread_hot_key_across_partitions(rigid_spark):
    aggregated_df = with_group_aggregates(
        _make_skewed_df(rigid_spark), "key", [expr("count(*) n")], col("id")
    )
    rows, max_partition_share = _collect_with_max_partition_share(aggregated_df)
    assert (
        Counter(row.n for row in rows) == {4000: 4000, 40: 2000}
        and max_partition_share < 0.4
    )


def test_group_row_number_spreads_hot_key_across_partitions(rigid_spark):
    skewed_df = _make_skewed_df(rigid_spark).withColumn(
        "place", uniform(xxhash64("id"))
    )
    rows, max_partition_share = _collect_with_max_partition_share(
        with_group_row_number(skewed_df, ["key"], col("place"), [])
    )
    hot_key_rows = sorted(
        (row for row in rows if row.key.k is None), key=lambda row: row.place
    )
    assert [row["_number"] for row in hot_key_rows] == list(
        range(4000)
    ) and max_partition_share < 0.4


def test_fetch_full_rows_shuffles_each_side_once(rigid_spark):
    docs = materialise(documents(rigid_spark, [(1, "text")]), "docs")
    row_keys_df = materialise(select_with_row_key(docs), "wanted")
    plan = (
        fetch_full_rows(docs, row_keys_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2, plan
