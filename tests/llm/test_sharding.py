from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barframe.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)

SOURCE_SIZES = {"hot": 600, "mid": 250, None: 120, "rare": 31}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    return documents(
        spark, [(i, f"text {i}", "en", source) for i, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def sharded(docs):
    return assign_shards(docs, 7)


def test_shards_are_balanced_and_stratified_with_contiguous_slots(sharded):
    rows = sharded.collect()
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(143))
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[source] - total / 7) < 2
            for source, total in SOURCE_SIZES.items()
        )


def test_rows_are_shuffled_and_ordered_by_fractional_rank(sharded):
    rows = sharded.orderBy("shard", "slot").collect()
    source_counts = Counter()
    fractional_ranks = []
    for row in rows:
        fractional_ranks.append(
            (source_counts[row.source] + 0.5) / SOURCE_SIZES[row.source]
        )
        source_counts[row.source] += 1
    assert fractional_ranks == sorted(fractional_ranks)
    hot_doc_ids = [row.doc_id for row in rows if row.source == "hot"]
    assert hot_doc_ids != sorted(hot_doc_ids)


def test_shard_assignment_is_independent_of_partitioning(
    docs, sharded, fewer_partitions
):
    resharded_df = assign_shards(docs.repartition(5, "text"), 7)
    assert sorted(resharded_df.collect()) == sorted(sharded.collect())


def test_written_shards_are_sorted_by_slot(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(Path(tmp_path, "shards", "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(143))


def test_null_long_and_duplicate_rows_are_each_assigned_a_slot(spark):
    edge_case_rows = (
        [(None, None, None, None)] * 3 + [(1, "same")] * 3 + [(2, ""), (3, "x" * 10**6)]
    )
    rows = assign_shards(
        with_conflicting_columns(documents(spark, edge_case_rows), "Shard"), 24
    ).collect()
    assert len({row.shard for row in rows}) == 8 and {row.slot for row in rows} == {0}
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
