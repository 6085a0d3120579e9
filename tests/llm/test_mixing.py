from collections import Counter, defaultdict

import pytest

from barframe.llm.mixing import mix_sources, plan_mixture, assign_cyclic_weights
from barframe.sources.literals import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    count_rows_by,
    with_conflicting_columns,
)


def _make_weights_df(spark, weights):
    return create_local_df(spark, list(weights.items()), "source STRING, weight DOUBLE")


@pytest.fixture(scope="module")
def corpus(spark):
    """Sources of 5,500, 1,100, 550 and 55 words. The two smallest reach their cap successively."""
    sources = ["hot"] * 1000 + [None] * 200 + ["small"] * 100 + ["tiny"] * 10
    rows = [(i, "w " * (i % 10 + 1), "en", source) for i, source in enumerate(sources)]
    return documents(spark, rows), _make_weights_df(
        spark, {"hot": 1, None: 1, "small": 1, "tiny": 5}
    )


@pytest.fixture(scope="module")
def plan(corpus):
    return plan_mixture(*corpus).collect()


def test_excess_budget_of_capped_sources_is_redistributed(plan):
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(
        {"tiny": 165, "small": 1650, None: 2695, "hot": 2695}
    )


def test_each_source_is_within_one_document_of_target(plan):
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source, row.target] += row.size * row.copies
        assert abs(row.copies - row.target / row.source_size) < 1
    assert all(
        abs(word_count - target) < 10
        for (_, target), word_count in sampled_words.items()
    )


def test_mixed_corpus_matches_plan_regardless_of_partitioning(
    corpus, plan, fewer_partitions
):
    docs, weights_df = corpus
    mixed_df = mix_sources(docs.repartition(5, "text"), weights_df)
    assert mixed_df.columns == docs.columns
    assert count_rows_by(mixed_df.collect(), "doc_id") == Counter(
        {(row.doc_id,): row.copies for row in plan}
    )


def test_sampling_rate_is_independent_of_document_size_in_deep_tree(spark):
    sizes = (1, 2, 3, 5, 8, 13, 40)
    sources = [str(number) for number in range(2000)]
    docs = documents(
        spark, [(n, "w " * n, "en", source) for source in sources for n in sizes]
    )
    weights_df = _make_weights_df(spark, dict.fromkeys(sources, 1.0))
    sampling_rates = defaultdict(float)
    for row in plan_mixture(docs, weights_df, budget=0.3, fan_in=2).collect():
        sampling_rates[row.size] += row.copies / len(sources)
    assert sampling_rates == pytest.approx(dict.fromkeys(sizes, 0.3), abs=0.04)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￮", "😀", None]
    docs = documents(
        spark, [(1, "w", "en", source) for source in reversed(sources * 2)]
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert [weights[source] for source in sources] == [5, 2, 1, 5, 2, 1, 5, 2]


def test_duplicate_rows_are_rounded_individually_and_empty_documents_are_excluded(
    spark,
):
    rows = [(None, "same", None, "a")] * 300 + [
        (1, None, "en", "a"),
        (2, " ", "en", "blank"),
    ]
    rows += [(3, "w " * 100_000, "en", "unweighted")]
    docs = with_conflicting_columns(documents(spark, rows), "size", "weight", "copies")
    weights_df = _make_weights_df(spark, {"a": 1, "blank": 1, "absent": 1})
    plan = plan_mixture(docs, weights_df, budget=450 / 100_300).collect()
    expected = {(1, 1): 150, (1, 2): 150, (0, 0): 2, (100_000, 0): 1}
    assert count_rows_by(plan, "size", "copies") == expected
    assert_extra_columns_preserved(plan)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mixture(documents(spark, []), _make_weights_df(spark, {})).collect() == []
    )
