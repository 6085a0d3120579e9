import itertools
import random
from collections import Counter

import numpy as np
import pytest

from barframe.llm import near_dedup
from barframe.llm.components import find_component_roots
from barframe.llm.count_tree import CountTree
from barframe.llm.near_dedup import find_near_duplicates
from barframe.sources.literals import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    smallest_id,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)


def build_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_dedup(rows):
    """Return ``(doc_id, n_shingles, component_id, kept, n_links)`` per row by comparing all pairs."""
    shingle_sets = [build_shingles(row[1]) for row in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (
            len(a) + len(b) - overlap
        ):
            link_counts.update((i, j))
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    results = []
    for i, row in enumerate(rows):
        component_id = smallest_id(rows[member][0] for member in components[i])
        is_kept = i == min(
            member for member in components[i] if rows[member][0] == component_id
        )
        results.append(
            (row[0], len(shingle_sets[i]), component_id, is_kept, link_counts[i])
        )
    return results


@pytest.fixture(scope="module")
def rows():
    boilerplate = random_text(1, 120)
    chain_words = random_text(2, 260).split()
    texts = [
        replace_random_words(random_text(3, 150), seed, seed % 6) for seed in range(90)
    ]
    texts += [
        f"{boilerplate} {random_text(seed, seed % 40)}" for seed in range(100, 170)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 10)]
    texts += [random_text(seed, seed % 30) for seed in range(200, 260)]
    # Shared 60-shingle template: two documents match if they add at most 20 shingles in total.
    texts += [
        f"{random_text(7, 64)} {random_text(seed, seed % 22)}"
        for seed in range(300, 344)
    ]
    # Sets of 12, 9 and 8 shingles: one pair exactly at the Jaccard threshold, one just below it.
    texts += [
        random_text(4, 16),
        random_text(4, 13),
        random_text(5, 16),
        random_text(5, 12),
    ]
    texts += ["One  Two", "one\ttwo\n", "É a", "é a", "a b", "a b", "x " * 50, "x " * 5]
    texts += [
        None,
        None,
        "",
        " \n",
        random_text(6, 30_000),
        replace_random_words(random_text(6, 30_000), 1, 300),
    ]
    ids = random.Random(0).sample(range(-100, 1000), len(texts))
    duplicate_id_rows = [(5000, "said twice")] * 2 + [
        (5000, texts[0]),
        (None, texts[0]),
        (None, "no id"),
    ]
    return [*zip(ids, texts), *duplicate_id_rows]


def test_components_and_link_counts_match_brute_force_across_many_tiles(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "kept", "node", "size")
    actual = find_near_duplicates(docs, slab_weight=6000).collect()
    columns = ("doc_id", "n_shingles", "component_id", "kept", "n_links")
    assert count_rows_by(actual, *columns) == Counter(brute_force_dedup(rows))
    assert_extra_columns_preserved(actual)


def test_skipping_already_connected_sets_preserves_components(
    spark, rows, fewer_partitions
):
    result_df = find_near_duplicates(
        documents(spark, rows), count_links=False, slab_weight=2000
    )
    columns = ("doc_id", "n_shingles", "component_id", "kept")
    assert count_rows_by(result_df.collect(), *columns) == Counter(
        row[:4] for row in brute_force_dedup(rows)
    )


def test_large_near_duplicate_cluster_is_counted_without_tile_join(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "join_tile", None)
    rows = [(i, f"{random_text(0, 60)} ending{i}") for i in range(3000)]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert count_rows_by(actual, "n_shingles", "component_id", "n_links") == {
        (57, 0, 2999): 3000
    }


def test_documents_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "join_tile", None)
    rows = [
        (i, f"{random_text(0, 104)} page{i} {random_text(i + 1, 16)}")
        for i in range(3000)
    ]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert count_rows_by(actual, "n_shingles", "kept", "n_links") == {
        (117, True, 0): 3000
    }


def test_count_tree_returns_exactly_the_points_within_similarity_bound():
    rng = np.random.default_rng(0)
    centres = rng.poisson(3, (30, 64))
    points = (centres[rng.integers(30, size=700)] + rng.poisson(0.5, (700, 64))).astype(
        np.int32
    )
    tree = CountTree(points)
    for point in points[:50]:
        max_overlap = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            100 * max_overlap >= 75 * (points.sum(axis=1) + point.sum() - max_overlap)
        )
        assert (
            sorted(tree.candidates(point, 75)) == list(expected)
            and 1 <= len(expected) < 70
        )


def test_shuffled_path_graph_resolves_to_single_root(spark):
    nodes = random.Random(0).sample(range(20), 20)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)] + [
        (101, 100)
    ] * 2
    roots_df = find_component_roots(
        create_local_df(spark, edges, "node BIGINT, root BIGINT")
    )
    assert sorted(roots_df.collect()) == [
        *((node, 0) for node in range(1, 20)),
        (101, 100),
    ]


def test_corpus_of_only_blank_texts_yields_singleton_components(spark):
    result_df = find_near_duplicates(documents(spark, [(1, None), (2, None), (3, " ")]))
    assert sorted(row[:1] + row[3:] for row in result_df.collect()) == [
        (doc_id, 0, doc_id, True, 0) for doc_id in (1, 2, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
