import random
import re
from collections import Counter, defaultdict

from barframe.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    smallest_id,
    count_rows_by,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def _reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, smallest_id(ids), len(ids), position == ids.index(smallest_id(ids)))
        for ids in groups.values()
        for position, doc_id in enumerate(ids)
    )


def test_matches_reference_when_byte_slices_split_multibyte_characters(spark):
    rng = random.Random(0)
    prefixes = ["", "é" * 9, "é" * 8 + "è", "x" * 300]
    rows = [
        (
            doc_id,
            rng.choice(prefixes)
            + "".join(rng.choices("aA \t\n \0", k=rng.randint(0, 3))),
        )
        for doc_id in rng.sample(range(-500, 500), 800)
    ]
    result_df = find_exact_duplicates(documents(spark, rows), first_digit_bytes=1)
    assert count_rows_by(result_df.collect(), *RESULT_COLUMNS) == _reference_dedup(rows)


def test_handles_nulls_duplicate_rows_large_groups_and_long_common_prefixes(spark):
    long_prefix = "word " * 200_000
    rows = [
        (1, long_prefix + "a"),
        (2, long_prefix + "b"),
        (3, long_prefix + " \r\na"),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    rows += [(7, "twice")] * 2 + [
        (7, "other"),
        (None, "twice"),
        (None, "no id"),
        (None, "no id"),
    ]
    rows += [(doc_id, "common", None, None) for doc_id in range(100, 1100)]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "keep_id", "_unread"
    )
    result_rows = find_exact_duplicates(docs).collect()
    assert count_rows_by(result_rows, *RESULT_COLUMNS) == _reference_dedup(rows)
    assert_extra_columns_preserved(result_rows)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    rows = [(2, "a b"), (1, "a\n\nb"), (1, "a\n\nb"), (1, "c"), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows_by(deduplicated_df.collect(), "doc_id", "text") == Counter(
        rows[2:]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
