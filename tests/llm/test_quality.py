import random
import re
from collections import Counter

from barframe.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 50 or 2 * len(repeated_positions) > len(words))


def _with_symbols(text):
    return text.replace(" ", "# ")


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "😀", "#", " ", " ", "\n", "\r", "\x0b", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        random_text(1, 49),
        random_text(1, 50),
        "x " * 100_000,
    ]
    texts += [
        random_text(2, 100_000) + " " + random_text(2, 10),
        f"{random_text(3, 50)} {'y ' * 50}",
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "kept", "quartiles"
    )
    rows = evaluate_quality(docs).collect()
    expected = Counter(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    )
    assert count_rows_by(rows, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert not any(row.kept for row in rows if row.base_failed)
    assert_extra_columns_preserved(rows)


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    baseline_rows = [(i, random_text(i, 80), "en", "web") for i in range(300)]
    baseline_rows += [
        (i, _with_symbols(random_text(i, 80)), "en", None) for i in range(300, 340)
    ]
    baseline_rows += [
        (i, _with_symbols(random_text(i, 80)), None, "code") for i in range(340, 380)
    ]
    group_keys = [
        ("en", "web"),
        ("en", None),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "rare"),
    ]
    test_rows = [
        (1000 + i, _with_symbols(random_text(0, 80)), *key)
        for i, key in enumerate(group_keys)
    ]
    rows = evaluate_quality(documents(spark, baseline_rows + test_rows)).collect()
    rejected = {row.doc_id: row.failed_rules for row in rows if not row.kept}
    assert rejected == dict.fromkeys([1000, 1002, 1004], ["symbols"])


def test_drop_low_quality_preserves_duplicate_rows_and_null_ids(spark):
    valid_rows = [(1, random_text(1, 60))] * 2 + [(None, random_text(2, 60))]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, (1, "short"), (None, None)]), "kept"
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert count_rows_by(filtered_df.collect(), "doc_id", "text") == Counter(valid_rows)


def test_handles_empty_and_null_only_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert [
        row.kept for row in evaluate_quality(documents(spark, [(1, None)])).collect()
    ] == [False]
