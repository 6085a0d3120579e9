import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barframe.llm import ngrams
from tests.llm.corpus import random_text

LENGTHS, BITS = (1, 2, 3, 6), 22
TEXTS = [random_text(0, 40), None, "", "12 😀", "Éa, éA! x", random_text(1, 3)]


def reference_ngram_counts(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
    char_ngrams = [
        word[i : i + n]
        for word in words
        for n in LENGTHS
        for i in range(len(word) - n + 1)
    ]
    return Counter(ngram for ngram in char_ngrams if ngram != " ")


@pytest.mark.parametrize("stretch", [1, 7, 100])
def test_counts_match_reference_regardless_of_chunk_size(monkeypatch, stretch):
    unchunked = ngrams.count_ngrams(pa.array(TEXTS), LENGTHS, BITS)
    monkeypatch.setattr(ngrams, "_STRETCH_CHARACTERS", stretch)
    row_indices, hashes, counts = ngrams.count_ngrams(pa.array(TEXTS), LENGTHS, BITS)
    np.testing.assert_array_equal([row_indices, hashes, counts], unchunked)
    for row_index, text in enumerate(TEXTS):
        assert sorted(counts[row_indices == row_index]) == sorted(
            reference_ngram_counts(text).values()
        )


def test_long_text_is_fully_counted_with_bounded_memory():
    text = "lengthy " * 2_000_000
    texts = pa.array([text])
    tracemalloc.start()
    try:
        _, _, counts = ngrams.count_ngrams(texts, LENGTHS, BITS)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(counts) == {2_000_000} and peak_bytes < 8 * len(text)
