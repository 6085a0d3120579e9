import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from barframe.llm.packing import (
    OpenSequences,
    build_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from barframe.llm.queries import get_tokenizer_path
from barframe.llm.tokens import load_encoder
from barframe.sources.literals import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    count_rows_by,
    with_conflicting_columns,
)


def _unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encode = load_encoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        "<|endoftext|>",
        "'ll",
        "'S",
        "the",
        "12",
        *" \n\t\x1c\x85 　é語😀\0.-",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1000)]
    texts += [random_text(0, 2000), "a" * 100_000, " " * 1_100_000 + "x"]
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("window", [1, 7, 64])
def test_segment_tree_finds_best_fit(window):
    rng = random.Random(0)
    sequences = OpenSequences(window)
    remaining_capacity = {}
    for length in (rng.randint(1, window) for _ in range(2000)):
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        sequence_id, offset = sequences.place(length)
        assert (
            remaining_capacity.get(sequence_id, window) == best_fit == window - offset
        )
        remaining_capacity[sequence_id] = best_fit - length


def test_token_ids_of_edge_case_rows_round_trip_through_sequences(spark):
    rows = [(i, random_text(i, i % 60)) for i in range(400)] + [
        (400, random_text(0, 20_000))
    ]
    rows += [(None, None), (None, "no id"), (500, "twice"), (500, "twice")]
    docs = with_conflicting_columns(
        documents(spark, rows), "length", "offset", "windows"
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(docs, get_tokenizer_path(), 64), 64, pool_size=700
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, 64, pad_id=9).collect()
    }

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, i, len(ids), *ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    actual = Counter()
    for piece in pieces:
        ids = _unpack_token_ids(sequences[piece.sequence_id].ids)[
            piece.offset : piece.offset + piece.length
        ]
        actual[(piece.doc_id, piece.start, piece.doc_tokens, *ids)] += 1
    assert actual == expected
    assert max(count_rows_by(pieces, "sequence_id", "offset").values()) == 1
    padding = [
        _unpack_token_ids(row.ids)[sum(row.lengths) :] for row in sequences.values()
    ]
    assert set(sum(padding, [])) == {9} and sum(map(len, padding)) < 0.01 * 64 * len(
        sequences
    )
    assert_extra_columns_preserved(pieces)


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_df(spark, [(5,), (9,), (None,)], "length BIGINT"), window=8
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(documents(spark, []), get_tokenizer_path())
        ).collect()
        == []
    )
