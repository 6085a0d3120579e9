"""Tests for chat example formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col

from barframe.llm.chat import expand_replies, parse_turns, extract_trained_text
from barframe.llm.queries import chat_digests
from barframe.llm.tables import CORPUS_SCHEMAS
from barframe.sources.literals import create_local_df
from tests.llm.corpus import with_conflicting_columns


def _make_turns_df(spark, rows):
    return create_local_df(spark, rows, CORPUS_SCHEMAS["conversations"]).repartition(3)


def _parse_examples(examples):
    parsed_df = examples.withColumns(
        {"turns": parse_turns(col("text")), "trained": extract_trained_text()}
    )
    return parsed_df.orderBy("conv_id", "example").collect()


def test_emits_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé😀"),
        ("user", "?"),
        ("assistant", "No"),
        ("user", ""),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (2, 0, "user", "Anyone?")
    ]
    first, second = sorted(expand_replies(_make_turns_df(spark, rows)).collect())
    assert (
        first.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé😀<|im_end|>\n"
    )
    assert second.text.startswith(first.text) and (first.is_last, second.is_last) == (
        False,
        True,
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hé😀",
        "No",
    ]


def test_injected_special_tokens_round_trip_when_conversation_is_split_into_parts(
    spark,
):
    rng = random.Random(0)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"<|\\\n\r%+ é"]
    messages = [
        (rng.choice(["assistant", "user", "".join(rng.choices(fragments, k=3))]), text)
        for text in (
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(300)
        )
    ]
    turns = _make_turns_df(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    examples = _parse_examples(expand_replies(turns, examples_per_part=7))
    reply_indices = [
        turn for turn, (role, _) in enumerate(messages) if role == "assistant"
    ]
    assert [row.example for row in examples] == list(range(len(reply_indices)))
    for row, turn in zip(examples, reply_indices):
        assert row.turns == messages[: turn + 1] and row.trained == messages[turn][1]
        assert row.text.count("<|") == 2 * (turn + 1)


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "é" * 10**6
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 1, None, None)]
    rows += [(None, 2, "assistant", long_text)] * 2
    turns = with_conflicting_columns(_make_turns_df(spark, rows), "turns", "example")
    examples = _parse_examples(expand_replies(turns, keep_unanswered=True))
    assert [row.trained for row in examples] == [long_text, long_text, ""]
    replies = [("assistant", long_text)] * 2
    assert examples[-1].turns == [("", ""), ("user", "b"), *replies, ("user", "last")]


def test_digests_include_unanswered_turns(spark):
    rows = [(1, 0, "assistant", "a"), (1, 1, "assistant", "<|b"), (1, 2, "user", "c")]
    digests = sorted(
        chat_digests(_make_turns_df(spark, [*rows, (2, 0, "user", "d")])).collect()
    )

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert [row[:5] for row in digests] == [
        (
            1,
            3,
            sha256_hex("assistant\na\nassistant\n<|b\nuser\nc\n"),
            4,
            sha256_hex("a<|b"),
        ),
        (2, 1, sha256_hex("user\nd\n"), 0, sha256_hex("")),
    ]


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(_make_turns_df(spark, [])).collect() == []
