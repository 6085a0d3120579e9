r"""Build one training example per assistant turn, with all earlier turns as context.

A turn is serialised as ``<|im_start|>role\ntext<|im_end|>\n``. Within the text, every ``<|``,
``<\|``, ``<\\|`` and so on is escaped with one more backslash, which prevents marker injection and
leaves other text unchanged. Roles are percent-encoded. Parsing an example reverses both encodings.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    element_at,
    expr,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from barframe.llm.text import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_REPLY_START = f"{TURN_START}assistant\n"


def expand_replies(
    turns_df: DataFrame, keep_unanswered: bool = False, examples_per_part: int = 32
) -> DataFrame:
    """Return one row per example: ``conv_id``, ``example``, ``is_last``, ``text`` and a loss mask.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    mask spans ``[loss_start, loss_end)`` in code points and covers only the final reply. Turns
    after the last reply provide no training signal. With ``keep_unanswered`` they produce one
    extra example with an empty mask, so that the output contains every turn.

    The last example can contain the whole conversation, so a conversation must fit in one row.
    Output size is quadratic in conversation length, so long conversations are repartitioned in
    chunks of ``examples_per_part`` before their examples are rendered.

    A null text or role is treated as empty, and nothing is truncated. Rows with a null ``conv_id``
    form one conversation. Rows with a null ``turn`` sort last, ties are broken by role and text,
    and duplicate rows are kept. Empty input returns an empty result.
    """
    conversations_df = _build_transcripts(turns_df).withColumn(
        "ends", _example_turn_counts(keep_unanswered)
    )
    conversations_df = conversations_df.selectExpr(
        "*", "size(ends) AS examples", "0 AS first"
    )
    is_long = col("examples") > examples_per_part
    chunks_df = (
        conversations_df.filter(is_long)
        .withColumn(
            "first", expr(f"explode(sequence(0, examples - 1, {examples_per_part}))")
        )
        .withColumn("ends", expr(f"slice(ends, first + 1, {examples_per_part})"))
        .withColumn("turns", expr("slice(turns, 1, array_max(ends))"))
        .repartition("conv_id", "first")
    )
    examples_df = (
        conversations_df.filter(~is_long)
        .unionByName(chunks_df)
        .selectExpr("*", "posexplode(ends) AS (position, end)")
        .selectExpr(
            "conv_id",
            "first + position AS example",
            "first + position = examples - 1 AS is_last",
            "array_join(slice(turns, 1, end), '') AS text",
            "turns[end - 1] AS final_turn",
        )
        .withColumn("loss_end", length("text") - len(TURN_END))
    )
    reply_length = length("final_turn") - len(_REPLY_START) - len(TURN_END)
    mask_length = when(
        col("final_turn").startswith(_REPLY_START), reply_length
    ).otherwise(0)
    loss_start = (col("loss_end") - mask_length).alias("loss_start")
    return examples_df.select(
        "conv_id", "example", "is_last", "text", loss_start, "loss_end"
    )


def parse_turns(text: Column) -> Column:
    """Parse an example into an array with the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substr(turn, length(role) + 2)
        return struct(url_decode(role).alias("role"), _unescape(body).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(text, lit(pattern), 1), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text covered by the loss mask of an :func:`expand_replies` row."""
    return _unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def _build_transcripts(turns_df: DataFrame) -> DataFrame:
    """Collect each conversation's serialised turns into an ordered ``turns`` array."""

    def format_turn(turn: Column) -> Column:
        role = url_encode(turn["role"])
        text = _escape(turn["text"])
        return concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END))

    turn = struct(
        isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = sort_array(collect_list(turn))
    return turns_df.groupBy("conv_id").agg(
        transform(sorted_turns, format_turn).alias("turns")
    )


def _example_turn_counts(keep_unanswered: bool) -> Column:
    """Return an array with the number of turns in each example of a transcript."""

    def is_example_end(turn_count: Column) -> Column:
        is_reply = element_at("turns", turn_count).startswith(_REPLY_START)
        return is_reply | ((turn_count == size("turns")) & keep_unanswered)

    return F.filter(sequence(lit(1), size("turns")), is_example_end)


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")
