"""Token ids by a tokenizer file of the ``tokenizers`` library, for use inside tasks."""

import functools
import json
from collections.abc import Callable
from typing import Any

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from barframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# How a byte-level tokenizer cuts a text into words.
_PRETOKENIZER_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# The bytes that stand for themselves in a byte-level vocabulary. The others are numbered from 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def load_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to the ids that ``tokenizers`` gives it, adding no special tokens.

    A plain byte-level BPE is run by ``tiktoken``, which gives the same ids over ten times faster.
    """
    config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
    tokenizer = functools.cache(lambda: Tokenizer.from_str(json.dumps(config)))

    def encode(text: str) -> np.ndarray:
        return np.array(
            tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    if not _is_plain_byte_level_bpe(config):
        return encode
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = _build_byte_ranks(config["model"]["vocab"], added)
    fast = tiktoken.Encoding(
        "byte-level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added,
    )

    def encode_fast(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Its regex engine gives up on about a million blanks in a row.
            return encode(text)

    return encode_fast


def _is_plain_byte_level_bpe(config: dict[str, Any]) -> bool:
    """Whether nothing but byte-level merges shapes the ids, and those rise in merge order."""
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or splitter.get("type") != "ByteLevel":
        return False
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    extras = [
        config["normalizer"],
        splitter["add_prefix_space"],
        not splitter.get("use_regex", True),
        *map(model.get, model_options),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    ]
    if any(extras):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_byte_ranks(
    vocabulary: dict[str, int], added: dict[str, int]
) -> dict[bytes, int]:
    stand_ins = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
    )
    return {
        token.translate(stand_ins).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in added
    }
