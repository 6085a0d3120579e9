"""Hashed character n-gram counting over batches of texts, for use on executors."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SPACE_CODE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Keep slices small enough for the working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 17
_SLICE_ROWS = 64
# Hashing uses about 50 bytes per character, so longer texts are processed in chunks of this size.
_STRETCH_CHARACTERS = 1 << 19


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into slices by row count and byte size, never splitting a single text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (
        np.cumsum(np.maximum(sizes, _SLICE_BYTES // _SLICE_ROWS)) // _SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def count_ngrams(
    texts: pa.Array,
    lengths: Sequence[int],
    bits: int,
    hash_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, hash and count of each text's distinct n-grams, sorted by row and hash.

    Texts are lowercased, and any character other than a letter or combining mark is a word
    separator. An n-gram lies within one word and its surrounding spaces, so a text without letters
    or combining marks has none. Hashes are ``bits`` bits wide. ``hash_filter`` is an optional
    boolean mask, indexed by hash, that selects which n-grams to count.
    """
    mask = (1 << bits) - 1
    keys = counts = np.empty(0, np.int64)
    for rows, codes in _iter_letter_chunks(texts, overlap=max(lengths)):
        ngrams = _hash_ngrams(rows << bits, codes, lengths, bits)
        if hash_filter is not None:
            ngrams = ngrams[hash_filter[ngrams & mask]]
        new_keys, new_counts = np.unique(ngrams, return_counts=True)
        if len(keys):
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts)).astype(
                np.int64
            )
        keys, counts = new_keys, new_counts
    return keys >> bits, keys & mask, counts


def _iter_letter_chunks(
    texts: pa.Array, overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and letter code of each character, one chunk at a time.

    The letter codes extend ``overlap`` characters past the end of each chunk.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, padded)])
    joined = "".join([*padded, " " * overlap])
    for start in range(0, offsets[-1], _STRETCH_CHARACTERS):
        end = start + _STRETCH_CHARACTERS
        rows = np.repeat(np.arange(len(padded)), np.diff(offsets.clip(start, end)))
        yield rows, _to_letter_codes(joined[start : end + overlap])


def _hash_ngrams(
    rows: np.ndarray, codes: np.ndarray, lengths: Sequence[int], bits: int
) -> np.ndarray:
    """Return one key per n-gram occurrence, combining its bit-shifted row index and its hash."""
    is_letter, size = codes != _SPACE_CODE, len(rows)
    keys = []
    hashes = np.zeros(size, np.uint32)
    is_within_word = np.ones(size, bool)
    for length in range(1, max(lengths) + 1):
        hashes = (
            hashes ^ (hashes >> 15) ^ codes[length - 1 :][:size]
        ) * _HASH_MULTIPLIER
        if length <= 2:
            is_ngram = is_letter[:size] | is_letter[length - 1 :][:size]
        else:
            is_ngram = is_within_word = is_within_word & is_letter[length - 2 :][:size]
        if length in lengths:
            keys.append((rows | (hashes >> (32 - bits)))[is_ngram])
    return np.concatenate(keys)


def _to_letter_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup_table = np.full(codes.max() + 1, _SPACE_CODE, np.uint32)
    for code in np.flatnonzero(np.bincount(codes)):
        if unicodedata.category(chr(code))[0] in "LM":
            lookup_table[code] = ord(chr(code).lower()[0])
    return lookup_table[codes]
