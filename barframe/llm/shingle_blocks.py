"""Build shingle sets for distinct texts and block them so that any two similar sets share a block.

No index can search a whole corpus of shingle sets in subquadratic time, so the corpus is first
partitioned losslessly by prefix filtering. With shingles ordered from rare to common, two sets with
Jaccard similarity t share one of their first n - ceil(t * n) + 1 shingles (the probing prefix).
Each shingle maps to the block of one text that contains it, and a set is assigned to the blocks of
its prefix. Most texts have enough unique shingles to fill the prefix and get no block, regardless
of boilerplate, while a cluster of near duplicates ends up in two or three blocks.

In the smaller of two similar sets, the shared shingle appears even earlier: within the first
n - ceil(2 * t * n / (1 + t)) + 1 (the indexing prefix). A set is probe-only (``guest_in``) in the
blocks of its later shingles, and two probe-only sets need not be compared. This avoids comparing
pages that share a template but have too much unique text to be near duplicates.

Texts are hash-partitioned into chunks and shingles into buckets. Each chunk reports a shingle only
once, so even a passage found in a third of the corpus causes no bucket skew. Reports and replies
are shuffled as packed binary records, one row per chunk and bucket.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from barframe.llm.groups import get_shuffle_partitions
from barframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# For counting, a shingle is keyed by its bucket and a 32-bit code. Colliding shingles count as one,
# which can only add a set to a block. The same applies to collisions in the one-byte holder id.
_REPORT_DTYPE = np.dtype([("code", "<u4"), ("holder", "u1")])
_REPLY_DTYPE = np.dtype([("code", "<u4"), ("chunks", "<u4"), ("block", "<i8")])
_MESSAGES_SCHEMA = "receiver BIGINT, sender BIGINT, records BINARY"
_SETS_SCHEMA = """
    digest BINARY, node BIGINT, size BIGINT,
    blocks ARRAY<BIGINT>, guest_in ARRAY<BIGINT>, shingles BINARY
"""


def build_blocked_shingle_sets(
    texts: DataFrame, text_bytes: int, shingle_words: int, min_similarity_percent: int
) -> DataFrame:
    """Return a unique ``node`` id, set ``size`` and ``blocks`` for each distinct ``digest``.

    Sets assigned to any block also get ``guest_in``, their probe-only blocks, and ``shingles``,
    their sorted 64-bit hashes. ``text_bytes``, the total size of all texts, determines the number
    of chunks and does not affect which similar sets share a block.
    """
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession), math.ceil(text_bytes / _CHUNK_BYTES)
    )

    def report_shingles(chunk: pa.Table) -> pa.Table:
        return _ShingleChunk(chunk, shingle_words, num_partitions).report()

    def assign_blocks(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        return _ShingleChunk(chunk, shingle_words, num_partitions).assign_blocks(
            replies, min_similarity_percent
        )

    chunks_df = (
        texts.select("digest", "text")
        .mapInArrow(_deduplicate_partition, "digest BINARY, text STRING")
        .withColumn("chunk", pmod(xxhash64("digest"), lit(num_partitions)))
        .repartition("chunk")
        .dropDuplicates(["chunk", "digest"])
    )
    reports_df = chunks_df.groupBy("chunk").applyInArrow(
        report_shingles, _MESSAGES_SCHEMA
    )
    replies_df = reports_df.groupBy("receiver").applyInArrow(
        _build_replies, _MESSAGES_SCHEMA
    )
    return (
        chunks_df.groupBy("chunk")
        .cogroup(replies_df.groupBy("receiver"))
        .applyInArrow(assign_blocks, _SETS_SCHEMA)
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes; a shorter text has one."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Zero-pad after each text, so that a text with too few words still fills one shingle.
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * width] = word_hashes[
        words.indices.to_numpy()
    ]
    shingle_hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        shingle_hashes += padded[position : position + len(shingle_hashes)]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 32

    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(word_counts + width) - word_counts - width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingle_hashes[start:end]) for start, end in zip(starts, ends)
    )
    return [hashes[_is_run_start(hashes)] for hashes in sorted_hashes]


class _ShingleChunk:
    """The shingle sets of a few megabytes of distinct texts, stored contiguously."""

    def __init__(self, texts: pa.Table, shingle_words: int, buckets: int) -> None:
        texts = texts.sort_by("digest")
        self.number = texts["chunk"][0].as_py()
        self.digests = texts["digest"]
        self.sets = compute_shingle_sets(texts["text"].combine_chunks(), shingle_words)
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.holders = np.repeat(np.arange(len(self.sets)), self.sizes)

        hashes = np.concatenate(self.sets)
        addresses = ((hashes >> 32) * buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        self.order = np.argsort(addresses)
        addresses = addresses[self.order]
        starts = np.flatnonzero(_is_run_start(addresses))
        self.addresses = addresses[starts]
        self.counts = np.diff(starts, append=len(addresses))
        self.first_holders = (
            np.minimum.reduceat(self.holders[self.order], starts) & 0xFF
        )

    def report(self) -> pa.Table:
        """Build one message per bucket, listing this chunk's distinct shingles in that bucket."""
        records = np.empty(len(self.addresses), _REPORT_DTYPE)
        records["code"], records["holder"] = (
            self.addresses & 0xFFFFFFFF,
            self.first_holders,
        )
        return _pack_messages(self.addresses >> 32, self.number, records)

    def assign_blocks(self, replies: pa.Table, min_similarity_percent: int) -> pa.Table:
        """Assign each set to the blocks of its rarest shingles.

        A shingle's frequency is the number of chunks containing it, or 0 if it is unique to a text.
        """
        frequency = (self.counts > 1).astype(np.int64)
        blocks = self.number << 8 | self.first_holders
        buckets, records = _unpack_messages(replies, _REPLY_DTYPE)
        shared_ids = np.searchsorted(self.addresses, buckets << 32 | records["code"])
        frequency[shared_ids], blocks[shared_ids] = records["chunks"], records["block"]
        shingle_ids = np.empty_like(self.order)
        shingle_ids[self.order] = np.repeat(np.arange(len(self.counts)), self.counts)

        probe_prefix_lengths = self.sizes * (100 - min_similarity_percent) // 100 + 1
        index_prefix_lengths = (
            self.sizes
            * (100 - min_similarity_percent)
            // (100 + min_similarity_percent)
            + 1
        )
        unique_counts = np.bincount(
            self.holders, frequency[shingle_ids] == 0, len(self.sets)
        )
        ends = np.cumsum(self.sizes)
        assigned_blocks, probe_only_blocks, packed_shingles = (
            [None] * len(self.sets) for _ in range(3)
        )
        for row in np.flatnonzero(
            (unique_counts < probe_prefix_lengths) & (self.sizes > 0)
        ):
            row_shingles = shingle_ids[ends[row] - self.sizes[row] : ends[row]]
            prefix = row_shingles[
                np.lexsort((blocks[row_shingles], frequency[row_shingles]))[
                    : probe_prefix_lengths[row]
                ]
            ]
            first_shared = int(unique_counts[row])
            assigned_blocks[row] = np.unique(blocks[prefix[first_shared:]])
            indexed_blocks = blocks[prefix[first_shared : index_prefix_lengths[row]]]
            probe_only_blocks[row] = np.setdiff1d(assigned_blocks[row], indexed_blocks)
            packed_shingles[row] = self.sets[row].tobytes()
        return pa.table(
            {
                "digest": self.digests,
                "node": self.number << 32 | np.arange(len(self.sets)),
                "size": self.sizes,
                "blocks": pa.array(assigned_blocks, pa.list_(pa.int64())),
                "guest_in": pa.array(probe_only_blocks, pa.list_(pa.int64())),
                "shingles": pa.array(packed_shingles, pa.binary()),
            }
        )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by digest within a partition, so that each task shuffles a text only once."""
    seen = set()
    for batch in batches:
        digests = batch["digest"].to_pylist()
        new_rows = {
            digest: row for row, digest in enumerate(digests) if digest not in seen
        }
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _build_replies(reports: pa.Table) -> pa.Table:
    """For each shingle found in multiple chunks, send those chunks its chunk count and block id."""
    chunks, records = _unpack_messages(reports, _REPORT_DTYPE)
    order = np.argsort(records["code"])
    is_first = _is_run_start(records["code"][order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    order = order[is_shared]
    starts = np.flatnonzero(is_first[is_shared])
    chunks = chunks[order]
    counts = np.diff(starts, append=len(order))
    blocks = np.minimum.reduceat(chunks << 8 | records["holder"][order], starts)

    replies = np.empty(len(order), _REPLY_DTYPE)
    replies["code"] = records["code"][order]
    replies["chunks"], replies["block"] = np.repeat(counts, counts), np.repeat(
        blocks, counts
    )
    chunk_order = np.lexsort((replies["block"], chunks))
    return _pack_messages(
        chunks[chunk_order], reports["receiver"][0].as_py(), replies[chunk_order]
    )


def _pack_messages(receivers: np.ndarray, sender: int, records: np.ndarray) -> pa.Table:
    """Pack consecutive records with the same receiver into one binary message."""
    starts = np.flatnonzero(_is_run_start(receivers))
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(starts), sender),
            "records": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of senders and records."""
    counts = pc.binary_length(messages["records"]).to_numpy() // dtype.itemsize
    records = np.frombuffer(b"".join(messages["records"].to_numpy()), dtype)
    return np.repeat(messages["sender"].to_numpy(), counts), records


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first
