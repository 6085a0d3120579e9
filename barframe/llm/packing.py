"""Pack documents into training sequences using best-fit decreasing bin packing.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), a document is split only
if it is longer than a sequence.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
)

from barframe.llm.rows import (
    pack_row,
    with_random_key,
    row_hash,
    save_with_row_ids,
    unpack_row,
)
from barframe.llm.tokens import load_encoder
from barframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Token ids are serialized as little-endian unsigned integers of this many bytes.
ID_BYTES = 4


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``window`` tokens.

    Returns one row per piece, replacing ``text`` with ``start``, ``length``, ``doc_tokens`` and
    ``ids``.

    ``end_id`` is appended to each document's token ids, which are then split into non-overlapping
    full windows and a remainder. A null or empty text produces one piece containing only
    ``end_id``. Duplicate rows each produce their own pieces. Existing columns with the output names
    are overwritten. The tokenizer is serialized with the tasks, so executors do not need the file.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @arrow_udf("ARRAY<BINARY>")
    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(tokenizer_json)
        window_bytes = window * ID_BYTES

        def encode_and_split(text: str | None) -> list[bytes]:
            ids = encode(text or "").astype("<u4").tobytes() + end_id.to_bytes(
                ID_BYTES, "little"
            )
            return [
                ids[start : start + window_bytes]
                for start in range(0, len(ids), window_bytes)
            ]

        for texts in batches:
            yield pa.array(
                (encode_and_split(text.as_py()) for text in texts),
                pa.list_(pa.binary()),
            )

    last_piece_length = f"length(element_at(windows, -1)) div {ID_BYTES}"
    pieces = (
        docs.select(
            pack_row(docs, without="text"), tokenize_batches("text").alias("windows")
        )
        .selectExpr(
            "*",
            f"bigint(size(windows) - 1) * {window} + {last_piece_length} AS doc_tokens",
        )
        .selectExpr("_row", "doc_tokens", "posexplode_outer(windows) AS (piece, ids)")
        .selectExpr(
            "*",
            f"bigint(piece) * {window} AS start",
            f"length(ids) div {ID_BYTES} length",
        )
    )
    return unpack_row(pieces, "start", "length", "doc_tokens", "ids")


def pack_pieces(
    pieces: DataFrame, window: int = 1024, pool_size: int = 20_000, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    Pieces are randomly partitioned into pools of about ``pool_size``, and each pool is packed
    independently: longest piece first, into the open sequence with the tightest fit. Only lengths,
    not token ids, are shuffled to the pools. At the default pool size, packing is almost as
    efficient as with a single global pool.

    ``length`` must be between 1 and ``window``. Ties in length are broken by a random key, and
    duplicate rows are placed separately. The result is deterministic for the same rows and seed.
    Sequence ids are unique but not consecutive. Empty input produces empty output. Existing columns
    with the output names are overwritten.
    """
    indexed_pieces = save_with_row_ids(
        pieces.select(pack_row(pieces), "length", row_hash(pieces).alias("_hash")),
        "pack-pieces",
    )
    valid_count_expr = f"count_if(length BETWEEN 1 AND {window})"
    total_count, valid_count = indexed_pieces.selectExpr(
        "count(*)", valid_count_expr
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {window}"
        )

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("_lot", "ascending")])
        sequences = OpenSequences(window)
        sequence_ids, offsets = np.array(
            [sequences.place(n) for n in pool["length"].to_pylist()]
        ).T
        sequence_ids = (key[0].as_py() << 32) + sequence_ids
        return pa.table(
            {"_serial": pool["_serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        with_random_key(indexed_pieces.drop("_row"), seed)
        .withColumn(
            "pool", pmod("_lot", lit(max(1, math.ceil(total_count / pool_size))))
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "_serial BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return unpack_row(
        indexed_pieces.join(assignments, "_serial"), "sequence_id", "offset"
    )


def build_sequences(
    packed: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``window`` and piece ``lengths``.

    A trainer can use the lengths to mask attention across document boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
        )
    )


class OpenSequences:
    """Sequences bucketed by remaining capacity and indexed by a max segment tree.

    Leaf r holds r if some sequence has exactly r tokens of capacity left, and 0 otherwise. The best
    fit is the leftmost leaf that is large enough, found in a single root-to-leaf traversal.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._first_leaf = 1 << window.bit_length()
        self._largest_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence and return the sequence id and offset."""
        if self._largest_room[1] < length:
            sequence_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            capacity = self._tightest_room(length)
            sequence_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        self._with_room[capacity - length].append(sequence_id)
        self._refresh(capacity - length)
        return sequence_id, self._window - capacity

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        tree = self._largest_room
        node = self._first_leaf + capacity
        tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
