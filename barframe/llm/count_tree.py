"""Task-local set similarity join using an R-tree over the count vectors of shingle sets.

Shingles are hashed into buckets, and each set is represented by its vector of bucket counts. The
sum of the element-wise minima of two vectors is an upper bound on the sets' overlap. The bound also
holds for the upper corner of a bounding box, so whole subtrees can be pruned (Zhang et al., "An
Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from barframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"
CLIQUES_SCHEMA = "node BIGINT, copies BIGINT, settled BIGINT"

_FAN_OUT = 8
# With more shingles per bucket than this, the count vectors of unrelated sets become too similar.
_SHINGLES_PER_GROUP = 3


class CountTree:
    """Bulk-loaded R-tree. Each bounding box stores only its upper corner and minimum set size."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _bulk_load_order(points, np.arange(len(points)))
        corners = points[self._order]
        self._levels = [(corners, corners.sum(axis=1))]
        while len(corners) > _FAN_OUT:
            box_starts = np.arange(0, len(corners), _FAN_OUT)
            corners = np.maximum.reduceat(corners, box_starts)
            self._levels.append(
                (corners, np.minimum.reduceat(self._levels[-1][1], box_starts))
            )

    def candidates(self, point: np.ndarray, min_percent: int) -> np.ndarray:
        """Return indices of points that may reach ``min_percent`` Jaccard similarity to ``point``."""
        size, boxes = point.sum(), np.zeros(1, np.int64)
        for corners, min_sizes in reversed(self._levels):
            boxes = (boxes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            boxes = boxes[boxes < len(corners)]
            max_overlap = np.minimum(corners[boxes], point).sum(axis=1)
            boxes = boxes[
                _is_similar(max_overlap, size + min_sizes[boxes], min_percent)
            ]
        return self._order[boxes]


def join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Run the similarity join on a tile: two slabs (chunks) of a block, or one slab with itself.

    Pairs are not returned. Each matched ``node`` gets the smallest node of its connected component
    in the tile as ``root``, and its number of matching documents as ``links``. To avoid double
    counting, a pair is only compared in the lowest shared block where at least one of the two sets
    has ``is_guest`` false.
    """
    tile = tile.sort_by("node")
    nodes, copies, slabs = (
        tile[name].to_numpy() for name in ("node", "copies", "slab")
    )
    block, low_slab, high_slab = (
        tile[name][0].as_py() for name in ("block", "low_slab", "high_slab")
    )
    sets, sizes = _sets_and_sizes(tile)
    num_buckets = max(1, int(sizes.mean()) // _SHINGLES_PER_GROUP)
    counts = [
        np.bincount((hashes % num_buckets).view(np.int64), minlength=num_buckets)
        for hashes in sets
    ]
    points = np.array(counts, np.int32)

    indexed_rows = np.flatnonzero(slabs == low_slab)
    tree = CountTree(points[indexed_rows])
    shingle_bitmaps = _SharedItemBitmaps(sets)
    is_guest = tile["is_guest"].to_numpy()
    lower_blocks, lower_guest_blocks = (
        _SharedItemBitmaps([blocks[blocks < block] for blocks in tile[name].to_numpy()])
        for name in ("blocks", "guest_in")
    )
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for probe in np.flatnonzero(slabs == high_slab):
        candidates = indexed_rows[tree.candidates(points[probe], min_percent)]
        if low_slab == high_slab:
            candidates = candidates[candidates < probe]
        if is_guest[probe]:
            candidates = candidates[~is_guest[candidates]]
        candidates = candidates[
            lower_blocks.count(probe, candidates)
            == lower_guest_blocks.count(probe, candidates)
        ]
        overlap = shingle_bitmaps.count(probe, candidates)
        candidates = candidates[
            _is_similar(overlap, sizes[probe] + sizes[candidates], min_percent)
        ]
        if len(candidates):
            link_counts[probe] += copies[candidates].sum()
            link_counts[candidates] += copies[probe]
            is_merged = np.zeros(len(nodes), bool)
            is_merged[roots[candidates]] = is_merged[roots[probe]] = True
            roots[is_merged[roots]] = is_merged.argmax()
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def find_clique(slab: pa.Table, min_percent: int) -> pa.Table:
    """Return the sets in a slab that are close enough to its consensus that every pair must match.

    The consensus contains the shingles found in a majority of the sets. Two sets share all of it
    except the shingles either one lacks, so each may be up to half the allowed distance from it.
    The clique ID in ``settled`` is a negative hash of the consensus, so slabs from the same group
    of near-duplicates get the same ID.
    """
    sets, sizes = _sets_and_sizes(slab)
    unique_shingles, inverse, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_majority = 2 * frequencies > len(sets)
    consensus = unique_shingles[is_majority]
    overlap = np.add.reduceat(
        is_majority[inverse], np.cumsum(sizes) - sizes, dtype=np.int64
    )
    distances = 100 * (len(consensus) - overlap) + min_percent * (sizes - overlap)
    in_clique = 2 * distances <= (100 - min_percent) * len(consensus)
    clique_ids = np.full(len(sets), -1 - (xxhash.xxh3_64_intdigest(consensus) >> 1))
    return (
        slab.select(["node", "copies"])
        .append_column("settled", [clique_ids])
        .filter(in_clique)
    )


def _sets_and_sizes(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in table["shingles"].to_pylist()
    ]
    return sets, np.array([len(shingles) for shingles in sets])


class _SharedItemBitmaps:
    """Sets encoded as bitmaps over the items that occur in at least two of them."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        rows = np.repeat(np.arange(len(sets)), [len(items) for items in sets])
        _, inverse, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        rows = rows[is_shared[inverse]]
        bits = np.cumsum(is_shared)[inverse[is_shared[inverse]]]
        self._words = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._words, (rows, bits // 64), (1 << bits % 64).view(np.uint64)
        )

    def count(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the set at ``row`` with each of ``other_rows``."""
        nonzero_words = np.flatnonzero(self._words[row])
        intersection = (
            self._words[other_rows[:, None], nonzero_words]
            & self._words[row, nonzero_words]
        )
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)


def _is_similar(
    overlap: np.ndarray, combined_size: np.ndarray, min_percent: int
) -> np.ndarray:
    return 100 * overlap >= min_percent * (combined_size - overlap)


def _bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Split recursively on the highest-variance axis so consecutive points form tight boxes."""
    if len(rows) <= _FAN_OUT:
        return rows
    rows = rows[np.argsort(points[rows, points[rows].var(axis=0).argmax()])]
    split = 1 << (len(rows) - 1).bit_length() - 1
    return np.concatenate(
        [_bulk_load_order(points, part) for part in (rows[:split], rows[split:])]
    )
