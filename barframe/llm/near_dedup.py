"""Near-duplicate detection using an exact Jaccard join of word shingles and count-vector R-trees.

Exact duplicates are collapsed into one node. :mod:`barframe.llm.shingle_blocks` partitions the
nodes into blocks, :mod:`barframe.llm.count_tree` searches each block and verifies the candidates,
and the resulting links are merged into connected components. A block that is too large for one task
is split into sub-partitions (slabs), and each pair of slabs (a tile) is searched independently. The
full list of matching pairs is never materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from barframe.llm.components import find_component_roots
from barframe.llm.count_tree import CLIQUES_SCHEMA, LINKS_SCHEMA, find_clique, join_tile
from barframe.llm.groups import (
    collect_group_salts,
    join_salted,
    with_salt,
    with_group_aggregates,
)
from barframe.llm.rows import (
    pack_row,
    fetch_full_rows,
    select_with_row_key,
    row_key,
    save_with_row_ids,
    unpack_row,
)
from barframe.llm.shingle_blocks import build_blocked_shingle_sets
from barframe.llm.text import text_or_empty
from barframe.sources.scratch import materialise

# A set's weight is its shingle count plus this overhead, which limits the small sets per slab.
_SET_OVERHEAD = 400


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    count_links: bool = True,
    slab_weight: int = 500_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns every row without ``text``, adding ``n_shingles``, ``component_id``, ``kept`` and
    ``n_links``.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters
    lowercased. A shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``min_percent``. The only approximation is that shingles are compared by
    64-bit hash. ``component_id`` is the smallest ``doc_id`` in the connected component, and only
    that row is marked ``kept``.

    ``n_links`` is the number of other rows a row is linked to, including exact duplicates. In a
    large group of near duplicates, those close to the group's consensus are counted without pairwise
    comparison, while the rest are compared with all others. If ``count_links`` is false, the column
    is omitted and sets already known to be connected are not compared, so even a loosely connected
    group takes linear time.

    Texts are not truncated. A text that is null or has no words has an empty set and no links.
    Duplicate rows are linked to each other and one of them is kept. Null ids sort last. Empty input
    produces empty output. Existing columns with the output names are overwritten.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100"
        )
    text = text_or_empty()
    texts = docs.select(
        pack_row(docs, without="text"),
        row_key(docs).alias("_key"),
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("bytes"),
        text.alias("text"),
    )
    rows = with_salt(
        save_with_row_ids(texts.drop("text"), "jaccard-rows"), col("_serial")
    )
    rows = rows.withColumn("_self", struct("_key", "_serial"))
    text_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
    shingle_sets = materialise(
        build_blocked_shingle_sets(texts, text_bytes, shingle_words, min_percent),
        "jaccard-sets",
    )
    digest_stats = rows.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("_self").alias("first_copy"),
        collect_group_salts(),
    )
    nodes = materialise(
        shingle_sets.drop("shingles").join(digest_stats, "digest"), "jaccard-nodes"
    )

    links = _BlockSimilarityJoin(nodes, shingle_sets, min_percent, slab_weight).links(
        count_links
    )
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_find_link_roots(links), "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .join(nodes.select("node", "first_copy"), "node")
    )
    linked_nodes = materialise(linked_nodes, "jaccard-linked")
    first_linked = F.min("first_copy").alias("first_linked")
    linked_nodes = with_group_aggregates(
        linked_nodes, "root", [first_linked], col("node")
    )
    groups = nodes.join(
        linked_nodes.select("node", "links", "first_linked"), "node", "left"
    )

    canonical_row = "if(size = 0, _self, coalesce(first_linked, first_copy))"
    output_columns = {
        "n_shingles": col("size"),
        "component_id": expr(f"{canonical_row}._key.doc_id"),
        "kept": expr(f"{canonical_row} = _self"),
    }
    if count_links:
        output_columns["n_links"] = expr(
            "if(size = 0, 0, copies - 1 + coalesce(links, 0))"
        )
    return unpack_row(
        join_salted(rows, groups, "digest").withColumns(output_columns), *output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`find_near_duplicates`, with all columns intact."""
    texts = select_with_row_key(docs, "doc_id", "text")
    groups = find_near_duplicates(texts, shingle_words, min_percent, count_links=False)
    return fetch_full_rows(docs, groups.filter("kept"))


class _BlockSimilarityJoin:
    """Partitions each block's members into tiles and runs a similarity join on each tile."""

    def __init__(
        self,
        nodes: DataFrame,
        shingle_sets: DataFrame,
        min_percent: int,
        slab_weight: int,
    ) -> None:
        slab_share = f"least((size + {_SET_OVERHEAD}) / {slab_weight}, 1) + 1e-9"
        self._members = nodes.selectExpr(
            "node",
            "copies",
            "blocks",
            "guest_in",
            "explode(blocks) AS block",
            # Cast to decimal so that the shares sum to the same slab count when a task is retried.
            f"CAST({slab_share} AS DECIMAL(10, 9)) AS slab_share",
        ).withColumn("is_guest", expr("array_contains(guest_in, block)"))
        self._shingles = shingle_sets.select("node", "shingles").dropna().hint("merge")
        self._min_percent = min_percent

    def links(self, count_links: bool) -> DataFrame:
        """Find all links if ``count_links``, otherwise only enough to produce the same components.

        Before a large block's slabs are joined pairwise, a linear-time pass resolves most of its
        members, either as a clique or as the components found by joining with the first slab only.
        """
        slabs = _assign_slabs(self._members.withColumn("is_open", lit(True)))
        slabs = materialise(slabs, "jaccard-slabs")
        large_blocks = slabs.filter("slabs > 1")
        if large_blocks.isEmpty():
            return self._join(slabs)
        if count_links:
            resolved = self._cliques(large_blocks)
            pending = self._members
            links = resolved.select("node", "root", "links")
        else:
            links = self._join(slabs.withColumn("open_slabs", lit(1)))
            roots = _find_link_roots(links)
            roots = roots.union(roots.selectExpr("root AS node", "root").distinct())
            resolved = roots.selectExpr("node", "-1 - root AS settled")
            pending = large_blocks.select(self._members.columns)
        return links.union(
            self._join(_assign_slabs(_flag_open_members(pending, resolved)))
        )

    def _cliques(self, slabs: DataFrame) -> DataFrame:
        """Assign each node to at most one clique, with its smallest node and internal link count."""
        min_percent = self._min_percent
        cliques = materialise(
            slabs.join(self._shingles, "node")
            .groupBy("block", "slab")
            .applyInArrow(lambda slab: find_clique(slab, min_percent), CLIQUES_SCHEMA)
            .groupBy("node", "copies")
            .agg(F.min("settled").alias("settled")),
            "jaccard-cliques",
        )
        aggregates = [F.min("node").alias("root"), F.sum("copies").alias("documents")]
        clique_stats = with_group_aggregates(
            cliques, "settled", aggregates, col("node")
        )
        return materialise(
            clique_stats.selectExpr("*", "documents - copies AS links"), "jaccard-links"
        )

    def _join(self, slabs: DataFrame) -> DataFrame:
        """Join each of a block's first ``open_slabs`` slabs with every slab in that block."""
        min_percent = self._min_percent
        partner_expr = "explode(sequence(0, if(slab < open_slabs, slabs, open_slabs) - 1)) AS partner"
        member_columns = (
            "node",
            "copies",
            "blocks",
            "guest_in",
            "shingles",
            "block",
            "is_guest",
            "slab",
        )
        links = (
            slabs.join(self._shingles, "node")
            .selectExpr(*member_columns, partner_expr)
            .selectExpr(
                "*",
                "least(slab, partner) low_slab",
                "greatest(slab, partner) high_slab",
            )
            .groupBy("block", "low_slab", "high_slab")
            .applyInArrow(lambda tile: join_tile(tile, min_percent), LINKS_SCHEMA)
        )
        return materialise(links, "jaccard-links")


def _flag_open_members(members: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add ``is_open``, false for each block's largest group that needs no internal comparisons.

    A block's guest members (``is_guest``) form one such group (``party``), keyed by the block's id.
    Members that share a lower ``home`` block, the lowest block in which they are not guests, were
    already compared there and form another. A group in ``resolved`` has a negative id (``settled``)
    and is treated as an additional block of its nodes.
    """
    group_ids_expr = (
        "array_compact(array(if(home < block, home, NULL), if(is_guest, block, NULL)))"
    )
    annotated = (
        members.join(resolved.select("node", "settled"), "node", "left")
        .withColumn("blocks", expr("array_compact(array_prepend(blocks, settled))"))
        .withColumn("home", expr("array_min(array_except(blocks, guest_in))"))
        .withColumn("parties", expr(group_ids_expr))
    )
    annotated = with_salt(materialise(annotated, "jaccard-homes"), col("node"))
    memberships = annotated.selectExpr("block", "explode(parties) AS party")
    group_sizes = memberships.groupBy("block", "party").count()
    largest_groups = group_sizes.groupBy("block").agg(
        expr("max(struct(count, party)).party AS largest")
    )
    blocks = (
        annotated.groupBy("block")
        .agg(collect_group_salts())
        .join(largest_groups, "block", "left")
    )
    is_open = expr("NOT coalesce(array_contains(parties, largest), false)")
    return materialise(
        join_salted(annotated, blocks, "block").withColumn("is_open", is_open), "open"
    )


def _assign_slabs(members: DataFrame) -> DataFrame:
    """Hash-partition each block's members into slabs, numbering the ``is_open`` slabs first.

    Blocks with a single member, only guest members or no open members have no pairs to compare and
    are dropped.
    """
    aggregates = [
        expr("count(*) > 1 AND NOT every(is_guest) AS has_pairs"),
        expr("bigint(ceil(sum(if(is_open, slab_share, 0)))) AS open_slabs"),
        expr("bigint(ceil(sum(if(is_open, 0, slab_share)))) AS closed_slabs"),
    ]
    node_hash = "xxhash64(node)"
    return (
        with_group_aggregates(members, "block", aggregates, col("node"))
        .filter("has_pairs AND open_slabs > 0")
        .selectExpr(
            "*",
            "open_slabs + closed_slabs AS slabs",
            f"if(is_open, pmod({node_hash}, open_slabs), open_slabs + pmod({node_hash}, closed_slabs)) AS slab",
        )
    )


def _find_link_roots(links: DataFrame) -> DataFrame:
    return find_component_roots(links.filter("node > root").select("node", "root"))
