"""Resample sources to target mixture weights using pivotal sampling (dependent rounding)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from barframe.llm.groups import with_group_row_number, get_shuffle_partitions, uniform
from barframe.llm.rows import (
    pack_row,
    with_random_key,
    fetch_full_rows,
    select_with_row_key,
    save_with_row_ids,
    unpack_row,
)
from barframe.llm.text import text_or_empty, word_count
from barframe.operators.lookups import join_dimension
from barframe.sources.scratch import materialise


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Returns every row without ``text``, adding ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts. ``budget`` times the corpus size is allocated to the sources in
    proportion to their ``weight`` in ``weights``. Each target is capped at ``max_copies`` times the
    source size, and the excess is redistributed to the other sources.

    A document's expected number of copies is ``target / source_size``. It always gets the integer
    part, and the fractional part is the probability of one extra copy. Dependent rounding preserves
    each probability exactly while ensuring that a source deviates from its target by less than its
    longest document. The result is deterministic for the same rows and seed.

    A null source is treated like any other, and a source without a positive weight gets no copies.
    A null or empty text has size 0 and no copies. Duplicate rows and ids count as separate
    documents. Empty input produces empty output. Existing columns with the output names are
    overwritten.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("budget, max_copies and fan_in must be at least 0, 1 and 2")
    doc_sizes = save_with_row_ids(
        docs.select(
            pack_row(docs, without="text"),
            "source",
            word_count(text_or_empty()).alias("size"),
            xxhash64("doc_id", "source", "text").alias("_hash"),
        ),
        "mix-sizes",
    )
    source_targets = _compute_source_targets(doc_sizes, weights, budget, max_copies)
    expected_copies = join_dimension(doc_sizes, source_targets, ["source"]).withColumn(
        "_due", expr(f"if(size > 0, least(target / source_size, {max_copies}), 0)")
    )
    leaves = with_random_key(
        expected_copies.filter("_due > floor(_due)").drop("_row"), seed
    ).selectExpr(
        "source",
        f"pmod(_lot, ceil(_documents / {fan_in})) AS node",
        "struct(_lot AS lot, _serial AS serial, size, size * (_due - floor(_due)) AS mass) AS open",
    )
    max_source_docs = source_targets.agg(F.max("_documents")).first()[0] or 0
    rounded_up = _pivotal_sample(leaves, max_source_docs, fan_in).withColumn(
        "_extra", lit(1)
    )
    plan = expected_copies.join(rounded_up, "_serial", "left").withColumn(
        "copies", expr("int(floor(_due)) + coalesce(_extra, 0)")
    )
    return unpack_row(plan, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, as many times as :func:`plan_mixture` specifies."""
    plan = plan_mixture(
        select_with_row_key(docs, "doc_id", "text", "source"),
        weights,
        budget,
        max_copies,
        seed,
    )
    return fetch_full_rows(
        docs, plan.selectExpr("explode(array_repeat(_key, copies)) AS _key")
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are sorted in code point order, with nulls last.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    order = asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(num_partitions, order)
    partitioned = materialise(
        sources.withColumn("_place", spark_partition_id() / num_partitions), "sources"
    )
    weight = lit([float(weight) for weight in cycle])[col("_number") % len(cycle)]
    return with_group_row_number(partitioned, [], col("_place"), [order]).select(
        "source", weight.alias("weight")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the excess.
    """
    # Cast to decimal so that the sum does not depend on aggregation order.
    decimal_weights = weights.selectExpr(
        "source", "CAST(greatest(weight, 0) AS DECIMAL(30, 15)) AS weight"
    )
    sources = materialise(
        doc_sizes.select("source", "size")
        .unionByName(decimal_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            expr("count(size) AS _documents"),
            expr("sum(size) AS source_size"),
            expr("coalesce(sum(weight), 0) AS weight"),
        )
        .filter("_documents > 0"),
        "mix-sources",
    )
    cap = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            budget * total_words - max_copies * capped_words
        ) / float(uncapped_weight)
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.withColumn(
        "target", least(cap, col("weight") * words_per_weight)
    ).drop("weight")


def _pivotal_sample(entries: DataFrame, max_source_docs: int, fan_in: int) -> DataFrame:
    """Return the ``_serial`` of each document whose fractional copy is rounded up.

    Runs a tree aggregation per source. Each node reduces about ``fan_in`` entries with
    :func:`_pivotal_step` and passes the one undecided (``open``) entry to its parent. A Bernoulli
    draw decides the entry remaining at the root.
    """
    initial_state = struct(
        col("entries")[0].alias("open"), array().cast("array<bigint>").alias("filled")
    )
    final_state = aggregate(
        F.slice("entries", 2, size("entries")), initial_state, _pivotal_step
    )
    selected_by_level, tree_capacity = [], 1
    while not selected_by_level or tree_capacity < max_source_docs:
        nodes = materialise(
            entries.groupBy("source", "node")
            .agg(sort_array(collect_list("open")).alias("entries"))
            .select("source", "node", inline(array(final_state))),
            "mix-duels",
        )
        selected_by_level.append(nodes.select(explode("filled").alias("_serial")))
        entries = nodes.select(
            "source",
            expr(f"node div {fan_in} AS node"),
            col("open").withField("lot", xxhash64("open.lot")).alias("open"),
        )
        tree_capacity *= fan_in

    root_entry = col("open")
    rounded_up = entries.filter(
        _uniform_draw(root_entry) * root_entry["size"] < root_entry["mass"]
    ).select("open.serial")
    for selected in selected_by_level:
        rounded_up = selected.union(rounded_up)
    return rounded_up


def _pivotal_step(state: Column, candidate: Column) -> Column:
    """Transfer ``mass`` (expected words) between two documents until one is rounded up or down.

    A randomly chosen recipient takes the combined mass, up to its ``size``. The selection
    probability preserves each document's expected mass.
    """
    current = state["open"]
    total_mass = current["mass"] + candidate["mass"]
    max_mass = least(total_mass, current["size"])
    min_mass = greatest(total_mass - candidate["size"], lit(0.0))
    current_is_recipient = (
        _uniform_draw(candidate) * (max_mass - min_mass) < current["mass"] - min_mass
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("open"),
            array_append(state["filled"], recipient["serial"]).alias("filled"),
        )
        donor_rounded_down = struct(
            recipient.withField("mass", total_mass).alias("open"),
            state["filled"].alias("filled"),
        )
        return when(total_mass >= recipient["size"], recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    return when(current_is_recipient, transfer_mass(current, candidate)).otherwise(
        transfer_mass(candidate, current)
    )


def _uniform_draw(entry: Column) -> Column:
    """Return a uniform value in [0, 1) that is independent of the entry's ``lot`` sort order."""
    return uniform(xxhash64(entry["lot"], lit("coin")))
