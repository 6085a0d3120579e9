"""Quality filters with thresholds learned per language and source from quantile sketches.

Signal distributions vary between groups: German words are long, and code is full of symbols. Each
document is therefore compared with the quartiles of its own group. Thresholds are IQR fences well
outside the quartiles rather than fixed percentiles, so a clean source loses no documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    percentile_approx,
    regexp_count,
    split,
    when,
)

from barframe.llm.rows import pack_row, fetch_full_rows, select_with_row_key, unpack_row
from barframe.llm.text import WORD_PATTERN, text_or_empty, words
from barframe.operators.lookups import join_dimension
from barframe.sources.scratch import materialise

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The relative rank error of each quartile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class OutlierRule:
    """A rule that flags a signal far ``below`` or ``above`` its baseline quartiles.

    ``least_spread`` is a floor on the interquartile range (IQR). Without it, a signal that is
    mostly 0 would reject a document for a single symbol or duplicate line.
    """

    name: str
    signal: str
    least_spread: float
    below: bool = False
    above: bool = False


OUTLIER_RULES = (
    OutlierRule("word_length", "word_chars / n_words", 0.4, below=True, above=True),
    OutlierRule("symbols", "n_symbols / n_words", 0.03, above=True),
    OutlierRule("non_letters", "n_non_letters / word_chars", 0.05, above=True),
    OutlierRule("duplicate_lines", "n_dup_lines / n_lines", 0.15, above=True),
    OutlierRule("repeated_words", "n_repeat_words / n_words", 0.15, above=True),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[OutlierRule] = OUTLIER_RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Drop ``text`` and add :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``failed_rules``.

    A document fails the base rules if it has fewer than 50 words, or if more than half of them are
    in repeated trigrams. All other documents feed the quantile sketches, and each is rejected if a
    signal is more than ``iqr_multiplier`` IQRs outside the quartiles for its language and source;
    ``failed_rules`` lists the violated rules. A group smaller than ``min_documents`` falls back to
    the quartiles of its language, then to those of the corpus.

    Texts are never truncated. Null or empty text has zero counts and fails the base rules. A null
    language or source forms its own group. Duplicate rows are each counted and get the same result,
    and a signal exactly at its threshold passes. Empty input returns an empty DataFrame. Existing
    columns with the same names as the outputs are replaced.
    """
    metrics_df = materialise(_compute_text_counts(docs), "quality-signals")
    quartiles_df = _compute_baseline_quartiles(
        metrics_df.filter("NOT base_failed"), rules, min_documents
    )
    failures = [
        when(~col("base_failed") & _is_outlier(rule, index, iqr_multiplier), rule.name)
        for index, rule in enumerate(rules)
    ]
    evaluated_df = (
        join_dimension(
            metrics_df, quartiles_df, ["lang", "source"], broadcast_rows=100_000
        )
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )
    return unpack_row(
        evaluated_df, *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    return fetch_full_rows(
        docs,
        evaluate_quality(select_with_row_key(docs, "text", "lang", "source")).filter(
            "kept"
        ),
    )


def _compute_text_counts(docs: DataFrame) -> DataFrame:
    """Compute text counts within each row, so words are never shuffled.

    Each array is referenced several times in the next projection. This stops the optimiser from
    inlining it into a lambda, where it would be recomputed for every element.
    """
    text = text_or_empty()
    tokenized_df = docs.select(
        pack_row(docs, without="text"),
        "lang",
        "source",
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        regexp_count(text, lit(r"[^\p{L}\p{M}\s]")).alias("n_non_letters"),
    )
    counts_df = tokenized_df.selectExpr(
        "* EXCEPT (words, lines)",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "size(lines) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"{_SORTED_WINDOWS_SQL} AS windows",
    ).selectExpr("* EXCEPT (windows)", f"{_REPEATED_WORDS_SQL} AS n_repeat_words")
    return counts_df.withColumn(
        "base_failed",
        expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
        ),
    )


# Sorting makes duplicate trigrams adjacent. It is skipped when all trigram hashes are distinct.
_SORTED_WINDOWS_SQL = """
    CASE WHEN size(words) > 3 AND size(words) - 2 > size(array_distinct(transform(
        sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])
    ))) THEN sort_array(transform(
        sequence(0, size(words) - 3),
        i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS text, i AS start)
    )) ELSE array() END
"""
_REPEATED_WORDS_SQL = """
    bigint(size(array_distinct(flatten(transform(
        filter(windows, (w, i) -> w.text IN (get(windows, i - 1).text, get(windows, i + 1).text)),
        w -> array(w.start, w.start + 1, w.start + 2)
    )))))
"""


def _compute_baseline_quartiles(
    metrics_df: DataFrame, rules: Sequence[OutlierRule], min_documents: int
) -> DataFrame:
    """Return the lower and upper quartiles of each rule's signal per language and source."""
    sketches = [
        percentile_approx(
            expr(rule.signal).cast("double"), [0.25, 0.75], _SKETCH_ACCURACY
        )
        for rule in rules
    ]
    rollup_df = materialise(
        metrics_df.rollup("lang", "source").agg(
            expr("grouping(lang) + grouping(source) AS merged_keys"),
            expr(f"count(*) >= {min_documents} AS is_enough"),
            array(*sketches).alias("quartiles"),
        ),
        "quality-quartiles",
    )
    corpus_row = rollup_df.filter("merged_keys = 2").first()
    corpus_quartiles = lit(corpus_row["quartiles"] if corpus_row else None)
    languages_df = rollup_df.filter("merged_keys = 1 AND is_enough").selectExpr(
        "lang AS language", "quartiles AS of_language"
    )
    baseline = coalesce(
        when(col("is_enough"), col("quartiles")), "of_language", corpus_quartiles
    )
    return (
        rollup_df.filter("merged_keys = 0")
        .join(languages_df, expr("lang <=> language"), "left")
        .select("lang", "source", baseline.alias("quartiles"))
    )


def _is_outlier(rule: OutlierRule, index: int, iqr_multiplier: float) -> Column:
    lower = col("quartiles")[index][0]
    upper = col("quartiles")[index][1]
    margin = iqr_multiplier * greatest(upper - lower, lit(rule.least_spread))
    signal = expr(rule.signal)
    return ((signal < lower - margin) & rule.below) | (
        (signal > upper + margin) & rule.above
    )
