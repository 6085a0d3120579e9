"""Predefined ``(spark, data_dir)`` queries that run each corpus operator over a full table.

They return counts and digests instead of text, so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barframe.llm import (
    chat,
    language,
    mixing,
    packing,
    personal_data,
    quality,
    sharding,
    toxicity,
)
from barframe.llm.exact_dedup import find_exact_duplicates
from barframe.llm.near_dedup import find_near_duplicates
from barframe.llm.tables import read_corpus_table
from barframe.llm.text import normalise_whitespace, text_or_empty

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 equal-count shards stratified by source."""
    text = text_or_empty()
    records_df = _documents(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(records_df, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the ``certain`` kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    certain_kinds = [
        recogniser.kind
        for recogniser in personal_data.RECOGNISERS
        if recogniser.certain
    ]
    return personal_data.find_personal_data(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("top_score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    clusters_df = find_near_duplicates(
        _documents(spark, data_dir).select("doc_id", "text")
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then hash the turns and replies parsed back from them."""

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    examples_df = chat.expand_replies(turns, keep_unanswered=True).select(
        "conv_id",
        when(col("is_last"), chat.parse_turns(col("text"))).alias("turns"),
        struct("example", chat.extract_trained_text().alias("text")).alias("reply"),
        length("text").alias("characters"),
    )
    transcript = array_join(transform("turns", format_turn), "")
    conversations_df = examples_df.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(transcript, 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("characters").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and the size of each document's exact-duplicate group."""
    digest = sha2(normalise_whitespace(text_or_empty()), 256).alias("text_sha256")
    groups_df = find_exact_duplicates(
        _documents(spark, data_dir).select("doc_id", "text", digest)
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


# Reference implementation in DuckDB SQL. Assumes that ids are unique.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = min(doc_id) OVER equals AS kept, sha256(spaced) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
    FROM documents
)
WINDOW equals AS (PARTITION BY spaced)
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with sources weighted 5, 2, 1, 5, ... in name order."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "source")
    plan_df = mixing.plan_mixture(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, ``kept`` flag and failed outlier rules."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality.evaluate_quality(docs).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    chunks_df = packing.tokenize_and_chunk(docs, get_tokenizer_path()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_pieces(chunks_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = _is_held_out(0, folds=5)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = toxicity.train_toxicity_model(docs, labels_df).score(docs)
    return scored_df.select(
        "doc_id", held_out, "score", expr("int(score >= 0.5) AS predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with 25% of the documents held out.

    ``lang_accepted`` is the predicted language, or ``und`` if the text is too far from it.
    """
    docs = _documents(spark, data_dir)
    held_out = _is_held_out(2, folds=4)
    model = language.train_language_model(docs.filter(~held_out))
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id",
        held_out,
        col("nearest_lang").alias("lang_pred"),
        "score",
        col("language").alias("lang_accepted"),
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_held_out(fold: int, folds: int) -> Column:
    """Return a ``held_out`` flag for rows whose id hashes to ``fold``. Null ids are in no fold."""
    return expr(f"crc32(string(doc_id)) % {folds} <=> {fold}").alias("held_out")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
