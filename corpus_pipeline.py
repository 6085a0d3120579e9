"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's full output.
All but the last return whole input rows with the schema unchanged. See the operators' docstrings
for how nulls, empty texts and duplicate rows are handled. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from barframe.llm.exact_dedup import drop_exact_duplicates
from barframe.llm.mixing import mix_sources, assign_cyclic_weights
from barframe.llm.near_dedup import drop_near_duplicates
from barframe.llm.packing import tokenize_and_chunk, pack_pieces
from barframe.llm.quality import drop_low_quality
from barframe.llm.queries import SOURCE_WEIGHTS, get_tokenizer_path
from barframe.llm.saved_stages import load_or_compute_stage
from barframe.llm.tables import read_corpus_table
from barframe.sources.files import FileSystemClient
from barframe.sources.scratch import get_shared_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalised text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingles, similarity threshold 0.75)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so each source's word share matches its weight."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A document repeated by mixing is packed once per copy. Only ``doc_id`` and ``text`` are read.
    """
    packed_df = pack_pieces(
        tokenize_and_chunk(docs.select("doc_id", "text"), get_tokenizer_path())
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on a folder's ``documents``, saving each result as Parquet for the next.

    Results under ``output`` are kept, and a rerun with the same folder resumes at the first stage
    that is incomplete or whose input has changed. Without ``output``, results are stored in the
    shared folder until the application ends.
    """
    folder = output or FileSystemClient(spark).make_temporary_folder(
        get_shared_folder(spark)
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute_stage(
            folder, name, docs, partial(stage, spark, docs, sf_dir)
        )
    return docs
