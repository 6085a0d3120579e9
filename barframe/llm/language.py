"""Language identification using a nearest-centroid classifier over TF-IDF vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    row_number,
    when,
    xxhash64,
)

from barframe.llm.groups import uniform
from barframe.llm.ngrams import count_ngrams, iter_batch_slices
from barframe.llm.rows import pack_row, unpack_row
from barframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3)

_HASH_BITS = 14
_DIMENSIONS = 1 << _HASH_BITS
# Even a one- or two-word text should reach this cosine similarity with its own language.
_MIN_ATTAINABLE_COSINE = 0.3


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights of the hashed n-grams, and unit-length ``centroids`` with their ``languages``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]

    def predict(self, docs: DataFrame, max_distance: float = 0.35) -> DataFrame:
        """Add ``nearest_lang``, its centroid's cosine similarity as ``score``, and ``language``.

        ``language`` is the nearest language, or ``und`` if the distance exceeds ``max_distance``,
        as it does for unknown languages. Sampling noise lowers a short text's similarity to every
        centroid, so the distance is normalized as ``1 - score / attainable cosine``.

        The prediction depends only on the full text, so duplicate rows get the same result. Ties
        go to the first language by name. If the text is null or has no letters, or the model is
        empty, both language columns are ``und`` and the score is 0. Existing columns with the
        output names are overwritten.
        """
        idf, centroids = self.idf, self.centroids

        @arrow_udf("STRUCT<centroid: BIGINT, score: DOUBLE, distance: DOUBLE>")
        def find_nearest_centroid(texts: pa.Array) -> pa.Array:
            cosines = np.zeros((len(texts), max(len(centroids), 1)))
            attainable = np.ones(len(texts))
            for span in iter_batch_slices(texts):
                vectors, attainable[span] = _tfidf_unit_vectors(texts[span], idf)
                cosines[span, : len(centroids)] = vectors @ centroids.T
            # Round off floating-point error, which varies with the shape of the matrix product.
            scores = cosines.max(axis=1).round(6).clip(0, 1)
            fields = [cosines.argmax(axis=1), scores, 1 - scores / attainable]
            return pa.StructArray.from_arrays(fields, ["centroid", "score", "distance"])

        label = get(lit(list(self.languages)).cast("array<string>"), "match.centroid")
        label = coalesce(when(col("has_letter"), label), lit(UNDETERMINED))
        matched = docs.select(
            pack_row(docs),
            _has_letter().alias("has_letter"),
            find_nearest_centroid("text").alias("match"),
        )
        exceeds_max_distance = col("match.distance") > max_distance
        output_columns = {
            "nearest_lang": label,
            "score": when(col("has_letter"), col("match.score")).otherwise(0.0),
            "language": when(exceeds_max_distance, UNDETERMINED).otherwise(label),
        }
        return unpack_row(matched.withColumns(output_columns), *output_columns)


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_rows_per_language: int = 600,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Document frequencies are computed over all rows. Each language's centroids are then fitted on
    a random sample of at most ``max_rows_per_language`` rows, which is not deduplicated.
    ``max_languages`` bounds the model size, and exceeding it raises ``ValueError``. Empty input
    produces an empty model.
    """
    labeled = docs.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    labeled = labeled.withColumn("lot", uniform(xxhash64(lit(seed), "doc_id", "text")))
    lang_stats = labeled.groupBy("lang").agg(
        expr("count(*) AS rows"), expr("min(lot) AS lowest_lot")
    )
    lang_stats = lang_stats.limit(max_languages + 1).collect()
    if len(lang_stats) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not lang_stats:
        return LanguageModel(np.ones(_DIMENSIONS), np.empty((0, _DIMENSIONS)), ())
    idf = _inverse_document_frequencies(
        labeled, sum(stats.rows for stats in lang_stats)
    )

    @arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        matrices = (
            _tfidf_unit_vectors(texts[span], idf)[0]
            for span in iter_batch_slices(texts)
        )
        return pa.array(
            [row.tobytes() for matrix in matrices for row in matrix.astype(np.float16)]
        )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        rows = sample.sort_by("rank")["vector"].to_pylist()
        vectors = np.array([np.frombuffer(row, np.float16) for row in rows], np.float32)
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        return pa.table(
            {"lang": sample["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    clusters = (
        _sample_per_language(labeled, lang_stats, max_rows_per_language)
        .select("lang", "rank", vectorize("text").alias("vector"))
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang STRING, centroid ARRAY<FLOAT>")
        .toArrow()
        .sort_by("lang")
    )
    centroids = np.stack(clusters["centroid"].to_numpy()).astype(np.float64)
    return LanguageModel(idf, centroids, tuple(clusters["lang"].to_pylist()))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _inverse_document_frequencies(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_DIMENSIONS, np.int64)
        for batch in batches:
            for span in iter_batch_slices(batch["text"]):
                doc_freqs += np.bincount(
                    _count_text_ngrams(batch["text"][span])[1], minlength=_DIMENSIONS
                )
        seen_hashes = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            [seen_hashes, doc_freqs[seen_hashes]], ["hash", "holders"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "hash BIGINT, holders BIGINT"
    )
    counts = (
        partial_counts.groupBy("hash").agg(expr("sum(holders) AS holders")).toArrow()
    )
    doc_freqs = np.bincount(
        counts["hash"].to_numpy(), counts["holders"].to_numpy(), _DIMENSIONS
    )
    return np.log((1 + num_docs) / (1 + doc_freqs)) + 1


def _sample_per_language(
    docs: DataFrame, lang_stats: list[Row], rows: int
) -> DataFrame:
    """Sample at most ``rows`` rows per language.

    Each language is first downsampled map-side to slightly more than ``rows`` to limit the shuffle.
    The row with the lowest random key (``lot``) is always kept. Otherwise, a language consisting
    of many duplicates of one row would usually be dropped.
    """
    fractions = lit(
        [max((rows + 50) / stats.rows, stats.lowest_lot) for stats in lang_stats]
    )
    fraction = map_from_arrays(lit([stats.lang for stats in lang_stats]), fractions)[
        col("lang")
    ]
    sampled = docs.filter(col("lot") <= fraction)
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return sampled.withColumn("rank", rank).filter(col("rank") <= rows)


def _count_text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return count_ngrams(texts, NGRAM_LENGTHS, _HASH_BITS)


def _tfidf_unit_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit TF-IDF vector and attainable cosine with its own language's profile.

    The variance of a count is roughly the count itself, so that part of its square is noise.
    """
    rows, hashes, counts = _count_text_ngrams(texts)
    # With raw term frequencies, the longer part of a mixed-language text determines the result.
    # Sublinear scaling would favour the part with more distinct n-grams.
    weights = counts * idf[hashes]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    vectors = np.zeros((len(texts), _DIMENSIONS))
    vectors[rows, hashes] = weights
    signal = np.bincount(rows, weights**2 * (1 - 1 / counts), len(texts))
    return vectors, np.sqrt(signal).clip(_MIN_ATTAINABLE_COSINE)


def _spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit at most ``num_clusters`` unit centroids, iterating until mean similarity converges.

    ``vectors`` must be in random order, because the first ones are the initial centroids.
    """
    centroids = vectors[:num_clusters]
    prev_score = -1.0
    while True:
        cosines = vectors @ centroids.T
        assignments = cosines.argmax(axis=1)
        similarities = cosines.max(axis=1)
        membership = assignments == np.unique(assignments)[:, None]
        centroids = membership.astype(np.float32) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-30)
        if similarities.mean() <= prev_score + 1e-6:
            return centroids
        prev_score = similarities.mean()
