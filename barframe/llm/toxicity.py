"""Toxicity scores from a linear model on character n-grams, scaled by naive Bayes ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012): an n-gram that naive Bayes
finds telling needs only a small weight, so the penalty spares it and falls on the noise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    lit,
    log,
    when,
    xxhash64,
)

from barframe.llm.ngrams import count_ngrams, iter_batch_slices
from barframe.llm.text import text_or_empty
from barframe.shipping import register_pickle_by_value
from barframe.sources.scratch import materialise

register_pickle_by_value(__name__)

NGRAM_LENGTHS = (3, 4, 5, 6)

_HASH_BITS = 22
# An n-gram that has nothing to do with the label reaches this G statistic once in a thousand.
_MIN_G_STATISTIC = 10.83
# In a large sample even a slight lean is significant. Such n-grams are scaled to almost nothing,
# yet they are common and would fill the matrix. So one class must hold an n-gram twice as often.
_MIN_LOG_COUNT_RATIO = math.log(2)
# Features shrink with the root of a text's length, counted from this much, and are near 1 for a
# text of the usual length.
_LEAST_CHARACTERS, _USUAL_CHARACTERS = 200, 2000
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the telling n-grams, and the log-count ratio of each."""

    hashes: np.ndarray
    ratios: np.ndarray

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts as a sparse matrix: the row, the column and the value of each entry."""
        column_of = np.full(1 << _HASH_BITS, -1, np.int32)
        column_of[self.hashes] = np.arange(len(self.hashes))
        is_known = column_of >= 0
        entries = [np.empty((3, 0), np.int64)]
        for part in iter_batch_slices(texts):
            rows, hashes, counts = count_ngrams(
                texts[part], NGRAM_LENGTHS, _HASH_BITS, is_known
            )
            entries.append(np.stack([rows + part.start, column_of[hashes], counts]))
        rows, columns, counts = np.concatenate(entries, axis=1)
        lengths = (
            pc.utf8_length(texts).fill_null(0).to_numpy()[rows] + _LEAST_CHARACTERS
        )
        damping = np.sqrt(_USUAL_CHARACTERS / lengths)
        return rows, columns, self.ratios[columns] * (1 + np.log(counts)) * damping


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on a vocabulary's features."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the chance that the whole ``text`` is toxic. Nothing else enters it.

        A null or empty text scores like one without any telling n-gram. Repeated rows score alike,
        and a column ``score`` is replaced.
        """

        @arrow_udf("double")
        def chance(texts: pa.Array) -> pa.Array:
            rows, columns, values = self.vocabulary.features(texts)
            margins = np.bincount(rows, values * self.weights[columns], len(texts))
            return pa.array(_sigmoid(margins + self.intercept))

        return docs.withColumn("score", chance("text"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    max_features: int = 4096,
    penalty: float = 3.0,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from the texts of at most ``max_training_rows`` labelled documents, drawn at random.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1. The cluster counts the sample's n-grams and
    picks the ``max_features`` most telling ones; only those features are collected for the fit.

    Null ids and labels are ignored, and a null text is empty. An id with several texts gives its
    first in sort order. Copies of a text count once, as toxic if any of their labels says so.
    With one class only, every text gets the same score; without any label that score is 0.5.
    """
    sample = _sample_training_docs(docs, labels, max_training_rows, seed)
    vocabulary = _select_ngram_features(sample, max_features)

    @arrow_udf("ARRAY<STRUCT<column: INT, value: FLOAT>>")
    def features(texts: pa.Array) -> pa.Array:
        rows, columns, values = vocabulary.features(texts)
        fields = [columns.astype(np.int32), values.astype(np.float32)]
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(offsets, entries)

    examples = (
        sample.select("id", "toxic", features("text").alias("x"))
        .toArrow()
        .sort_by("id")
    )
    entries = examples["x"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    matrix = entries.value_parent_indices().to_numpy(), columns, values
    fitted = _fit_logistic(
        matrix, examples["toxic"].to_numpy(), len(vocabulary.hashes), penalty
    )
    return ToxicityModel(vocabulary, fitted[:-1], fitted[-1])


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, rows: int, seed: int
) -> DataFrame:
    """The ids are drawn first. Their bound makes the broadcast safe, so the corpus stays put."""
    drawn = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(boolean(toxic))) AS toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(rows)
    )
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(drawn), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(expr("min(text) AS text"))
        .groupBy("text")
        .agg(expr("min(doc_id) AS id"), expr("max(toxic) AS toxic"))
    )
    return materialise(texts, "toxicity-sample")


def _select_ngram_features(sample: DataFrame, max_features: int) -> Vocabulary:
    """Rank the n-grams by a G test of their presence against the label."""
    toxic, clean = sample.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not (toxic and clean):
        return Vocabulary(np.empty(0, np.int64), np.empty(0))
    total = toxic + clean
    share = (col("in_toxic") + col("in_clean")) / total
    cells = [
        (col("in_toxic"), share * toxic),
        (col("in_clean"), share * clean),
        (toxic - col("in_toxic"), (1 - share) * toxic),
        (clean - col("in_clean"), (1 - share) * clean),
    ]
    terms = [
        when(seen > 0, 2 * seen * log(seen / due)).otherwise(0) for seen, due in cells
    ]
    # Smoothing both rates by the same amount keeps a rare n-gram neutral, however rare a class is.
    toxic_rate = col("in_toxic") / toxic + 2 / total
    clean_rate = col("in_clean") / clean + 2 / total
    counts = (
        sample.mapInArrow(_count_by_class, "hash BIGINT, in_clean INT, in_toxic INT")
        .groupBy("hash")
        .agg(expr("sum(in_clean) AS in_clean"), expr("sum(in_toxic) AS in_toxic"))
        .withColumn("evidence", sum(terms))
        .withColumn("ratio", log(toxic_rate / clean_rate))
        .filter(
            (col("evidence") >= _MIN_G_STATISTIC)
            & (F.abs("ratio") >= _MIN_LOG_COUNT_RATIO)
        )
        .orderBy(desc("evidence"), "hash")
        .limit(max_features)
        .toArrow()
    )
    return Vocabulary(counts["hash"].to_numpy(), counts["ratio"].to_numpy())


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram of a task, the number of its clean and toxic texts that hold it."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for part in iter_batch_slices(batch["text"]):
            rows, hashes, _ = count_ngrams(
                batch["text"][part], NGRAM_LENGTHS, _HASH_BITS
            )
            np.add.at(
                counts.reshape(-1),
                labels[part][rows] << _HASH_BITS | hashes,
                np.int32(1),
            )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([seen, *counts[:, seen]], ["hash", "in_clean", "in_toxic"])


def _fit_logistic(
    matrix: tuple[np.ndarray, ...], labels: np.ndarray, width: int, penalty: float
) -> np.ndarray:
    """The weights and, last, the intercept, by Newton steps that conjugate gradients solve."""
    rows, columns, values = matrix
    # A slight penalty keeps the intercept finite if there is only one class.
    penalties = np.append(np.full(width, penalty), 1e-2)

    def margins(model: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * model[columns], len(labels)) + model[-1]

    def per_weight(per_row: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * per_row[rows], width), per_row.sum()
        )

    def loss(model: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * margins(model)).sum()
            + penalties @ model**2 / 2
        )

    def newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        step = np.zeros_like(gradient)
        residual = -gradient
        direction = -gradient
        while residual @ residual > 0.01 * (gradient @ gradient):
            bent = per_weight(curvature * margins(direction)) + penalties * direction
            length = (residual @ residual) / (direction @ bent)
            step = step + length * direction
            previous = residual
            residual = residual - length * bent
            direction = (
                residual + (residual @ residual) / (previous @ previous) * direction
            )
        return step

    model = np.zeros(width + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        chances = _sigmoid(margins(model))
        gradient = per_weight(chances - labels) + penalties * model
        step, before = newton_step(gradient, chances * (1 - chances)), loss(model)
        if -(gradient @ step) <= 1e-8 * (1 + before):
            return model
        while loss(model + step) > before:
            step /= 2
        model += step
    raise RuntimeError("the toxicity model did not converge")


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
