"""Save and load trained classifiers, so that other jobs can score later crawls with the same model.

Each model is a single NumPy archive of plain arrays on any file system that Spark can access.
Pickle is disabled, so loading executes no code. Loading a partially written file raises an error.
"""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from barframe.llm.language import LanguageModel
from barframe.llm.toxicity import ToxicityModel, Vocabulary
from barframe.sources.files import FileSystemClient


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a language model to a file."""
    _save_arrays(
        spark, path, idf=model.idf, centroids=model.centroids, languages=model.languages
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a language model. Its predictions are identical to those of the saved model."""
    arrays = _load_arrays(spark, path)
    return LanguageModel(
        arrays["idf"], arrays["centroids"], tuple(arrays["languages"].tolist())
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a toxicity model to a file."""
    ngrams = {"hashes": model.vocabulary.hashes, "ratios": model.vocabulary.ratios}
    _save_arrays(
        spark, path, **ngrams, weights=model.weights, intercept=model.intercept
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a toxicity model. Its scores are identical to those of the saved model."""
    arrays = _load_arrays(spark, path)
    vocabulary = Vocabulary(arrays["hashes"], arrays["ratios"])
    return ToxicityModel(vocabulary, arrays["weights"], float(arrays["intercept"]))


def _save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    FileSystemClient(spark).write_bytes(path, archive.getvalue())


def _load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    with np.load(
        io.BytesIO(FileSystemClient(spark).read_bytes(path)), allow_pickle=False
    ) as archive:
        return dict(archive)
