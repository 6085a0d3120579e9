"""Batch scoring of each delivery's new days with a previously fitted direction model."""

from pyspark.sql import DataFrame, SparkSession

from barframe.models.direction import fit_direction_model, score_new_days
from barframe.models.logistic import LogisticModel
from barframe.operators.calendar import date_bounds
from barframe.operators.features import add_features
from barframe.operators.labels import training_set, with_next_close
from barframe.schemas import BAR_KEY
from barframe.sources.keyed_table import KeyedTable
from barframe.sources.parquet import ParquetTable


class DirectionScorer:
    """Persists a model, each symbol's last date at fit time, and the scores for later days."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.model_path = f"{folder}/model.json"
        self.last_known = ParquetTable(spark, f"{folder}/last_known")
        self.scores = KeyedTable(spark, f"{folder}/scores", BAR_KEY)

    def fit(self, clean: DataFrame) -> None:
        """Fit the model on clean history and save it."""
        features = add_features(with_next_close(clean))
        fit_direction_model(training_set(features)).save(self.spark, self.model_path)
        self.last_known.overwrite(date_bounds(clean))

    def score(self, clean: DataFrame) -> None:
        """Score the days after the training history. ``clean`` must contain complete series.

        Scores are upserted, so rescoring a day backfills its outcome once that is known.
        """
        model = LogisticModel.load(self.spark, self.model_path)
        features = add_features(with_next_close(clean))
        self.scores.upsert(score_new_days(model, features, self.last_known.read()))

    def read(self) -> DataFrame:
        """Return all saved scores."""
        return self.scores.read()
