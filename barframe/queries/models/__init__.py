"""Queries that fit and apply models to the training data."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barframe.models import structure, volatility
from barframe.operators.features import (
    add_features,
    with_average_true_range,
    with_moving_averages,
)
from barframe.plans.scoring import DirectionScorer
from barframe.queries import inputs
from barframe.sources.scratch import new_output_folder

HOLDOUT_START_DATE = datetime.date(2024, 7, 1)


def direction_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a direction model on the history, then score the new days from the feed."""
    scorer = DirectionScorer(spark, new_output_folder(spark, "daily-scores"))
    scorer.fit(inputs.clean(spark, data_dir))
    scorer.score(inputs.clean_after_feed(spark, data_dir))
    return scorer.read()


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next-day range with a linear model of the current range and ATR."""
    return volatility.range_forecast(
        with_average_true_range(inputs.ranges(spark, data_dir))
    )


def spike_risk(
    spark: SparkSession,
    data_dir: str,
    holdout_start: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict the probability of a next-day spike over the holdout period."""
    output_dir = new_output_folder(spark, "spike-risk")
    features_df = add_features(
        volatility.with_range_windows(inputs.ranges(spark, data_dir))
    )
    return volatility.spike_risk(features_df, holdout_start, output_dir)


def indicator_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster training rows into four market regimes by momentum, band position and volume."""
    output_dir = new_output_folder(spark, "regimes")
    return structure.indicator_regimes(inputs.training(spark, data_dir), output_dir)


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five principal components of the features by explained variance."""
    return structure.principal_components(inputs.training(spark, data_dir))


def abnormal_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score per traded day from range, volume and momentum."""
    features_df = with_average_true_range(
        with_moving_averages(inputs.ranges(spark, data_dir))
    )
    return structure.abnormal_days(features_df)
