"""Data profiling queries for the raw history and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import profiling
from barframe.queries import inputs
from barframe.schemas import LABEL, NUMERIC_COLUMNS
from barframe.sources.tables import read_table


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature table's numeric columns by year: nulls, min, max, mean and spread."""
    return profiling.yearly_profile(inputs.features(spark, data_dir), NUMERIC_COLUMNS)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the feature table's numeric columns across all symbols."""
    return profiling.quantiles(inputs.features(spark, data_dir), NUMERIC_COLUMNS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the training table's numeric columns and label."""
    correlations_df = profiling.correlations(
        inputs.training(spark, data_dir), (*NUMERIC_COLUMNS, LABEL)
    )
    return correlations_df.filter("feature_a < feature_b")


def raw_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and approximate distinct symbols and bars by month, by year and overall."""
    return profiling.estimate_distinct_counts(read_table(spark, data_dir, "raw_bars"))
