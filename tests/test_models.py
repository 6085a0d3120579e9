"""Tests comparing models with NumPy references and with simple baselines on held-out days."""

import datetime
import functools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from barframe.models import structure
from barframe.models.evaluation import evaluate
from barframe.models.kmeans import fit_kmeans
from barframe.operators.features import add_features
from barframe.queries import models
from tests.builders import make_clean_df, series, table
from tests.comparison import run_reference_sql

pytestmark = pytest.mark.slow

KEY = ["symbol", "date"]


@functools.cache
def exact(name: str, data_dir: str) -> pd.DataFrame:
    return (
        run_reference_sql(name, data_dir)
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


@pytest.fixture
def training(sample_dir) -> pd.DataFrame:
    return exact("training_set", sample_dir)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = int(labels.sum())
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def join_with_expected(result_df, expected_pdf: pd.DataFrame) -> pd.DataFrame:
    """Join the result to the expected rows on ``KEY`` and assert that they match one-to-one.

    Result columns that also appear in the expected rows get the ``_got`` suffix.
    """
    actual_pdf = result_df.toPandas()
    joined_pdf = actual_pdf.merge(
        expected_pdf, on=KEY, suffixes=("_got", ""), validate="1:1"
    )
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf) > 0
    return joined_pdf


def assert_auc_near_last_move_baseline(rows: pd.DataFrame, label_col: str) -> None:
    assert rows.p_up.between(0, 1).all()
    baseline_auc = auc(rows[label_col], np.sign(rows.close - rows.lag_close_1d))
    assert auc(rows[label_col], rows.p_up) >= baseline_auc - 0.02


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_range_forecast_matches_numpy_least_squares(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for symbol, pdf in exact("feature_table", data_dir).groupby("symbol"):
        x = np.column_stack([np.ones(len(pdf)), pdf.volatility_abs, pdf.atr_14])
        train_mask = (
            pdf.atr_14.notna() & (pdf.volume > 0) & (pdf.volume.shift(-1) > 0)
        ).to_numpy()
        if train_mask.sum() < 30:
            continue
        x_train = x[train_mask]
        y_train = pdf.volatility_abs.shift(-1)[train_mask]
        expected[symbol] = [train_mask.sum(), *[None] * 5]
        has_variance = x_train[:, 1:].std(axis=0, ddof=1).min() >= 1e-6
        if has_variance and np.corrcoef(x_train[:, 1:].T)[0, 1] ** 2 <= 0.9999:
            weights = np.linalg.lstsq(x_train, y_train)[0]
            rmse = np.sqrt(np.mean((y_train - x_train @ weights) ** 2))
            expected[symbol][1:] = [*weights, rmse, x[-1] @ weights]
    actual = {
        row.symbol: list(row[1:])
        for row in models.range_forecast(spark, data_dir).collect()
    }
    assert actual == {
        symbol: pytest.approx(fit, abs=1e-7) for symbol, fit in expected.items()
    }


@pytest.mark.parametrize("distinct", [1, 3, 4, 6])
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(spark, distinct):
    values = [0.1] * 1000 + [0.1 + step**2 for step in range(distinct)]
    points_df = table(spark, [(value,) for value in values], "x DOUBLE")
    cluster_col, centroids = fit_kmeans(points_df, ["x"], lit(0), clusters=4)
    assert (
        points_df.select(cluster_col).distinct().count()
        == len(centroids)
        == min(distinct, 4)
    )


def test_pca_excludes_constant_features(spark):
    df = spark.range(0, 50, 1, 7).selectExpr("id AS x", "-id AS y", "0.1D AS constant")
    actual_pdf = structure.principal_components(df).toPandas()
    assert set(actual_pdf.feature) == {"x", "y"}
    assert list(actual_pdf.variance_share) == pytest.approx([1, 1, 0, 0])


def test_flags_wide_range_on_low_volume_as_multivariate_outlier(spark):
    rng = np.random.default_rng(2)
    activity = rng.uniform(-0.6, 0.6, 400)
    bars = series((100 + rng.normal(0, 0.1, 400)).tolist())
    for n, row in enumerate(bars):
        log_range, log_volume = (
            (0.45, -0.45) if n == 300 else (activity[n], activity[n])
        )
        row.update(
            high=row["close"] + np.exp(log_range),
            low=row["close"],
            volume=1000 * np.exp(log_volume),
        )
    features_df = add_features(make_clean_df(spark, bars))
    actual_pdf = structure.abnormal_days(features_df).orderBy("date").toPandas()

    z_scores = actual_pdf[["range_z", "volume_z", "momentum_z"]].to_numpy()
    corr_matrix = 0.95 * z_scores.T @ z_scores / len(z_scores)
    np.fill_diagonal(corr_matrix, 1)
    np.testing.assert_allclose(
        actual_pdf.score**2,
        (z_scores @ np.linalg.inv(corr_matrix) * z_scores).sum(axis=1),
    )
    assert actual_pdf.score.idxmax() == 300 and actual_pdf.is_abnormal[300]
    assert np.abs(z_scores[300]).max() < 2.5 and not actual_pdf.is_spike[300]


def test_evaluation_metrics(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2), (1, 0.2)]
    (metrics,) = evaluate(
        table(spark, rows, "label INT, p DOUBLE"), "label", "p"
    ).collect()
    log_loss = -np.log([0.9, 0.5, 0.5, 0.8, 0.2]).mean()
    assert tuple(metrics) == pytest.approx((5, 3 / 5, log_loss, 4 / 6))


@pytest.mark.parametrize("lowest, span", [(0, 1e-5), (0.3, 1e-9), (0, 1)])
def test_auc_matches_rank_based_auc_at_any_score_scale(spark, lowest, span):
    rng = np.random.default_rng(0)
    probabilities = pd.Series(rng.integers(301, size=2000) / 300)
    labels = (rng.random(2000) < probabilities).astype(int)
    scores = lowest + span * probabilities
    scored_df = table(spark, zip(labels, scores), "label INT, p DOUBLE")
    assert evaluate(scored_df, "label", "p").first().auc == pytest.approx(
        auc(labels, scores), 1e-12
    )
