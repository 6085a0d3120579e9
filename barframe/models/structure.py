"""Unsupervised models of the features: market regime clustering, PCA and anomaly detection."""

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, expr, lit

from barframe.functions.numbers import TOLERANCE
from barframe.functions.windows import DAILY, Series
from barframe.models.kmeans import fit_kmeans
from barframe.models.logistic import with_predictors
from barframe.operators.cleaning import filter_traded
from barframe.operators.profiling import correlations
from barframe.operators.spikes import with_spike_flag
from barframe.schemas import BAR_KEY, LABEL
from barframe.sources.literals import create_local_df
from barframe.sources.scratch import materialise

REGIME_FEATURES = {
    "momentum": "rsi_14 / 100",
    "band_position": "(close - bb_lower) / (bb_upper - bb_lower)",
    "activity": "coalesce(try_divide(volume, volume + ma_vol_7d), 0)",
}
_MIN_BAND_WIDTH = 1e-6

# Daily features, each normalised by the symbol's own trailing baseline.
ANOMALY_FEATURES = {
    "range": "try_divide(volatility_abs, usual_range)",
    "volume": "ln(try_divide(volume, usual_volume))",
    "momentum": "try_divide(close - lag_close_1d, usual_range)",
}
# The Mahalanobis distance that a trivariate normal exceeds with probability 0.001.
ANOMALY_THRESHOLD = 4.03
# Slight shrinkage keeps the correlation matrix invertible.
_CORRELATION_SHRINKAGE = 0.95


def indicator_regimes(training: DataFrame, folder: str, regimes: int = 4) -> DataFrame:
    """Cluster all days by :data:`REGIME_FEATURES` and save the ``centres`` under ``folder``.

    Clusters are initialised as quantile buckets of band position and numbered by its ascending mean.
    """
    valid_days = training.filter(f"bb_upper - bb_lower > {_MIN_BAND_WIDTH}")
    points = materialise(
        with_predictors(valid_days, REGIME_FEATURES, *BAR_KEY), "regime-points"
    )
    quantiles = points.approxQuantile(
        "band_position", [n / regimes for n in range(1, regimes)], 0.001
    )
    initial_cluster = expr(
        " + ".join(["0", *[f"int(band_position > {q!r}D)" for q in quantiles]])
    )
    feature_cols = list(REGIME_FEATURES)
    cluster, means = fit_kmeans(points, feature_cols, initial_cluster, regimes)

    band_position_idx = feature_cols.index("band_position")
    sorted_labels = sorted(
        means, key=lambda label: (means[label][band_position_idx], means[label])
    )
    create_local_df(
        training.sparkSession,
        [(regime, *means[label]) for regime, label in enumerate(sorted_labels)],
        ", ".join(["regime INT", *[f"{name} DOUBLE" for name in feature_cols]]),
    ).write.mode("overwrite").parquet(f"{folder}/centres")
    rank = array_position(lit(sorted_labels).cast("array<int>"), cluster)
    return points.withColumn("regime", (rank - 1).cast("int"))


def principal_components(training: DataFrame, components: int = 5) -> DataFrame:
    """Return the top eigenvectors of the feature correlation matrix, one row per ``loading``.

    Constant features are excluded. Each component is signed so its largest loading is positive.
    Only the correlation matrix is collected, and its size depends only on the number of features.
    """
    columns = [name for name in training.columns if name not in (*BAR_KEY, LABEL)]
    pairs = correlations(training, columns).filter("correlation IS NOT NULL").collect()
    features = sorted(row.feature_a for row in pairs if row.feature_a == row.feature_b)
    matrix = np.eye(len(features))
    for row in pairs:
        a = features.index(row.feature_a)
        b = features.index(row.feature_b)
        matrix[a, b] = matrix[b, a] = row.correlation

    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    loadings = []
    for rank, idx in enumerate(np.argsort(-eigenvalues)[:components], start=1):
        vector = eigenvectors[:, idx] * np.sign(
            eigenvectors[np.abs(eigenvectors[:, idx]).argmax(), idx]
        )
        variance_share = max(float(eigenvalues[idx]), 0.0) / len(features)
        loadings += [
            (rank, name, variance_share, value)
            for name, value in zip(features, vector.tolist())
        ]
    schema = "component INT, feature STRING, variance_share DOUBLE, loading DOUBLE"
    return create_local_df(training.sparkSession, loadings, schema)


def abnormal_days(features: DataFrame, series: Series = DAILY) -> DataFrame:
    """Compute a multivariate anomaly score for each traded day from its range, volume and move.

    ``score`` is the Mahalanobis distance of :data:`ANOMALY_FEATURES` from the series mean. It also
    detects unusual combinations of otherwise normal values, such as a wide range on thin volume.
    Undefined features, as during warm-up, are imputed with the mean. Like ``is_spike``, which is
    included for comparison, the score uses the full history and so has look-ahead bias.
    """
    baselines = {
        "usual_range": series.previous("atr_14"),
        "usual_volume": series.previous("ma_vol_7d"),
    }
    traded_days = filter_traded(
        with_spike_flag(features, series=series).withColumns(baselines)
    )
    predictors = with_predictors(
        traded_days, ANOMALY_FEATURES, *series.row_key, "is_spike"
    )
    standardised = _with_z_scores(predictors, ANOMALY_FEATURES, series)
    x, y, z = (f"{name}_z" for name in ANOMALY_FEATURES)
    correlation_cols = {
        name: series.whole(f"avg({_CORRELATION_SHRINKAGE} * {left} * {right})")
        for name, left, right in (("xy", x, y), ("xz", x, z), ("yz", y, z))
    }
    # The inverse of a 3 x 3 correlation matrix is its adjugate over its determinant.
    squared_distance = f"""(
        (1 - yz * yz) * {x} * {x} + (1 - xz * xz) * {y} * {y} + (1 - xy * xy) * {z} * {z}
        + 2 * ((xz * yz - xy) * {x} * {y} + (xy * yz - xz) * {x} * {z} + (xy * xz - yz) * {y} * {z})
    ) / (1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz)"""
    magnitudes = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in ANOMALY_FEATURES
    )
    return (
        standardised.withColumns(correlation_cols)
        .selectExpr("*", f"sqrt(greatest({squared_distance}, 0)) AS score")
        .selectExpr(
            *series.row_key,
            x,
            y,
            z,
            "score",
            f"IF(score > 0, greatest({magnitudes}).name, 'none') AS main_factor",
            f"score > {ANOMALY_THRESHOLD} AS is_abnormal",
            "is_spike",
        )
    )


def _with_z_scores(
    rows: DataFrame, columns: Collection[str], series: Series
) -> DataFrame:
    """Add the z-score ``<column>_z``, which is 0 if the value is null or constant in its series."""
    means = {f"{name}_mean": series.whole(f"avg({name})") for name in columns}
    stddevs = {f"{name}_std": series.whole(f"stddev_pop({name})") for name in columns}
    z_scores = [
        f"IF({name}_std > {TOLERANCE}, coalesce({name} - {name}_mean, 0) / {name}_std, 0)"
        f" AS {name}_z"
        for name in columns
    ]
    return rows.withColumns({**means, **stddevs}).selectExpr("*", *z_scores)
