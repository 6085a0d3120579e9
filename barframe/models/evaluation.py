"""Evaluation metrics for a binary classifier's held-out scores."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barframe.functions.windows import Series
from barframe.sources.parquet import save_parquet

logger = logging.getLogger(__name__)

# Scores are binned for sorting on the log-odds scale, which also spreads out very small ones.
_BINS_PER_LOGIT = 1000
_MIN_PROBABILITY = 1e-15


def evaluate(
    scored: DataFrame, label: str, score: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``accuracy``, ``log_loss`` and ``auc``, overall or by ``groups``.

    ``auc`` is exact, with ties counting half, and is null unless both classes are present. Scores
    are ranked within bins, so only the per-bin aggregates are shuffled to a single task.
    """
    eps = _MIN_PROBABILITY
    likelihood = f"greatest(IF({label} = 1, {score}, 1 - {score}), {eps})"
    log_odds = f"ln(greatest(score, {eps}) / greatest(1 - score, {eps}))"
    score_stats = scored.groupBy(*groups, expr(f"{score} AS score")).agg(
        expr(f"count_if({label} = 1) AS ones"),
        expr(f"count_if({label} = 0) AS zeros"),
        expr(f"count_if(({score} >= 0.5) = ({label} = 1)) AS hits"),
        expr(f"-sum(ln({likelihood})) AS loss"),
    )
    bin_stats = (
        score_stats.withColumn("band", expr(f"floor({log_odds} * {_BINS_PER_LOGIT})"))
        .withColumn(
            "zeros_so_far", Series((*groups, "band"), "score").so_far("sum(zeros)")
        )
        .groupBy(*groups, "band")
        .agg(
            *[F.sum(name).alias(name) for name in ("ones", "zeros", "hits", "loss")],
            expr("sum(ones * (zeros_so_far - zeros / 2)) AS pairs_within"),
        )
    )
    concordant_pairs = "sum(pairs_within + double(ones) * (zeros_so_far - zeros))"
    return (
        bin_stats.withColumn(
            "zeros_so_far", Series(tuple(groups), "band").so_far("sum(zeros)")
        )
        .groupBy(*groups)
        .agg(
            expr("coalesce(sum(ones + zeros), 0) AS row_count"),
            expr("sum(hits) / sum(ones + zeros) AS accuracy"),
            expr("sum(loss) / sum(ones + zeros) AS log_loss"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(ones)) * sum(zeros)) AS auc"
            ),
        )
    )


def save_with_report(
    scored: DataFrame, folder: str, label: str, score: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Save ``scores`` and ``metrics`` under ``folder``, log the metrics and return the scores."""
    saved_scores = save_parquet(scored, f"{folder}/scores")
    metrics = save_parquet(
        evaluate(saved_scores, label, score, groups), f"{folder}/metrics"
    )
    for row in metrics.collect():
        logger.info("held-out %s: %s", label, row.asDict())
    return saved_scores
