"""Evaluate premium models with regression metrics and cross-validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count

from scorebook.functions.numbers import regression_metrics
from scorebook.learning.stages import PREDICTION_COLUMN, Regressor
from scorebook.operators.frames import create_small_df
from scorebook.premium.fits import folds, run_fits
from scorebook.premium.policies import ID, LABEL, clean_policies

_FOLD_ERROR_SCHEMA = (
    "model STRING, fold INT, n_test BIGINT, min_id BIGINT, max_id BIGINT, rmse DOUBLE"
)


def join_predictions_to_labels(
    predictions: DataFrame, policies: DataFrame
) -> DataFrame:
    """Join each run's predictions to the actual premiums, excluding outliers and deduplicating both sides."""
    labels_df = (
        clean_policies(policies).select(col(ID).alias("policy_id"), LABEL).distinct()
    )
    return (
        predictions.select("run_id", "policy_id", PREDICTION_COLUMN)
        .distinct()
        .join(labels_df, "policy_id")
    )


def score_logged_runs(predictions: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute regression metrics per run over the output of :func:`join_predictions_to_labels`."""
    metrics = regression_metrics(col(LABEL), col(PREDICTION_COLUMN))
    return (
        join_predictions_to_labels(predictions, policies)
        .groupBy("run_id")
        .agg(count("*").alias("n_pairs"), *metrics)
    )


def cross_validate(
    df: DataFrame, regressors: Mapping[str, Regressor], n_folds: int = 5
) -> DataFrame:
    """Cross-validate on cleaned rows, returning ``rmse`` per ``model`` and fold, and its unweighted mean ``rmse_cv``.

    Folds are contiguous ranges in ID order. For each fold, preprocessing is refitted on the remaining
    folds and shared by all models. The result is empty if there are fewer rows than folds.
    """
    with folds(df, n_folds) as splits:
        fold_errors_df = create_small_df(
            df.sparkSession, run_fits(regressors, splits), _FOLD_ERROR_SCHEMA
        )
    mean_rmse = avg("rmse").over(Window.partitionBy("model"))
    return fold_errors_df.withColumnRenamed("n_test", "n_rows").withColumn(
        "rmse_cv", mean_rmse
    )
