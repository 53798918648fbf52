"""Estimate confidence that the promoted run is the best, using a paired bootstrap of the runs' errors.

Policies are hashed into a fixed number of buckets, each run's errors are summed per bucket, and the buckets are
resampled with Poisson weights (Chamandy et al., 2012). Predictions are therefore scanned once, and the resampling
cost is independent of their count. All runs use the same weights, which cancels out their shared sampling noise.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    crc32,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from scorebook.functions.numbers import SEED, log_error
from scorebook.learning.stages import PREDICTION_COLUMN
from scorebook.operators.frames import create_small_df
from scorebook.premium.policies import LABEL
from scorebook.premium.registry import promotion_sort_key

N_BUCKETS = 1024
MAX_RESAMPLES = 10_000

# Resample index reserved for the observed sample, where every bucket has weight 1.
_OBSERVED_RESAMPLE = 0


def compare_runs(
    runs: DataFrame,
    labeled_predictions: DataFrame,
    n_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return bootstrap statistics for each run that is eligible for promotion.

    ``labeled_predictions`` is the output of ``evaluation.join_predictions_to_labels``.

    ``is_best`` flags the selected run in each experiment. ``rmsle`` and ``gap`` (the run's RMSLE minus the selected
    run's) each have ``_low`` and ``_high`` bounds at the given ``confidence`` level. If ``gap_low`` is at most 0, the
    run is not significantly worse. ``win_share`` is the fraction of resamples in which it would be promoted. A run is
    excluded from any resample that draws none of its policies; if no resamples remain, the bounds are null.
    """
    if not 0 < confidence < 1 or not 1 <= n_resamples <= MAX_RESAMPLES:
        raise ValueError(
            f"the confidence must lie between 0 and 1, and the resamples from 1 to {MAX_RESAMPLES}"
        )
    resample_window = Window.partitionBy("experiment", "resample")
    sort_key = promotion_sort_key()
    is_observed = col("resample") == _OBSERVED_RESAMPLE

    def estimate_with_bounds(name: str) -> list[Column]:
        bounds = percentile(
            when(~is_observed, col(name)), [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        observed = F.max(when(is_observed, col(name)))
        return [
            observed.alias(name),
            bounds[0].alias(f"{name}_low"),
            bounds[1].alias(f"{name}_high"),
        ]

    return (
        runs.select("experiment", "run_id", "model_name", "status", "started_at")
        .join(
            _compute_bootstrap_errors(labeled_predictions, n_resamples, seed), "run_id"
        )
        .filter(sort_key.isNotNull())
        .withColumn("wins", sort_key == F.min(sort_key).over(resample_window))
        .withColumn(
            "is_best",
            bool_or(col("wins") & is_observed).over(Window.partitionBy("run_id")),
        )
        .withColumn(
            "gap",
            col("rmsle")
            - F.max(when(col("is_best"), col("rmsle"))).over(resample_window),
        )
        .groupBy("experiment", "run_id", "model_name", "n_pairs", "is_best")
        .agg(
            *estimate_with_bounds("rmsle"),
            *estimate_with_bounds("gap"),
            (count_if(col("wins") & ~is_observed) / n_resamples).alias("win_share"),
        )
    )


def _compute_bootstrap_errors(
    labeled_predictions: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Compute ``rmsle`` per run and ``resample``. It is always null for a run with any undefined log error."""
    bucket = crc32(col("policy_id").cast("string").cast("binary")) % N_BUCKETS
    squared_error = log_error(col(LABEL), col(PREDICTION_COLUMN)) ** 2
    bucket_sums_df = labeled_predictions.groupBy("run_id", bucket.alias("bucket")).agg(
        count("*").alias("n"),
        count(squared_error).alias("n_defined"),
        F.sum(squared_error).alias("squares"),
    )
    poisson_weights = (
        np.random.default_rng(seed).poisson(1, (N_BUCKETS, n_resamples)).tolist()
    )
    weight_rows = [
        {"bucket": bucket_id, "weights": [1, *draws]}
        for bucket_id, draws in enumerate(poisson_weights)
    ]
    weights_df = create_small_df(
        labeled_predictions.sparkSession,
        weight_rows,
        "bucket BIGINT, weights ARRAY<TINYINT>",
    )
    weight = col("weight")
    rmsle = sqrt(try_divide(F.sum(weight * col("squares")), F.sum(weight * col("n"))))
    return (
        bucket_sums_df.join(broadcast(weights_df), "bucket")
        .select(
            *bucket_sums_df.columns, posexplode("weights").alias("resample", "weight")
        )
        .groupBy("run_id", "resample")
        .agg(
            F.sum("n").alias("n_pairs"),
            when(F.sum("n") == F.sum("n_defined"), rmsle).alias("rmsle"),
        )
    )
