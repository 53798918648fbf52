"""Check bootstrap run comparison, feature importance and per-segment errors against NumPy."""

import zlib
from datetime import datetime

import numpy as np
import pytest

from scorebook.cli import main
from scorebook.operators.frames import create_small_df
from scorebook.plans.premium import queries
from scorebook.premium.comparison import N_BUCKETS, compare_runs
from scorebook.premium.explanation import with_permuted_rows
from scorebook.sources.tables import read_table

RUNS_SCHEMA = "experiment STRING, run_id STRING, model_name STRING, status STRING, started_at TIMESTAMP_NTZ"
PREDICTIONS_SCHEMA = (
    "run_id STRING, policy_id BIGINT, premium_amount DOUBLE, prediction DOUBLE"
)


def test_paired_bootstrap_distinguishes_significant_gaps_from_noise(spark):
    rng = np.random.default_rng(4)
    premiums = rng.uniform(100, 900, 3000)
    noise = rng.normal(0, 0.1, len(premiums))
    errors = {
        "best": noise,
        "copy": noise,
        "near": 1.005 * noise[::-1],
        "poor": 1.005 * noise,
        "failed": noise / 2,
    }
    predictions = [
        {
            "run_id": run,
            "policy_id": n,
            "premium_amount": premium,
            "prediction": np.expm1(np.log1p(premium) + error),
        }
        for run in errors
        for n, (premium, error) in enumerate(zip(premiums, errors[run]))
    ]
    predictions += [
        {
            "run_id": "undefined",
            "policy_id": n,
            "premium_amount": 5.0,
            "prediction": 5.0 - n,
        }
        for n in (0, 6)
    ]
    common_fields = {"experiment": "e", "started_at": datetime(2026, 1, 1)}
    runs = [
        common_fields | {"run_id": run, "status": "FINISHED"}
        for run in ("best", "copy", "near", "poor", "undefined")
    ]
    runs.append(common_fields | {"run_id": "failed", "status": "FAILED"})
    comparison_df = compare_runs(
        create_small_df(spark, runs, RUNS_SCHEMA),
        create_small_df(spark, predictions, PREDICTIONS_SCHEMA),
        n_resamples=200,
    )
    actual = {row.run_id: row for row in comparison_df.collect()}

    buckets = [zlib.crc32(b"%d" % n) % N_BUCKETS for n in range(len(premiums))]
    weights = np.random.default_rng(42).poisson(1, (N_BUCKETS, 200))[buckets]
    bootstrap_rmsle = {
        run: np.sqrt(errors[run] ** 2 @ weights / weights.sum(axis=0))
        for run in sorted(actual)
    }
    best_run_indices = np.argmin(np.round(list(bootstrap_rmsle.values()), 9), axis=0)
    assert list(bootstrap_rmsle) == ["best", "copy", "near", "poor"]
    for run_index, (run, values) in enumerate(bootstrap_rmsle.items()):
        row, gaps = actual[run], values - bootstrap_rmsle["best"]
        assert (row.n_pairs, row.is_best, row.win_share) == (
            3000,
            run == "best",
            np.mean(best_run_indices == run_index),
        )
        assert row.rmsle == pytest.approx(np.sqrt(np.mean(errors[run] ** 2)))
        assert [row.rmsle_low, row.rmsle_high] == pytest.approx(
            np.quantile(values, [0.025, 0.975])
        )
        assert [row.gap_low, row.gap_high] == pytest.approx(
            np.quantile(gaps, [0.025, 0.975]), abs=1e-10
        )
    assert (
        actual["near"].gap == pytest.approx(actual["poor"].gap)
        and actual["near"].gap_low < 0 < actual["poor"].gap_low
    )


def test_row_permutations_are_complete_and_have_no_fixed_points(spark):
    permuted_rows = (
        with_permuted_rows(spark.range(500), 2, ring_rows=50)
        .select("own.id", "donors.id")
        .collect()
    )
    original_ids, donor_ids = map(np.array, zip(*permuted_rows))
    assert all(
        sorted(permutation) == list(range(500))
        for permutation in (original_ids, *donor_ids.T)
    )
    assert (donor_ids != original_ids[:, None]).all() and abs(
        np.corrcoef(original_ids, donor_ids[:, 0])[0, 1]
    ) < 0.15
