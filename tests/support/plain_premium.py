"""Python reference implementation of CSV parsing, preprocessing and least squares, for testing the Spark jobs."""

import csv
import io
import re
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np
from tests.support.compare import read_table_rows

Row = dict[str, Any]

NUMERIC_FEATURES = [
    "age",
    "annual_income",
    "dependants",
    "health_score",
    "prior_claims",
    "credit_score",
    "admin_fee",
]
CATEGORICAL_FEATURES = [
    "cover_level",
    "area",
    "occupation",
    "smoker",
    "channel",
    "start_year",
]


def write_csv_exports(data_dir: str, output_dir: Path) -> str:
    output_dir.mkdir()
    for export in read_table_rows(data_dir, "policy_files"):
        (output_dir / f"{export['file_id']}.csv").write_bytes(
            export["content"].encode()
        )
    return str(output_dir)


def _cast_value(text: str | None, data_type: str) -> Any:
    if text is None or data_type == "string":
        return text
    if not re.fullmatch(r"[-+.0-9eE]+", text):
        raise ValueError(text)
    return int(text) if data_type == "bigint" else float(text)


def get_non_null_values(rows: list[Row], column: str) -> list[Any]:
    return [row[column] for row in rows if row[column] is not None]


def build_feature_matrix(train: list[Row], rows: list[Row]) -> np.ndarray:
    columns = []
    for name in NUMERIC_FEATURES:
        if train_values := get_non_null_values(train, name):
            median = np.median(train_values)
            imputed = np.array(
                [median if row[name] is None else row[name] for row in rows],
                dtype=float,
            )
            columns.append((imputed - min(train_values)) / (np.ptp(train_values) or 1))
    for name in CATEGORICAL_FEATURES:
        if counts := Counter(get_non_null_values(train, name)):
            mode = max(sorted(counts), key=counts.get)
            imputed = [mode if row[name] is None else row[name] for row in rows]
            columns += [
                [value == category for value in imputed] for category in sorted(counts)
            ]
    return np.array(columns, dtype=float).T


def solve_min_norm_weights(
    features: np.ndarray, labels: list[float], l2_penalty: float = 0
) -> np.ndarray:
    """Return the intercept followed by the minimum-norm least-squares weights."""
    feature_means = features.mean(axis=0)
    label_mean = np.mean(labels)
    n_features = features.shape[1]
    design_matrix = np.vstack(
        [features - feature_means, l2_penalty**0.5 * np.eye(n_features)]
    )
    weights = np.linalg.lstsq(
        design_matrix, np.append(labels - label_mean, np.zeros(n_features)), rcond=1e-10
    )[0]
    return np.append(label_mean - feature_means @ weights, weights)


def fit_least_squares(train: list[Row]) -> Callable[[list[Row]], list[float]]:
    intercept, *weights = solve_min_norm_weights(
        build_feature_matrix(train, train), get_non_null_values(train, "premium_amount")
    )
    return lambda rows: (
        intercept + build_feature_matrix(train, rows) @ weights
    ).tolist()


def rmse(rows: list[Row], predictions: list[float]) -> float:
    return float(
        np.sqrt(
            np.mean(
                (np.array(get_non_null_values(rows, "premium_amount")) - predictions)
                ** 2
            )
        )
    )


def compute_fold_errors(cleaned_rows: list[Row]) -> list[Row]:
    folds = [
        fold.tolist()
        for fold in np.array_split(sorted(cleaned_rows, key=lambda row: row["id"]), 5)
    ]
    train_sets = [
        [row for fold in folds if fold is not test for row in fold] for test in folds
    ]
    errors = [
        rmse(test, fit_least_squares(train)(test))
        for train, test in zip(train_sets, folds)
    ]
    return [
        dict(
            fold=n,
            n_rows=len(test),
            min_id=test[0]["id"],
            max_id=test[-1]["id"],
            rmse=error,
            rmse_cv=sum(errors) / 5,
        )
        for n, (test, error) in enumerate(zip(folds, errors), 1)
    ]
