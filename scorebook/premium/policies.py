"""Clean the policy table and split it for training.

Only the id, start date and premium columns are referenced by name. Every other column is a model input.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

from scorebook.functions.nested import array_literal
from scorebook.functions.numbers import SEED, finite_or_null, is_in_hash_sample
from scorebook.functions.text import parse_local_timestamp
from scorebook.operators.ordering import number_rows
from scorebook.operators.quantiles import column_quantiles

ID = "id"
START_DATE = "policy_start_date"
START_YEAR = "start_year"
LABEL = "premium_amount"
SPLIT = "split"
FOLD = "fold"

TRAIN, VALIDATION = "train", "validation"

# Up to this row count, assigning folds with a full sort is cheaper than working out which rows can skip the sort.
MAX_SORTED_ROWS = 100_000

_PIVOT_SAMPLE_ROWS = 40_000


def model_inputs(schema: StructType) -> StructType:
    """Return the model input schema for a table schema: its features in order, followed by the start year."""
    reserved = (ID, START_DATE, START_YEAR, LABEL, SPLIT, FOLD)
    features = [
        StructField(field.name, field.dataType)
        for field in schema
        if field.name not in reserved
    ]
    return StructType(features).add(START_YEAR, "integer")


def is_numeric(field: StructField) -> bool:
    """Return whether an input is scaled as a numeric feature. All others, including the start year, are categorical."""
    return isinstance(field.dataType, NumericType) and field.name != START_YEAR


def numeric_inputs(df: DataFrame) -> list[StructField]:
    """Return the numeric model inputs."""
    return [field for field in model_inputs(df.schema) if is_numeric(field)]


def categorical_inputs(df: DataFrame) -> list[StructField]:
    """Return the categorical model inputs."""
    return [field for field in model_inputs(df.schema) if not is_numeric(field)]


def start_time() -> Column:
    """Parse the policy start date as a local timestamp, or return null if it is invalid."""
    return parse_local_timestamp(col(START_DATE)).alias("start_time")


def start_year() -> Column:
    """Return the calendar year of :func:`start_time`."""
    return year(start_time()).alias(START_YEAR)


@dataclass(frozen=True)
class OutlierFences:
    """Premium quartiles and outlier bounds. All fields are None if there are no premiums."""

    q1: float | None = None
    q3: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    def contain(self, value: Column) -> Column:
        """Return whether the value is within the bounds, inclusive."""
        return value.between(lit(self.lower_bound), lit(self.upper_bound))


def compute_premium_fences(
    policies: DataFrame, iqr_multiplier: float = 1.5
) -> OutlierFences:
    """Compute outlier fences ``iqr_multiplier`` IQRs beyond the exact quartiles of the finite premiums."""
    quartiles = column_quantiles(
        policies, {LABEL: finite_or_null(col(LABEL))}, [0.25, 0.75]
    )
    if not quartiles:
        return OutlierFences()
    q1, q3 = quartiles[LABEL]
    return OutlierFences(
        q1, q3, q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )


def clean_policies(policies: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Build the training table: the id, model inputs and premium of each policy within the outlier fences.

    NaN and infinite features become null. Rows are never dropped because of a missing feature.
    """
    features = [
        (
            finite_or_null(col(field.name)).alias(field.name)
            if isinstance(field.dataType, DoubleType | FloatType)
            else col(field.name)
        )
        for field in model_inputs(policies.schema)[:-1]
    ]
    inliers = policies.filter(
        compute_premium_fences(policies, iqr_multiplier).contain(col(LABEL))
    )
    return inliers.select(ID, *features, start_year(), LABEL)


def with_split(
    policies: DataFrame, validation_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column (train or validation) based on a hash of the seed and the id.

    Hashing avoids a shuffle, is independent of row order, and keeps duplicates of a policy in the same split.
    """
    is_validation = is_in_hash_sample(col(ID), validation_fraction, seed)
    return policies.withColumn(SPLIT, when(is_validation, VALIDATION).otherwise(TRAIN))


def split_train_validation(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets of a DataFrame with a ``split`` column."""
    return df.filter(col(SPLIT) == TRAIN), df.filter(col(SPLIT) == VALIDATION)


def with_row_number(policies: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number ordered by id, independent of the input order."""
    # Break ties between duplicates by their position in the input partition, so a very large group can be split too.
    tiebreakers = {
        "_content": xxhash64(*policies.columns),
        "_copy": monotonically_increasing_id() % 2**33,
    }
    return number_rows(
        policies.withColumns(tiebreakers), [ID, *tiebreakers], output_col
    ).drop(*tiebreakers)


def with_folds(policies: DataFrame, n_rows: int, n_folds: int) -> DataFrame:
    """Add a ``fold`` column that splits the ``n_rows`` rows into contiguous, evenly sized folds in id order.

    If the rows do not divide evenly, the first folds get one extra row each.
    """
    if not 2 <= n_folds <= n_rows:
        raise ValueError(f"cannot cut {n_rows} rows into {n_folds} folds")
    fold_size, remainder = divmod(n_rows, n_folds)
    fold_ends = [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]
    fold = sum(((col(FOLD) > end).cast("int") for end in fold_ends), lit(1))
    numbered = (
        _with_approx_row_number(policies, n_rows, fold_ends)
        if n_rows > MAX_SORTED_ROWS
        else with_row_number(policies, FOLD)
    )
    return numbered.withColumn(FOLD, fold)


def _with_approx_row_number(
    policies: DataFrame, n_rows: int, fold_ends: list[int]
) -> DataFrame:
    """Add an approximate row number as ``fold``, on the same side of all ``fold_ends`` as the exact row number by id.

    Pivot ids sampled around each fold boundary split the rows into range buckets, which are counted exactly. Only
    buckets that contain a boundary are sorted, so the sample affects the cost but never the fold assignment.
    """
    sample = (
        policies.select(ID)
        .sample(min(1.0, _PIVOT_SAMPLE_ROWS / n_rows), SEED)
        .collect()
    )
    ids = sorted(
        (row[ID] for row in sample),
        key=lambda policy_id: (policy_id is not None, policy_id),
    )
    # The margin is at least four standard deviations of a boundary's rank in the sample.
    margin = 2 * math.isqrt(len(ids))
    pivot_ranks = [
        end * len(ids) // n_rows + delta
        for end in fold_ends
        for delta in (-margin, margin)
    ]
    pivots = [ids[min(max(rank, 0), len(ids) - 1)] for rank in pivot_ranks]
    above_pivots = [
        isnotnull(ID) if pivot is None else col(ID) > lit(pivot) for pivot in pivots
    ]
    row_bucket = sum(when(is_above, 1).otherwise(0) for is_above in above_pivots)

    bucket_sizes = dict(policies.groupBy(row_bucket).count().collect())
    offsets, boundary_buckets, n_before, n_sorted = [], [], 0, 0
    for bucket in range(len(pivots) + 1):
        size = bucket_sizes.get(bucket, 0)
        if any(n_before < end < n_before + size for end in fold_ends):
            offsets.append(n_before - n_sorted)
            boundary_buckets.append(bucket)
            n_sorted += size
        else:
            offsets.append(n_before)
        n_before += size
    needs_sort = row_bucket.isin(boundary_buckets)
    numbered = policies.filter(~needs_sort).withColumn(FOLD, lit(1))
    if boundary_buckets:
        numbered = numbered.unionByName(
            with_row_number(policies.filter(needs_sort), FOLD)
        )
    return numbered.withColumn(
        FOLD, col(FOLD) + array_literal(offsets, "BIGINT")[row_bucket]
    )
