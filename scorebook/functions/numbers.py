"""Non-finite value handling, deterministic sampling and regression metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat,
    count,
    lit,
    log1p,
    md5,
    sqrt,
    substring,
    try_divide,
    var_pop,
    when,
)

SEED = 42


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value.cast("double")) < math.inf, value)


def is_in_hash_sample(key: Column, fraction: float, seed: int = SEED) -> Column:
    """Check whether ``key`` is in a deterministic sample, based on a hash of the seed and the key as a string."""
    if not 0 <= fraction < 1:
        raise ValueError(f"the share must be at least 0 and below 1, not {fraction}")
    return (
        substring(md5(concat(lit(f"{seed}:"), key.cast("string"))), 1, 8)
        < f"{int(fraction * 16**8):08x}"
    )


def log_error(actual: Column, predicted: Column) -> Column:
    """Return the ``log1p`` residual, or null unless the prediction is finite and both values exceed -1."""
    return log1p(actual) - log1p(finite_or_null(predicted))


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for ``rmse``, ``mae``, ``r2`` and ``rmsle``.

    A metric is null if it is undefined for any row, since dropping a model's worst rows would overstate its
    accuracy. ``rmsle`` requires both values to exceed -1, and ``r2`` requires non-constant actual values.
    """

    def strict_mean(value: Column) -> Column:
        return when(count(value) == count("*"), avg(value))

    residual = actual - finite_or_null(predicted)
    log_residual = log_error(actual, predicted)
    mse = strict_mean(residual * residual)
    r2 = 1 - try_divide(mse, var_pop(actual))
    return [
        sqrt(mse).alias("rmse"),
        strict_mean(F.abs(residual)).alias("mae"),
        when(F.min(actual) < F.max(actual), r2).alias("r2"),
        sqrt(strict_mean(log_residual * log_residual)).alias("rmsle"),
    ]
