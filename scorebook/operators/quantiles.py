"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
)

from scorebook.functions.nested import array_literal
from scorebook.operators.ordering import running_totals


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per group and ``probability`` p, with the ``quantile`` of the group's non-null values.

    The quantile is the value at zero-based position p * (n - 1), interpolated linearly. Spark's ``percentile``
    holds all of a group's distinct values in one task's memory; here they are counted and then ranked
    across the cluster.
    """
    values_df = df.select(*group_by, col(column).cast("double").alias("value")).filter(
        col("value").isNotNull()
    )
    frequency = col("count")
    ranked_df = running_totals(
        values_df.groupBy(*group_by, "value").count(),
        ["value"],
        {"end": frequency},
        group_by,
        {"n": frequency},
    )

    position = col("position")
    low, high = F.min("value"), F.max("value")
    return (
        ranked_df.withColumn(
            "probability", explode(array_literal(probabilities, "DOUBLE"))
        )
        .withColumn("position", col("probability") * (col("n") - 1))
        .filter(
            (col("end") - frequency <= ceil(position)) & (floor(position) < col("end"))
        )
        .groupBy(*group_by, "probability", "position")
        .agg((low + (high - low) * (position - floor(position))).alias("quantile"))
        .drop("position")
    )


def column_quantiles(
    df: DataFrame, columns: Mapping[str, Column], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles of several expressions in one scan, omitting those with no non-null values."""
    if not columns:
        return {}
    values = array(*[column.cast("double") for column in columns.values()])
    unpivoted_df = df.select(posexplode(values).alias("slot", "value"))
    quantiles = {
        (row.slot, row.probability): row.quantile
        for row in exact_quantiles(
            unpivoted_df, ["slot"], "value", probabilities
        ).collect()
    }
    return {
        name: [quantiles[col_idx, p] for p in probabilities]
        for col_idx, name in enumerate(columns)
        if (col_idx, probabilities[0]) in quantiles
    }


def order_statistics(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return each non-empty column's minimum and its values at ranks ceil(k * n / ``n_bins``), up to the maximum."""
    values = array(*columns).cast("array<double>")
    counts_df = (
        df.select(posexplode(values).alias("slot", "value"))
        .dropna()
        .groupBy("slot", "value")
        .count()
    )
    ranked_df = running_totals(
        counts_df, ["value"], {"end": col("count")}, ["slot"], {"n": col("count")}
    )
    rank = greatest(expr(f"(k * n + {n_bins - 1}) div {n_bins}"), lit(1))
    candidates_df = ranked_df.withColumn("k", explode(sequence(lit(0), lit(n_bins))))
    bin_edges_df = candidates_df.filter(
        rank.between(col("end") - col("count") + 1, col("end"))
    )
    edges_by_column: dict[str, list[float]] = {}
    for col_idx, value in sorted(bin_edges_df.select("slot", "value").collect()):
        edges_by_column.setdefault(columns[col_idx], []).append(value)
    return edges_by_column
