"""Aggregate measures over deliveries, usable with any grouping or filter.

These follow the project's conventions rather than official scoring rules: every row counts as a ball,
including wides; every dismissal is credited to the bowler; and any 4 or 6 off the bat is a boundary.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    try_multiply,
)

BALLS_PER_OVER = 6


def balls() -> Column:
    """Count deliveries."""
    return count("*").alias("balls")


def total_runs() -> Column:
    """Sum all runs, including extras."""
    return F.sum("runs_total").alias("total_runs")


def total_wickets() -> Column:
    """Count deliveries with a non-null ``wicket_kind``."""
    return count("wicket_kind").alias("total_wickets")


def total_sixes() -> Column:
    """Count deliveries with six runs off the bat."""
    return count_if(col("runs_batter") == 6).alias("total_sixes")


def total_fours() -> Column:
    """Count deliveries with four runs off the bat."""
    return count_if(col("runs_batter") == 4).alias("total_fours")


def player_runs() -> Column:
    """Sum runs off the bat."""
    return F.sum("runs_batter").alias("player_runs")


# Measures that can be pre-aggregated and then summed, keyed by output column name.
ADDITIVE_MEASURES = {
    "balls": balls,
    "total_runs": total_runs,
    "total_wickets": total_wickets,
    "total_sixes": total_sixes,
    "total_fours": total_fours,
    "player_runs": player_runs,
}


def sum_columns(*columns: str) -> list[Column]:
    """Sum partial aggregates, preserving their column names."""
    return [F.sum(column).alias(column) for column in columns]


def innings_length(last_over: Column, last_ball: Column) -> Column:
    """Return the innings length in fractional overs, e.g. 20.17 for over 19, ball 7.

    Null inputs are treated as 0. Lengths of 1,000 or more overflow to null.
    """
    overs = coalesce(last_over, lit(0)) + coalesce(last_ball, lit(0)) / BALLS_PER_OVER
    return overs.try_cast("decimal(5,2)")


def _rate(scale: float, numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(try_multiply(lit(float(scale)), numerator), denominator)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return _rate(100, numerator, denominator)


def strike_rate(
    runs: Column | str = "player_runs", balls_faced: Column | str = "balls"
) -> Column:
    """Compute runs off the bat per 100 balls."""
    return _rate(100, runs, balls_faced).alias("strike_rate")


def economy(
    runs: Column | str = "total_runs", balls_bowled: Column | str = "balls"
) -> Column:
    """Compute runs conceded per six balls."""
    return _rate(BALLS_PER_OVER, runs, balls_bowled).alias("economy")
