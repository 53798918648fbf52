"""Approximate distinct counts using Theta and HyperLogLog sketches.

Values are hashed before aggregation because the sketches ignore empty strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from scorebook.cricket.exploration import SEASON_KEYS, match_seasons
from scorebook.cricket.layouts import PLAYER_ROLES
from scorebook.functions import measures


def approximate_appearances(deliveries: DataFrame, log2_size: int = 12) -> DataFrame:
    """Return each batter's exact ``balls`` count and approximate distinct match count.

    The Theta sketch retains the smallest 2 ** ``log2_size`` hashes, so row order and duplicates do not affect
    it. It is exact up to that many matches; above that, the standard error is 1.6% at the default size.
    """
    sketch = theta_sketch_agg(xxhash64("match_id"), log2_size)
    return deliveries.groupBy("batter").agg(
        measures.balls(), theta_sketch_estimate(sketch).alias("matches_estimate")
    )


def build_season_player_sketches(
    deliveries: DataFrame, headers: DataFrame, log2_size: int = 14
) -> DataFrame:
    """Return the exact ``balls`` count and a HyperLogLog sketch of ``players`` in any role, per format and year.

    At the default size, each sketch uses at most 16 kB and has a standard error of 0.8%.
    """
    match_players = (
        deliveries.select(
            "match_id", posexplode(array(*PLAYER_ROLES)).alias("role", "player")
        )
        .groupBy(
            "match_id",
            when(col("player").isNotNull(), xxhash64("player")).alias("player_hash"),
        )
        .agg(count_if(col("role") == 0).alias("balls"))
    )
    return (
        match_players.join(match_seasons(headers), "match_id")
        .groupBy(*SEASON_KEYS)
        .agg(
            *measures.sum_columns("balls"),
            hll_sketch_agg("player_hash", log2_size).alias("players")
        )
    )


def estimate_player_counts(sketches: DataFrame) -> DataFrame:
    """Merge season sketches to estimate distinct players per format and year, per format, and overall."""
    aggregations = [
        coalesce(F.sum("balls"), lit(0)).alias("balls"),
        hll_sketch_estimate(hll_union_agg("players")).alias("players_estimate"),
    ]
    per_format = sketches.groupingSets(
        [SEASON_KEYS, SEASON_KEYS[:1]], *SEASON_KEYS
    ).agg(*aggregations)
    return per_format.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)
