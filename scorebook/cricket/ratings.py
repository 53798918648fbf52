"""Team and player ratings adjusted for opponent strength."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    explode,
    inline,
    lit,
    log1p,
    split,
    when,
)

from scorebook.functions import measures
from scorebook.functions.nested import record
from scorebook.operators.linear_system import LinkLayout, both_ways, solve_sparse
from scorebook.session import checkpoint
from scorebook.sources.tables import successive_tables

_MAX_NEWTON_STEPS = 100


def _safe_step_size(max_step: float) -> float:
    """Return a Newton damping factor guaranteed to increase the logistic likelihood; 1 near the optimum."""
    max_logit_change = 2 * max_step
    return (
        math.log1p(max_logit_change) / max_logit_change if max_logit_change > 1 else 1.0
    )


def _fit_log_strengths(
    teams: DataFrame, win_counts: DataFrame, tolerance: float
) -> DataFrame:
    """Fit log strengths by inexact Newton's method from each team's smoothed log-odds, with vectors as DataFrames."""
    log_strengths = teams.select(
        "node", (log1p("wins") - log1p(col("played") - col("wins"))).alias("level")
    )
    if win_counts.isEmpty():
        return log_strengths
    layout = LinkLayout(both_ways(win_counts.withColumnRenamed("wins", "weight")))
    loss_prob = 1 / (1 + exp(col("level_a") - col("level_b")))
    baseline_win_prob = 1 / (1 + exp(-col("level")))
    gradient_terms = array(
        record(node=col("a"), level=col("level_a"), surprise=col("wins") * loss_prob),
        record(node=col("b"), level=col("level_b"), surprise=-col("wins") * loss_prob),
    )
    spark = teams.sparkSession
    with successive_tables(spark, "team-pairs") as stage_pairs, successive_tables(
        spark, "teams"
    ) as stage_equations:
        for _ in range(_MAX_NEWTON_STEPS):
            rated_pairs = win_counts.join(log_strengths.toDF("a", "level_a"), "a").join(
                log_strengths.toDF("b", "level_b"), "b"
            )
            pairs = stage_pairs(
                rated_pairs.withColumn(
                    "weight", -col("wins") * loss_prob * (1 - loss_prob)
                )
            )
            observation = Observation()
            equations = stage_equations(
                pairs.select(inline(gradient_terms), "weight")
                .groupBy("node", "level")
                .agg(
                    (
                        2 * baseline_win_prob * (1 - baseline_win_prob)
                        - F.sum("weight")
                    ).alias("diagonal"),
                    (F.sum("surprise") + 1 - 2 * baseline_win_prob).alias("rhs"),
                )
                .observe(observation, F.max(F.abs("rhs")).alias("unexplained"))
            )
            max_residual = observation.get["unexplained"]
            if max_residual <= tolerance:
                return checkpoint(equations.select("node", "level"))
            relative_tolerance = min(
                0.3, max(max_residual, tolerance / max_residual) / 10
            )
            step = solve_sparse(
                equations, both_ways(pairs), 0.0, relative_tolerance, layout
            )
            max_step = step.agg(F.max(F.abs("solution"))).first()[0]
            updated_log_strength = col("level") + _safe_step_size(max_step) * col(
                "solution"
            )
            log_strengths = equations.join(step, "node").select(
                "node", updated_log_strength.alias("level")
            )
            if max_step <= tolerance:
                return checkpoint(log_strengths)
    raise ArithmeticError("team strengths did not converge")


def team_strengths(headers: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Fit Bradley-Terry strengths: a team of strength s beats one of strength t with probability s / (s + t).

    As a prior, each team gets one virtual win and loss against a baseline opponent of strength 1, which keeps
    estimates finite for unbeaten and winless teams. Matches are pre-aggregated to win counts per team pair. The fit
    converges when either the largest win residual or the largest log-strength step is within ``tolerance``.
    """
    winner = col("winner")
    team1 = col("team1")
    team2 = col("team2")
    decided_matches = headers.filter(
        (team1 != team2) & ((winner == team1) | (winner == team2))
    )
    loser = when(winner == team1, team2).otherwise(team1)
    win_counts = checkpoint(
        decided_matches.groupBy(winner.alias("a"), loser.alias("b")).agg(
            count("*").alias("wins")
        )
    )

    sides = array(
        record(node=col("a"), won=col("wins")), record(node=col("b"), won=lit(0))
    )
    team_totals = (
        win_counts.select(inline(sides), "wins")
        .groupBy("node")
        .agg(F.sum("wins").alias("played"), F.sum("won").alias("wins"))
    )
    return team_totals.join(
        _fit_log_strengths(team_totals, win_counts, tolerance), "node"
    ).select(
        col("node").alias("team"), "played", "wins", exp("level").alias("strength")
    )


def adjusted_player_rates(
    deliveries: DataFrame, shrinkage: float = 300.0, tolerance: float = 1e-10
) -> DataFrame:
    """Return raw and opponent-adjusted runs per 100 balls for each batter and bowler.

    Runs off the bat for each ball are modelled as the overall mean plus a batter effect and a bowler effect,
    fitted by ridge regression. ``shrinkage`` is equivalent to adding that many average balls for every player,
    which prevents extreme ratings from small samples.
    """
    matchups = checkpoint(
        deliveries.filter(col("batter").isNotNull() & col("bowler").isNotNull())
        .groupBy("batter", "bowler")
        .agg(measures.balls(), measures.player_runs())
        .select(
            concat(lit("batter:"), "batter").alias("a"),
            concat(lit("bowler:"), "bowler").alias("b"),
            "balls",
            "player_runs",
        )
    )
    player_totals = checkpoint(
        matchups.select(explode(array("a", "b")).alias("node"), "balls", "player_runs")
        .groupBy("node")
        .agg(*measures.sum_columns("balls", "player_runs"))
    )
    mean_runs = (
        player_totals.agg(F.sum("player_runs") / F.sum("balls")).first()[0] or 0.0
    )
    equations = player_totals.withColumns(
        {
            "diagonal": col("balls") + shrinkage,
            "rhs": col("player_runs") - mean_runs * col("balls"),
        }
    )
    effects = solve_sparse(
        equations, both_ways(matchups.withColumnRenamed("balls", "weight")), tolerance
    )
    role_and_name = split("node", ":", 2)
    return player_totals.join(effects, "node").select(
        role_and_name[0].alias("role"),
        role_and_name[1].alias("player"),
        "balls",
        measures.strike_rate().alias("raw_rate"),
        (100 * (mean_runs + col("solution"))).alias("adjusted_rate"),
    )
