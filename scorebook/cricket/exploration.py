"""Exploratory analysis: distributions, trends and records by season, match and team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from scorebook.cricket.dashboard import aggregate_per_match, with_match_year
from scorebook.cricket.reports import match_totals, mean_match_total
from scorebook.functions import measures
from scorebook.operators.frames import repartition_by_row_count
from scorebook.operators.keyed import join_null_safe
from scorebook.operators.ordering import running_totals, top_rows_per_group
from scorebook.operators.quantiles import exact_quantiles
from scorebook.session import checkpoint

SEASON_KEYS = ("match_type", "match_year")
_INNINGS_KEYS = ("match_id", "inning_number")
_QUARTILES = {"q1": 0.25, "median_runs": 0.5, "q3": 0.75}


def match_seasons(headers: DataFrame) -> DataFrame:
    """Return the format and year of each match, excluding matches where either is null."""
    valid_headers = headers.filter(
        col("match_type").isNotNull() & col("match_date").isNotNull()
    )
    return with_match_year(valid_headers).select("match_id", *SEASON_KEYS)


def season_leaders(deliveries: DataFrame, headers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` run scorers and wicket takers per format and year."""

    def build_leaderboard_rows(
        name: str, df: DataFrame, role: str, measure: str
    ) -> DataFrame:
        return aggregate_per_match(df.filter(col(role).isNotNull()), [role]).select(
            "match_id",
            lit(name).alias("board"),
            col(role).alias("player"),
            col(measure).alias("amount"),
        )

    dismissals = deliveries.filter(col("wicket_kind").isNotNull())
    totals = (
        build_leaderboard_rows("runs", deliveries, "batter", "player_runs")
        .unionByName(
            build_leaderboard_rows("wickets", dismissals, "bowler", "total_wickets")
        )
        .join(match_seasons(headers), "match_id")
        .groupBy(*SEASON_KEYS, "board", "player")
        .agg(*measures.sum_columns("amount"))
    )
    leaders = top_rows_per_group(
        totals, [*SEASON_KEYS, "board"], [desc("amount"), "player"], k
    )
    return leaders.select(*SEASON_KEYS, "board", "place", "player", "amount")


def match_total_distribution(
    deliveries: DataFrame, headers: DataFrame, iqr_factor: float = 1.5
) -> DataFrame:
    """Summarise match totals per format. Outliers are more than ``iqr_factor`` IQRs below Q1 or above Q3."""
    totals = checkpoint(
        match_totals(deliveries, headers).select("match_type", "total_runs")
    )
    runs = col("total_runs")
    q1 = col("q1")
    q3 = col("q3")
    summary_stats = totals.groupBy("match_type").agg(
        count("*").alias("n_matches"),
        F.min(runs).alias("min_runs"),
        F.max(runs).alias("max_runs"),
        avg(runs).alias("mean_runs"),
        stddev_samp(runs).alias("stddev_runs"),
    )
    quartile_aggs = [
        F.max(when(col("probability") == p, col("quantile"))).alias(name)
        for name, p in _QUARTILES.items()
    ]
    quantiles = exact_quantiles(
        totals, ["match_type"], "total_runs", list(_QUARTILES.values())
    )
    # Pre-aggregate to distinct totals so the dominant format does not skew the join with the quartiles.
    frequencies = totals.groupBy("match_type", "total_runs").count()
    is_inlier = runs.between(q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
    quartile_stats = (
        join_null_safe(
            frequencies,
            quantiles.groupBy("match_type").agg(*quartile_aggs),
            ["match_type"],
        )
        .groupBy("match_type", *_QUARTILES)
        .agg(F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outliers"))
    )
    return join_null_safe(summary_stats, quartile_stats, ["match_type"]).select(
        "match_type",
        "n_matches",
        "min_runs",
        *_QUARTILES,
        "max_runs",
        "mean_runs",
        "stddev_runs",
        "outliers",
    )


def scoring_trend(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute scoring metrics per format and year, with the run rate change from the previous calendar year."""
    seasons = (
        aggregate_per_match(deliveries)
        .join(match_seasons(headers), "match_id")
        .groupBy(*SEASON_KEYS)
        .agg(
            count("*").alias("n_matches"),
            *measures.sum_columns(*measures.ADDITIVE_MEASURES),
        )
        .select(
            *SEASON_KEYS,
            "n_matches",
            (col("total_runs") / col("n_matches")).alias("runs_per_match"),
            measures.economy().alias("run_rate"),
            measures.percentage(col("total_fours") + col("total_sixes"), "balls").alias(
                "boundary_pct"
            ),
        )
    )
    prev_year_window = (
        Window.partitionBy("match_type").orderBy("match_year").rangeBetween(-1, -1)
    )
    return seasons.withColumn(
        "run_rate_change", col("run_rate") - F.max("run_rate").over(prev_year_window)
    )


def batting_partnerships(deliveries: DataFrame, block_size: int = 65536) -> DataFrame:
    """Compute the partnerships of each innings, in ``id`` order. A ball with a dismissal ends its partnership.

    Partnership segments are first computed within blocks of ``block_size`` consecutive ids, which bounds the
    window partition size even for a huge innings. The far fewer segment rows are then merged across blocks.
    """
    is_wicket = col("wicket_kind").isNotNull()
    preceding_window = (
        Window.partitionBy(*_INNINGS_KEYS, "block")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_block = deliveries.withColumn("block", floor(col("id") / block_size))
    # Aggregating a string column forces a sort, so pre-aggregate with the dismissed player as a grouping key.
    segments = checkpoint(
        repartition_by_row_count(
            with_block, [*_INNINGS_KEYS, "block"], deliveries.count()
        )
        .withColumn("stretch", count("wicket_kind").over(preceding_window))
        .groupBy(
            *_INNINGS_KEYS,
            "block",
            "stretch",
            when(is_wicket, col("player_out")).alias("dismissed"),
        )
        .agg(
            measures.balls(),
            measures.total_runs().alias("runs"),
            measures.total_wickets().alias("wickets"),
        )
        .groupBy(*_INNINGS_KEYS, "block", "stretch")
        .agg(
            *measures.sum_columns("balls", "runs", "wickets"),
            F.max("dismissed").alias("player_out"),
        )
    )
    cumulative = running_totals(
        segments,
        ["block", "stretch"],
        {"team_score": col("runs"), "fallen": col("wickets")},
        _INNINGS_KEYS,
    )
    stand_no = (col("fallen") - col("wickets") + 1).cast("int")
    return cumulative.groupBy(*_INNINGS_KEYS, stand_no.alias("stand_no")).agg(
        *measures.sum_columns("balls", "runs"),
        max_by("team_score", "block").alias("team_score"),
        (F.sum("wickets") == 0).alias("unbroken"),
        F.max("player_out").alias("player_out"),
    )


def head_to_head(headers: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of opponents. ``team_a`` sorts first by code point."""
    matchups = headers.filter(col("team1") != col("team2")).withColumns(
        {"team_a": least("team1", "team2"), "team_b": greatest("team1", "team2")}
    )
    played = count("*")
    wins_a, wins_b = (
        count_if(col("winner") == col(team_col)) for team_col in ("team_a", "team_b")
    )
    return matchups.groupBy("team_a", "team_b").agg(
        played.alias("played"),
        wins_a.alias("wins_a"),
        wins_b.alias("wins_b"),
        (played - wins_a - wins_b).alias("undecided"),
        F.max("match_date").alias("last_played"),
    )


def toss_advantage(headers: DataFrame) -> DataFrame:
    """Compute the toss winner's win percentage in decided matches, per format and toss decision."""
    return (
        headers.filter(col("toss_winner").isNotNull())
        .groupBy("match_type", "toss_decision")
        .agg(
            count("*").alias("played"),
            count("winner").alias("decided"),
            count_if(col("winner") == col("toss_winner")).alias("toss_winner_wins"),
        )
        .withColumn("win_pct", measures.percentage("toss_winner_wins", "decided"))
    )


def format_summary(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Summarise each format: match count, mean match total, run, wicket and boundary totals, and top run scorer."""
    metric_columns = ["total_runs", "total_wickets", "total_fours", "total_sixes"]
    formats = headers.select("match_id", "match_type")
    totals = (
        formats.join(aggregate_per_match(deliveries), "match_id", "left")
        .groupBy("match_type")
        .agg(
            count("*").alias("match_count"),
            mean_match_total(),
            *measures.sum_columns(*metric_columns),
        )
        .fillna(0, metric_columns)
    )
    leaders = (
        aggregate_per_match(deliveries.filter(col("batter").isNotNull()), ["batter"])
        .join(formats, "match_id")
        .groupBy("match_type", "batter")
        .agg(*measures.sum_columns("player_runs"))
        .groupBy("match_type")
        .agg(
            min_by("batter", struct(-col("player_runs"), "batter")).alias("top_batter")
        )
    )
    return join_null_safe(totals, leaders, ["match_type"], "left")
