"""Standard leaderboards and summary reports.

Null keys form their own group. Rankings have a 1-based ``place`` and break ties by name, in code-point order with
nulls last. Strings are compared exactly by default. With another ``matching`` mode, grouping, joins and tie-breaks
use its normalised keys, and each group is labelled with one of its original spellings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)

from scorebook.functions import measures
from scorebook.operators.matching import EXACT, Matching
from scorebook.operators.ordering import number_rows, top_rows


def _ranking_order(*metric_cols: str, name: Column) -> list[Column]:
    return [*map(desc, metric_cols), asc_nulls_last(name)]


def match_totals(
    deliveries: DataFrame, headers: DataFrame, matching: Matching = EXACT
) -> DataFrame:
    """Return the header and ``total_runs`` of each match that has both a header and deliveries.

    Aggregating before the join means it shuffles one row per match, regardless of the number of deliveries.
    """
    return matching.join(
        matching.totals(deliveries, "match_id", measures.total_runs()),
        headers,
        "match_id",
    )


def mean_match_total(total_col: str = "total_runs") -> Column:
    """Return the mean match total as a decimal, rounded half up to four places."""
    return avg(col(total_col).cast("decimal(20,0)")).alias("avg_runs_per_match")


def team_records(headers: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Count ``appearances``, ``wins`` and ``no_winner`` matches per team. Each side counts as one appearance."""
    appearances = headers.select(
        explode(array("team1", "team2")).alias("team"), "winner"
    )
    return matching.totals(
        appearances.withColumn(
            "has_won", matching.key("winner") == matching.key("team")
        ),
        "team",
        count("*").alias("appearances"),
        count_if("has_won").alias("wins"),
        count_if(col("winner").isNull()).alias("no_winner"),
    )


def dismissal_counts(deliveries: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Count ``dismissals`` by wicket kind."""
    dismissals = deliveries.filter(col("wicket_kind").isNotNull())
    return matching.totals(dismissals, "wicket_kind", count("*").alias("dismissals"))


def top_run_scorers(
    deliveries: DataFrame, k: int = 10, matching: Matching = EXACT
) -> DataFrame:
    """Return the top ``k`` batters by runs off the bat."""
    totals = matching.totals(
        deliveries, "batter", measures.player_runs().alias("total_runs")
    )
    return top_rows(
        totals, _ranking_order("total_runs", name=matching.key("batter")), k
    )


def top_bowlers(
    deliveries: DataFrame, k: int = 10, matching: Matching = EXACT
) -> DataFrame:
    """Return the top ``k`` bowlers by ``wickets``, including bowlers with none."""
    totals = matching.totals(
        deliveries, "bowler", measures.total_wickets().alias("wickets")
    )
    return top_rows(totals, _ranking_order("wickets", name=matching.key("bowler")), k)


def top_wicket_takers(
    deliveries: DataFrame, k: int = 10, matching: Matching = EXACT
) -> DataFrame:
    """Return the top ``k`` bowlers by dismissals of any kind, excluding bowlers with none."""
    dismissals = deliveries.filter(col("wicket_kind").isNotNull())
    return top_bowlers(dismissals, k, matching).withColumnRenamed(
        "wickets", "total_wickets"
    )


def team_wins(headers: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Rank teams by wins, excluding teams with none."""
    wins = matching.totals(
        headers.filter(col("winner").isNotNull()), "winner", count("*").alias("wins")
    )
    return number_rows(wins, _ranking_order("wins", name=matching.key("winner")))


def team_runs(deliveries: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Rank batting teams by runs scored, including extras."""
    totals = matching.totals(
        deliveries, "batting_team", measures.total_runs().alias("runs_scored")
    )
    return number_rows(
        totals, _ranking_order("runs_scored", name=matching.key("batting_team"))
    )


def avg_runs_by_format(
    deliveries: DataFrame, headers: DataFrame, matching: Matching = EXACT
) -> DataFrame:
    """Return the mean match total per format. Matches without deliveries are excluded rather than counted as 0."""
    return matching.group(
        match_totals(deliveries, headers, matching), "match_type", mean_match_total()
    )


def dismissal_types(deliveries: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Rank dismissal types by frequency."""
    counts = dismissal_counts(deliveries, matching)
    return number_rows(
        counts, _ranking_order("dismissals", name=matching.key("wicket_kind"))
    )


def team_win_percentage(headers: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Rank teams by wins as a percentage of appearances, formatted as a string such as ``66.67%``.

    The sort is lexicographic, so ``9.09%`` ranks above ``66.67%``. See ``dashboard.team_win_share`` for the
    numeric equivalent.
    """
    win_pct = F.round(col("wins").cast("decimal(20,0)") * 100 / col("appearances"), 2)
    percentages = team_records(headers, matching).select(
        "team", concat(win_pct, lit("%")).alias("win_percentage")
    )
    return number_rows(
        percentages, _ranking_order("win_percentage", name=matching.key("team"))
    )


def boundary_counts(deliveries: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Rank all batters by sixes, then fours."""
    counts = matching.totals(
        deliveries,
        "batter",
        measures.total_fours().alias("fours"),
        measures.total_sixes().alias("sixes"),
    )
    return number_rows(
        counts, _ranking_order("sixes", "fours", name=matching.key("batter"))
    )


def highest_run_matches(
    deliveries: DataFrame, headers: DataFrame, k: int = 5, matching: Matching = EXACT
) -> DataFrame:
    """Return the top ``k`` matches by total runs."""
    totals = match_totals(deliveries, headers, matching).select(
        "match_id", "match_type", "total_runs"
    )
    return top_rows(
        totals, _ranking_order("total_runs", name=matching.key("match_id")), k
    )


def most_appearances(
    deliveries: DataFrame, k: int = 10, matching: Matching = EXACT
) -> DataFrame:
    """Return the top ``k`` batters by number of matches in which they faced a ball."""
    batter_matches = (
        deliveries.select("batter", "match_id")
        .distinct()
        .withColumn("match_id", matching.key("match_id"))
    )
    counts = matching.group(
        batter_matches, "batter", count_distinct("match_id").alias("matches_played")
    )
    return top_rows(
        counts, _ranking_order("matches_played", name=matching.key("batter")), k
    )


def matches_by_format(headers: DataFrame, matching: Matching = EXACT) -> DataFrame:
    """Count stored matches by format."""
    return matching.totals(headers, "match_type", count("*").alias("match_count"))
