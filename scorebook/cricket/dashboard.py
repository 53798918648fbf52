"""Datasets for the dashboard's cards, charts, matrix and slicers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    grouping,
    lit,
    when,
    year,
)

from scorebook.cricket.reports import dismissal_counts, match_totals, team_records
from scorebook.functions import measures
from scorebook.operators.ordering import number_rows

# Match formats shown side by side in the player matrix.
FORMATS = ("Test", "ODI", "T20")


def with_match_year(headers: DataFrame) -> DataFrame:
    """Add ``match_year``, the calendar year of the match date."""
    return headers.withColumn("match_year", year("match_date"))


def aggregate_per_match(deliveries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the additive measures by match and ``by``, so jobs never join individual deliveries to the headers."""
    group_keys = dict.fromkeys(["match_id", *by])
    return deliveries.groupBy(*group_keys).agg(
        *[measure() for measure in measures.ADDITIVE_MEASURES.values()]
    )


def _aggregate_and_join_headers(
    deliveries: DataFrame,
    headers: DataFrame,
    by: Sequence[str],
    match_filter: Column | None = None,
) -> DataFrame:
    per_match_df = aggregate_per_match(
        deliveries, [name for name in by if name in deliveries.columns]
    )
    if match_filter is None:
        return per_match_df.join(with_match_year(headers), "match_id", "left")
    return per_match_df.join(with_match_year(headers).filter(match_filter), "match_id")


def evaluate_measures(
    deliveries: DataFrame,
    headers: DataFrame,
    by: Sequence[str],
    match_filter: Column | None = None,
) -> DataFrame:
    """Compute all measures grouped by ``by``, which may include delivery columns, header columns and ``match_year``.

    ``match_filter`` is a predicate on the headers. If omitted, deliveries without a header are included, with
    null header columns. To filter on delivery columns, filter ``deliveries`` first.
    """
    per_match_df = _aggregate_and_join_headers(deliveries, headers, by, match_filter)
    totals_df = per_match_df.groupBy(*by).agg(
        *measures.sum_columns(*measures.ADDITIVE_MEASURES)
    )
    return totals_df.select("*", measures.strike_rate(), measures.economy())


def measures_cube(
    deliveries: DataFrame,
    headers: DataFrame,
    by: Sequence[str] = ("match_type", "match_year", "batting_team"),
) -> DataFrame:
    """Compute all measures for every subset of ``by``. ``grouped_by`` distinguishes subtotals from null values."""
    grouped_by = concat_ws(",", *[when(grouping(name) == 0, name) for name in by])
    totals_df = (
        _aggregate_and_join_headers(deliveries, headers, by)
        .cube(*by)
        .agg(
            grouped_by.alias("grouped_by"),
            *measures.sum_columns(*measures.ADDITIVE_MEASURES),
        )
    )
    return totals_df.select(
        "grouped_by",
        *by,
        *measures.ADDITIVE_MEASURES,
        measures.strike_rate(),
        measures.economy(),
    )


def kpi_cards(deliveries: DataFrame) -> DataFrame:
    """Return total runs, wickets, sixes and fours as a single row."""
    return deliveries.agg(
        measures.total_runs(),
        measures.total_wickets(),
        measures.total_sixes(),
        measures.total_fours(),
    )


def player_strike_rate(deliveries: DataFrame) -> DataFrame:
    """Return balls faced, runs off the bat and strike rate for each batter."""
    totals_df = deliveries.groupBy("batter").agg(
        measures.balls(), measures.player_runs()
    )
    return totals_df.select("*", measures.strike_rate())


def player_economy(deliveries: DataFrame) -> DataFrame:
    """Return balls bowled, runs conceded, wickets and economy for each bowler."""
    totals_df = deliveries.groupBy("bowler").agg(
        measures.balls(),
        measures.total_runs().alias("runs_conceded"),
        measures.total_wickets().alias("wickets"),
    )
    return totals_df.select("*", measures.economy("runs_conceded"))


def runs_over_time(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each match's total runs and its row number (``place``) ordered by date, with null dates last."""
    totals_df = match_totals(deliveries, headers).select(
        "match_id", "match_date", "match_type", "total_runs"
    )
    return number_rows(totals_df, [asc_nulls_last("match_date"), "match_id"])


def team_win_share(headers: DataFrame) -> DataFrame:
    """Return each team's wins, losses and matches without a winner, as counts and percentages."""
    return (
        team_records(headers)
        .filter(col("team").isNotNull())
        .withColumn("losses", col("appearances") - col("wins") - col("no_winner"))
        .select(
            "team",
            "appearances",
            "wins",
            "losses",
            "no_winner",
            measures.percentage("wins", "appearances").alias("win_pct"),
            measures.percentage("losses", "appearances").alias("loss_pct"),
            measures.percentage("no_winner", "appearances").alias("no_winner_pct"),
        )
    )


def dismissal_share(deliveries: DataFrame) -> DataFrame:
    """Return the count of each dismissal type and its percentage of all dismissals."""
    counts_df = dismissal_counts(deliveries)
    total_dismissals = counts_df.agg(F.sum("dismissals")).scalar()
    return counts_df.withColumn(
        "share_pct", measures.percentage("dismissals", total_dismissals)
    )


def player_format_matrix(
    deliveries: DataFrame, headers: DataFrame, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Pivot each player's batting runs, strike rate and bowling economy by format, with nulls for unplayed roles."""

    def aggregate_role(role: str, runs: Column) -> DataFrame:
        non_null_df = deliveries.filter(col(role).isNotNull())
        by_match_and_player = non_null_df.groupBy("match_id", col(role).alias("player"))
        return by_match_and_player.agg(runs.alias("runs"), measures.balls()).withColumn(
            "role", lit(role)
        )

    def build_pivot_columns(match_type: str) -> list[Column]:
        def sum_for_role(column: str, role: str) -> Column:
            return F.sum(
                when(
                    (col("match_type") == match_type) & (col("role") == role),
                    col(column),
                )
            )

        metrics = {
            "runs": sum_for_role("runs", "batter"),
            "strike_rate": measures.strike_rate(
                sum_for_role("runs", "batter"), sum_for_role("balls", "batter")
            ),
            "economy": measures.economy(
                sum_for_role("runs", "bowler"), sum_for_role("balls", "bowler")
            ),
        }
        return [
            expr.alias(f"{match_type.lower()}_{name}") for name, expr in metrics.items()
        ]

    return (
        aggregate_role("batter", measures.player_runs())
        .unionByName(aggregate_role("bowler", measures.total_runs()))
        .join(headers.filter(col("match_type").isin(*formats)), "match_id")
        .groupBy("player")
        .agg(
            *[
                column
                for match_type in formats
                for column in build_pivot_columns(match_type)
            ]
        )
    )
