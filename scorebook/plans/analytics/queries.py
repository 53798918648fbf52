"""Report, dashboard, exploratory and rating queries over ``deliveries``, ``match_headers`` and ``team_sheets``."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from scorebook.cricket import (
    dashboard,
    exploration,
    identity,
    players,
    publishing,
    ratings,
    reports,
    sketches,
)
from scorebook.cricket.lineups import Lineups
from scorebook.cricket.scorecards import build_scorecards
from scorebook.operators.frames import union_all
from scorebook.session import new_scratch_path
from scorebook.sources.tables import read_table, write_table

# Maps each published dashboard dataset to its label expression and a regex for the measure columns its visual shows.
_DASHBOARD_DATASET_COLUMNS = {
    "kpi_cards": ("''", "total_.*"),
    "runs_over_time": ("match_id", "total_runs"),
    "team_win_share": ("team", ".*_pct"),
    "dismissal_share": ("wicket_kind", "dismissals|share_pct"),
    "player_format_matrix": ("player", ".*_(runs|strike_rate|economy)"),
}


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def _read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_headers")


def _read_deliveries_and_headers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_deliveries(spark, data_dir), _read_headers(spark, data_dir)


def _read_lineups(spark: SparkSession, data_dir: str) -> Lineups:
    return Lineups(read_table(spark, data_dir, "team_sheets"))


def top_run_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten batters with the most runs off the bat."""
    return reports.top_run_scorers(_read_deliveries(spark, data_dir))


def top_batters_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten batters by ``runs``, used with the top bowlers to spot-check a new load."""
    return top_run_scorers(spark, data_dir).withColumnRenamed("total_runs", "runs")


def top_wicket_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten bowlers with the most dismissals."""
    return reports.top_wicket_takers(_read_deliveries(spark, data_dir))


def top_bowlers_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bowlers by wickets, without excluding bowlers who have none."""
    return reports.top_bowlers(_read_deliveries(spark, data_dir))


def team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by matches won."""
    return reports.team_wins(_read_headers(spark, data_dir))


def team_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by runs scored, including extras."""
    return reports.team_runs(_read_deliveries(spark, data_dir))


def avg_runs_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average runs per match for each format."""
    return reports.avg_runs_by_format(*_read_deliveries_and_headers(spark, data_dir))


def dismissal_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dismissal types, most frequent first."""
    return reports.dismissal_types(_read_deliveries(spark, data_dir))


def team_win_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's wins as a formatted percentage of matches played."""
    return reports.team_win_percentage(_read_headers(spark, data_dir))


def boundary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all batters by sixes and fours."""
    return reports.boundary_counts(_read_deliveries(spark, data_dir))


def highest_run_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five matches with the most runs."""
    return reports.highest_run_matches(*_read_deliveries_and_headers(spark, data_dir))


def most_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten batters who faced a ball in the most matches."""
    return reports.most_appearances(_read_deliveries(spark, data_dir))


def matches_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored matches by format."""
    return reports.matches_by_format(_read_headers(spark, data_dir))


def analysis_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ten standard reports and return the label, amount and rank of every published row."""
    published = publishing.publish_reports(
        *_read_deliveries_and_headers(spark, data_dir),
        output or new_scratch_path(spark, "reports"),
    )
    return publishing.read_report_lines(published)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: total runs, wickets, sixes and fours."""
    return dashboard.kpi_cards(_read_deliveries(spark, data_dir))


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of all measures over format, year and batting team."""
    return dashboard.measures_cube(*_read_deliveries_and_headers(spark, data_dir))


def measures_sliced(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("venue",),
    formats: Sequence[str] = ("T20", "ODI"),
    start_date: date = date(2015, 1, 1),
    end_date: date = date(2023, 12, 31),
) -> DataFrame:
    """Compute all measures per ``by`` group (venue by default) for the given formats and inclusive date range."""
    match_filter = col("match_type").isin(*formats) & col("match_date").between(
        start_date, end_date
    )
    return dashboard.evaluate_measures(
        *_read_deliveries_and_headers(spark, data_dir), by, match_filter
    )


def player_strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's runs off the bat and strike rate."""
    return dashboard.player_strike_rate(_read_deliveries(spark, data_dir))


def player_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bowler's economy rate (runs conceded per six balls)."""
    return dashboard.player_economy(_read_deliveries(spark, data_dir))


def runs_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line chart dataset: total runs per match, ordered by date."""
    return dashboard.runs_over_time(*_read_deliveries_and_headers(spark, data_dir))


def team_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar chart dataset: each team's share of wins, losses and matches without a winner."""
    return dashboard.team_win_share(_read_headers(spark, data_dir))


def dismissal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pie chart dataset: the share of each dismissal type."""
    return dashboard.dismissal_share(_read_deliveries(spark, data_dir))


def player_format_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix dataset: runs, strike rate and economy per player, pivoted by format."""
    return dashboard.player_format_matrix(
        *_read_deliveries_and_headers(spark, data_dir)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the five dashboard datasets and return their non-null displayed measures in long format."""
    published = publishing.publish_dashboard(
        *_read_deliveries_and_headers(spark, data_dir),
        output or new_scratch_path(spark, "dashboard"),
    )

    def unpivot_dataset(name: str, label_expr: str, measure_pattern: str) -> DataFrame:
        dataset = published.read(name)
        measure_cols = [
            column
            for column in dataset.columns
            if re.fullmatch(measure_pattern, column)
        ]
        id_cols = [lit(name).alias("dataset"), expr(label_expr).alias("label")]
        return dataset.unpivot(id_cols, measure_cols, "measure", "amount").withColumn(
            "amount", col("amount").cast("double")
        )

    return union_all(
        unpivot_dataset(name, *columns)
        for name, columns in _DASHBOARD_DATASET_COLUMNS.items()
    ).dropna(subset="amount")


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten run scorers and wicket takers for each format and year."""
    return exploration.season_leaders(*_read_deliveries_and_headers(spark, data_dir))


def match_total_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quartiles, spread and outliers of match totals for each format."""
    return exploration.match_total_distribution(
        *_read_deliveries_and_headers(spark, data_dir)
    )


def scoring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year scoring trend for each format."""
    return exploration.scoring_trend(*_read_deliveries_and_headers(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win record for each pair of teams that have played each other."""
    return exploration.head_to_head(_read_headers(spark, data_dir))


def toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the toss winner's match win rate by format and toss decision."""
    return exploration.toss_advantage(_read_headers(spark, data_dir))


def batter_career_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per batter and match, with cumulative career runs and rolling strike rate."""
    return players.batter_career_progress(
        *_read_deliveries_and_headers(spark, data_dir)
    )


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's record against each bowler, along with the batter's overall strike rate."""
    return players.batter_bowler_matchups(_read_deliveries(spark, data_dir))


def batter_totals_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batting totals by normalised name, ignoring case and accents."""
    return identity.batter_totals_by_normalised_name(_read_deliveries(spark, data_dir))


def player_identity_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in each match to a player, merging spelling variants and disambiguating shared names."""
    return identity.resolve_players(*_read_deliveries_and_headers(spark, data_dir))


def lineup_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name on each team sheet to a player, tracking transfers and disambiguating shared names."""
    return _read_lineups(spark, data_dir).identities()


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer player transfers between teams from the team sheets."""
    return _read_lineups(spark, data_dir).transfers()


def lineup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's retained, new, recalled and dropped players relative to its previous match."""
    return _read_lineups(spark, data_dir).changes()


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings adjusted for opponent strength."""
    return ratings.team_strengths(_read_headers(spark, data_dir))


def player_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted runs per 100 balls for batters and bowlers."""
    return ratings.adjusted_player_rates(_read_deliveries(spark, data_dir))


def approx_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of matches for each batter."""
    return sketches.approximate_appearances(_read_deliveries(spark, data_dir))


def approx_player_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-season player sketches and use them to estimate distinct player counts at every aggregation level."""
    output = output or new_scratch_path(spark, "sketches")
    sketches_df = write_table(
        sketches.build_season_player_sketches(
            *_read_deliveries_and_headers(spark, data_dir)
        ),
        f"{output}/season_players",
    )
    return sketches.estimate_player_counts(sketches_df)
