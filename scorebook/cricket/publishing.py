"""Publish the standard reports and dashboard datasets.

All results of a run are computed from the same input DataFrames and atomically replace the previous run's
results in one commit. Read them with ``Store(spark, output).read(name)``.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from scorebook.cricket import dashboard, reports
from scorebook.cricket.loading import load_unpacked
from scorebook.cricket.warehouse import Warehouse
from scorebook.operators.frames import union_all
from scorebook.operators.matching import EXACT, Matching
from scorebook.session import map_concurrently, run_concurrently
from scorebook.sources.store import Store

# The label column and amount expression used to summarise each published report.
_REPORT_COLUMNS = {
    "top_run_scorers": ("batter", "total_runs"),
    "top_wicket_takers": ("bowler", "total_wickets"),
    "team_wins": ("winner", "wins"),
    "team_runs": ("batting_team", "runs_scored"),
    "avg_runs_by_format": ("match_type", "avg_runs_per_match"),
    "dismissal_types": ("wicket_kind", "dismissals"),
    "team_win_percentage": ("team", "replace(win_percentage, '%')"),
    "boundary_counts": ("batter", "sixes"),
    "highest_run_matches": ("match_id", "total_runs"),
    "most_appearances": ("batter", "matches_played"),
}


def _publish_results(
    store: Store, builders: Mapping[str, Callable[[], DataFrame]]
) -> Store:
    """Write the results concurrently in one batch. Each scans only the two or three delivery columns it needs."""
    batch = store.begin()
    map_concurrently(
        store.spark,
        lambda name: batch.write(name, builders[name](), replace=True),
        builders,
    )
    batch.commit()
    return store


def publish_reports(
    deliveries: DataFrame, headers: DataFrame, output: str, matching: Matching = EXACT
) -> Store:
    """Run the ten standard reports and publish each under its name."""
    report_inputs = {
        reports.top_run_scorers: [deliveries],
        reports.top_wicket_takers: [deliveries],
        reports.team_wins: [headers],
        reports.team_runs: [deliveries],
        reports.avg_runs_by_format: [deliveries, headers],
        reports.dismissal_types: [deliveries],
        reports.team_win_percentage: [headers],
        reports.boundary_counts: [deliveries],
        reports.highest_run_matches: [deliveries, headers],
        reports.most_appearances: [deliveries],
    }
    builders = {
        report.__name__: partial(report, *tables, matching=matching)
        for report, tables in report_inputs.items()
    }
    return _publish_results(Store(deliveries.sparkSession, output), builders)


def read_report_lines(store: Store) -> DataFrame:
    """Union the reports from :func:`publish_reports` as ``report``, ``label``, ``amount`` and ``place`` columns."""
    return union_all(
        to_report_lines(name, store.read(name), *columns)
        for name, columns in _REPORT_COLUMNS.items()
    )


def to_report_lines(
    name: str, report: DataFrame, label_col: str, amount_expr: str
) -> DataFrame:
    """Project a report to the common schema. ``amount_expr`` is SQL; ``place`` is null for unranked reports."""
    return report.select(
        lit(name).alias("report"),
        col(label_col).alias("label"),
        expr(amount_expr).cast("decimal(24,4)").alias("amount"),
        (col("place") if "place" in report.columns else lit(None).cast("long")).alias(
            "place"
        ),
    )


def publish_dashboard(deliveries: DataFrame, headers: DataFrame, output: str) -> Store:
    """Rebuild the five dashboard datasets and publish each under its name."""
    builders = {
        "kpi_cards": lambda: dashboard.kpi_cards(deliveries),
        "runs_over_time": lambda: dashboard.runs_over_time(deliveries, headers),
        "team_win_share": lambda: dashboard.team_win_share(headers),
        "dismissal_share": lambda: dashboard.dismissal_share(deliveries),
        "player_format_matrix": lambda: dashboard.player_format_matrix(
            deliveries, headers
        ),
    }
    return _publish_results(Store(deliveries.sparkSession, output), builders)


def publish_all(warehouse: Warehouse, output: str) -> None:
    """Publish ``<output>/reports`` and ``<output>/dashboard`` from the same warehouse snapshot."""
    deliveries = warehouse.table("deliveries")
    headers = warehouse.table("match_headers")
    run_concurrently(
        warehouse.spark,
        lambda: publish_reports(
            deliveries, headers, f"{output}/reports", warehouse.matching
        ),
        lambda: publish_dashboard(deliveries, headers, f"{output}/dashboard"),
    )


def load_and_publish(unpacked: DataFrame, output: str) -> Warehouse:
    """Run the full pipeline from unpacked archives to ``<output>/warehouse``, ``/reports`` and ``/dashboard``."""
    warehouse = Warehouse(unpacked.sparkSession, f"{output}/warehouse")
    load_unpacked(warehouse, unpacked)
    publish_all(warehouse, output)
    return warehouse
