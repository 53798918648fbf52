"""Warehouse loads store the complete, latest version of each match without duplicates."""

from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from scorebook import schemas
from scorebook.cricket import players
from scorebook.cricket.documents import parse_documents
from scorebook.cricket.loading import load_documents
from scorebook.operators.frames import create_small_df
from scorebook.plans.warehouse import queries
from scorebook.session import checkpoint
from scorebook.sources.store import Store
from tests.support import plain_cricket as plain
from tests.support.compare import assert_rows
from tests.support.documents import make_simple_match


def documents(spark, *versions):
    """Build a match files DataFrame from (file ID, publication day, content) tuples."""
    rows = [
        dict(
            file_id=file_id,
            match_format="T20",
            path=f"{file_id}.json",
            published_at=datetime(2026, 1, day),
            content=content,
        )
        for file_id, day, content in versions
    ]
    return create_small_df(spark, rows, schemas.MATCH_FILES)


def balls(warehouse):
    return (
        warehouse.table("deliveries")
        .select("id", "match_id", "runs_batter")
        .orderBy("id")
        .collect()
    )


def test_archives_to_reports(spark, data_dir, tmp_path):
    matches = plain.get_latest_accepted_documents(plain.members(data_dir)).values()

    def build_expected_summary(match_type):
        format_matches = [
            match for match in matches if match["match_type"] == match_type
        ]
        totals = [
            match["total_runs"] for match in format_matches if match["deliveries"]
        ]
        avg_runs = (
            (Decimal(sum(totals)) / len(totals)).quantize(
                Decimal("1e-4"), ROUND_HALF_UP
            )
            if totals
            else None
        )
        deliveries = [
            delivery for match in format_matches for delivery in match["deliveries"]
        ]
        batter_runs = Counter()
        for delivery in deliveries:
            batter_runs[delivery["batter"]] += delivery["runs_batter"]
        return {
            "match_type": match_type,
            "match_count": len(format_matches),
            "avg_runs_per_match": avg_runs,
            "total_runs": sum(totals),
            "total_wickets": sum(
                delivery["wicket_kind"] is not None for delivery in deliveries
            ),
            "total_fours": sum(delivery["runs_batter"] == 4 for delivery in deliveries),
            "total_sixes": sum(delivery["runs_batter"] == 6 for delivery in deliveries),
            "top_batter": min(
                batter_runs.keys() - {None},
                key=lambda name: (-batter_runs[name], name),
                default=None,
            ),
        }

    result_df = queries.archives_to_reports(spark, data_dir, str(tmp_path))
    assert_rows(
        result_df,
        map(build_expected_summary, {match["match_type"] for match in matches}),
    )
    kpis = Store(spark, f"{tmp_path}/dashboard").read("kpi_cards").first()
    team_runs = Store(spark, f"{tmp_path}/reports").read("team_runs").collect()
    assert (
        kpis.total_runs
        == sum(row.runs_scored for row in team_runs)
        == sum(match["total_runs"] for match in matches)
    )


def test_batter_totals_match_full_recompute_after_overlapping_and_late_loads(
    spark, tmp_path
):
    initial_deliveries = [
        ("a", "Ash", 4),
        ("a", "Bo", 1),
        ("b", "Ash", 2),
        ("z", "Cy", 0),
    ]
    rows = [
        dict(zip(("match_id", "batter", "runs_batter"), delivery))
        for delivery in initial_deliveries
    ]
    players.save_batter_totals(
        Store(spark, str(tmp_path)), create_small_df(spark, rows, schemas.DELIVERIES)
    )
    partial_batch = [
        (1, 5, make_simple_match("a", [1, 1])),
        (2, 5, make_simple_match("c", [3])),
    ]
    full_batch = [
        *partial_batch,
        (3, 6, make_simple_match("a", [6])),
        (4, 6, make_simple_match("b", [])),
    ]
    late_batch = [
        (5, 1, make_simple_match("a", [2, 2, 2])),
        (6, 1, make_simple_match("b", [4])),
    ]
    for batch, expected_ash in (
        (partial_batch, (4, 1 + 1 + 2 + 3)),
        (full_batch, (2, 6 + 3)),
        (full_batch, (2, 6 + 3)),
        (late_batch, (2, 6 + 3)),
    ):
        parsed_df = checkpoint(parse_documents(documents(spark, *batch)))
        totals_df = players.update_batter_totals(Store(spark, str(tmp_path)), parsed_df)
        assert sorted(totals_df.collect()) == [("Ash", *expected_ash), ("Cy", 1, 0)]
