"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from scorebook.cricket import dashboard, reports, rows
from scorebook.cricket.documents import parse_documents
from scorebook.operators.keyed import deduplicate_by_key
from scorebook.plans import named_queries
from scorebook.sources.tables import read_table, staged


@pytest.fixture
def plan_of(capsys, as_if_large):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_documents_are_parsed_once_in_the_jvm_without_a_shuffle(
    spark, odd_dir, plan_of
):
    parsed_df = parse_documents(read_table(spark, odd_dir, "match_files"))
    filtered_plan = plan_of(
        rows.delivery_rows(
            parsed_df.filter("layout = 'v2' AND header.match_type = 'T20'")
        )
    )
    assert set(extract_plan_operators(filtered_plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Filter",
        "Generate",
    }
    assert filtered_plan.count("from_json") == plan_of(parsed_df).count("from_json")


def test_deduplication_shuffles_only_duplicate_documents(spark, odd_dir, plan_of):
    operators = extract_plan_operators(
        plan_of(
            deduplicate_by_key(read_table(spark, odd_dir, "match_files"), ["file_id"])
        )
    )
    data_flow_operators = [
        operator
        for operator in operators
        if operator in ("Scan", "Filter", "Exchange", "Union")
    ]
    assert data_flow_operators == [
        "Scan",
        "Filter",
        "Scan",
        "Filter",
        "Exchange",
        "Union",
    ]


def test_layout_filter_is_applied_before_parsing_innings(spark, odd_dir, plan_of):
    plan = plan_of(parse_documents(read_table(spark, odd_dir, "match_files"), "v1"))
    assert (
        plan.index("AS _outline") < plan.index(") Filter") < plan.index("AS _innings")
    )


def test_innings_scan_prunes_nested_balls_field(spark, odd_dir, plan_of):
    with staged(
        parse_documents(read_table(spark, odd_dir, "match_files")), "test"
    ) as parsed_df:
        assert "balls" not in plan_of(rows.innings_rows(parsed_df))


def test_leaderboard_prunes_columns_and_avoids_sort(spark, odd_dir, plan_of):
    plan = plan_of(reports.top_wicket_takers(read_table(spark, odd_dir, "deliveries")))
    assert "ReadSchema: struct<bowler:string,wicket_kind:string>" in plan
    assert "PushedFilters: [IsNotNull(wicket_kind)]" in plan
    assert extract_plan_operators(plan).count(
        "Exchange"
    ) == 1 and "Sort" not in extract_plan_operators(plan)


@pytest.mark.parametrize(
    "job",
    [
        reports.avg_runs_by_format,
        dashboard.measures_cube,
        dashboard.player_format_matrix,
    ],
)
def test_deliveries_are_aggregated_before_first_shuffle(spark, odd_dir, plan_of, job):
    operators = extract_plan_operators(
        plan_of(
            job(
                *[
                    read_table(spark, odd_dir, name)
                    for name in ("deliveries", "match_headers")
                ]
            )
        )
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )


def test_season_leaders_use_window_group_limit(spark, odd_dir, plan_of):
    assert (
        extract_plan_operators(
            plan_of(named_queries()["season_leaders"](spark, odd_dir))
        ).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    "name", ["dismissal_share", "boundary_counts", "regression_metrics"]
)
def test_global_aggregates_avoid_cross_joins_and_python_udfs(
    spark, odd_dir, plan_of, name
):
    operators = extract_plan_operators(plan_of(named_queries()[name](spark, odd_dir)))
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    } & set(operators)
