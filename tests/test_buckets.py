"""Tables published in buckets keep every row, and are summed and joined per match without a shuffle."""

import re

import pyarrow.parquet as pq
import pytest

from scorebook.cricket.buckets import summarise_bucketed_tables, publish_bucketed_tables
from scorebook.cricket.catalog import PUBLISHED_NAMES, publish_to_catalog
from scorebook.plans.inputs import read_warehouse_tables
from scorebook.plans.warehouse import queries


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("buckets") / "it's here"
    return output_dir, queries.warehouse_bucketed_publish(
        spark, odd_dir, str(output_dir), "by_match", n_buckets=3
    )


def test_new_session_aggregates_and_joins_by_match_without_shuffle(spark, published):
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    (plan,) = reader_session.sql(
        """EXPLAIN SELECT match_type, total, inning_number
        FROM (SELECT match_id, sum(runs_total) AS total FROM by_match.deliveries GROUP BY match_id)
        JOIN by_match.matches USING (match_id) JOIN by_match.innings USING (match_id)"""
    ).first()
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


def test_republish_overwrites_rows_and_keeps_bucket_count_by_default(
    spark, odd_dir, tmp_path
):
    tables = read_warehouse_tables(spark, odd_dir)
    for n_deliveries, requested_buckets, expected_buckets in (
        (50, 4, 4),
        (20, None, 4),
        (0, 2, 2),
    ):
        publish_bucketed_tables(
            tables | {"deliveries": tables["deliveries"].limit(n_deliveries)},
            "again",
            str(tmp_path),
            requested_buckets,
        )
        totals_df = (
            summarise_bucketed_tables(spark, "again")
            .groupBy("n_buckets")
            .sum("delivery_rows")
        )
        assert totals_df.collect() == [(expected_buckets, n_deliveries)]
    persistent_tables_df = spark.sql("SHOW TABLES IN again").filter("NOT isTemporary")
    assert {row.tableName for row in persistent_tables_df.collect()} == {
        "matches",
        "innings",
        "deliveries",
    }


def test_rejects_non_bucketed_tables_and_single_bucket(spark, odd_dir, tmp_path):
    tables = read_warehouse_tables(spark, odd_dir)
    publish_to_catalog(tables, "plain_views", f"{tmp_path}/views")
    with pytest.raises(ValueError, match="not published in buckets"):
        publish_bucketed_tables(tables, "plain_views", f"{tmp_path}/buckets")
    with pytest.raises(ValueError, match="at least 2"):
        publish_bucketed_tables(tables, "single", f"{tmp_path}/single", 1)
