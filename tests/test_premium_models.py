"""Tests for preprocessing, least squares, cross-validation, the model registry and pricing."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from scorebook import schemas
from scorebook.learning.categories import CategoryIndex, count_categories
from scorebook.operators.frames import create_small_df
from scorebook.plans import equivalent_sql
from scorebook.plans.premium import queries
from scorebook.premium import quotes
from scorebook.premium.policies import model_inputs
from scorebook.sources.tables import read_table
from tests.support import plain_premium as plain
from tests.support.compare import assert_rows, collect_rows, run_sql, read_table_rows


def run_equivalent_sql(query_name, data_dir):
    return run_sql(equivalent_sql()[query_name], data_dir).to_pylist()


def get_train_validation_rows(data_dir):
    split_by_id = {
        row["id"]: row["split"]
        for row in run_equivalent_sql("train_validation_split", data_dir)
    }
    filtered_rows = run_equivalent_sql("iqr_filter", data_dir)
    return [
        [row for row in filtered_rows if split_by_id[row["id"]] == split]
        for split in ("train", "validation")
    ]


def test_quotes_are_priced_by_the_registered_model(spark, data_dir, tmp_path):
    train_rows, _ = get_train_validation_rows(data_dir)
    valid_requests = [
        row
        for row in run_equivalent_sql("quote_conform", data_dir)
        if row["bad_column"] is None
    ]
    known_categories = {
        name: {None, *plain.get_non_null_values(train_rows, name)}
        for name in plain.CATEGORICAL_FEATURES
    }
    expected = [
        {
            "request_id": row["request_id"],
            "prediction": prediction,
            "n_filled": sum(
                row[name] is None
                for name in plain.NUMERIC_FEATURES + plain.CATEGORICAL_FEATURES
            ),
            "n_unseen": sum(
                row[name] not in known_categories[name]
                for name in plain.CATEGORICAL_FEATURES
            ),
        }
        for row, prediction in zip(
            valid_requests, plain.fit_least_squares(train_rows)(valid_requests)
        )
    ]
    assert any(row["n_unseen"] for row in expected)
    assert_rows(queries.quote_batch_scoring(spark, data_dir, str(tmp_path)), expected)


def test_missing_input_column_raises_error_with_column_name(spark, odd_dir):
    requests_df = read_table(spark, odd_dir, "quote_requests").drop("smoker")
    with pytest.raises(ValueError, match="smoker"):
        quotes.conform_requests(requests_df, model_inputs(schemas.POLICIES))


def make_postcode_policies(spark, n_postcodes):
    """Generate two policies per postcode, plus 2 * n_postcodes in postcode 0. The premium is exactly linear."""
    postcode = when(col("id") < 2 * n_postcodes, col("id") % n_postcodes).otherwise(0)
    x = col("id") % 7
    columns = {
        "x": x,
        "postcode": format_string("%06d", postcode),
        "start_year": lit(2024),
    }
    return spark.range(4 * n_postcodes).withColumns(
        {**columns, "premium_amount": 100.0 + 3 * x + postcode % 11}
    )


def test_categories_too_large_to_broadcast_are_encoded_via_join(spark, as_if_large):
    policies_df = make_postcode_policies(spark, 110_000)
    category_index = CategoryIndex.learn(
        count_categories(policies_df, [policies_df.schema["postcode"]])
    )
    unseen_df = create_small_df(spark, [{"postcode": "-1"}, {}], "postcode STRING")
    encoded_df = category_index.with_codes(
        policies_df.select("postcode").union(unseen_df),
        "codes",
        {"postcode": col("postcode")},
        1000,
    )
    has_expected_code = col("codes")[0] == coalesce(
        col("postcode").cast("int") + 1, lit(0)
    )
    assert encoded_df.agg(count("*"), count_if(has_expected_code)).first() == (
        440_002,
        440_002,
    )


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir):
    policies = read_table_rows(data_dir, "policies")
    estimates = collect_rows(queries.approx_policy_quartiles(spark, data_dir))
    assert [row["column_name"] for row in estimates] == [
        *plain.NUMERIC_FEATURES,
        "premium_amount",
    ]
    for row in estimates:
        values = sorted(
            filter(
                math.isfinite, plain.get_non_null_values(policies, row["column_name"])
            )
        )
        assert row["n_values"] == (n := len(values))
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            if values:
                assert (
                    values[math.floor((p - 0.001) * n) - 1]
                    <= row[name]
                    <= values[math.ceil((p + 0.001) * n)]
                )
            else:
                assert row[name] is None
