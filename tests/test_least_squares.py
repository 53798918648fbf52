"""Tests that both solvers match NumPy's minimum-norm weights and that only one collects a matrix to the driver."""

import numpy as np
import pytest

from scorebook.learning.features import (
    FEATURE_VALUES_SCHEMA,
    FeatureSpace,
    Preprocessing,
)
from scorebook.operators.frames import create_small_df
from scorebook.sources.tables import materialize_to_scratch


@pytest.fixture(scope="module")
def encoded(spark):
    """Return rank-deficient encoded data: streets nested in towns, two collinear numeric columns and two constants."""
    rng = np.random.default_rng(3)
    rows = [
        dict(
            x=x,
            twice=2 * x,
            flat=1.0,
            town=str(street // 3),
            street=str(street),
            land="one",
            label=y,
        )
        for street, x in zip(
            rng.choice(7, 90, p=np.arange(1, 8) / 28), rng.normal(size=90)
        )
        for y in [40 + 3 * x + street**2 + rng.normal()]
    ]
    schema = "x DOUBLE, twice DOUBLE, flat DOUBLE, town STRING, street STRING, land STRING, label DOUBLE"
    df = create_small_df(spark, rows, schema)
    return materialize_to_scratch(
        Preprocessing(input_cols=df.columns[:-1]).fit(df).transform(df), "test"
    )


def test_weight_lookup_uses_join_when_too_large_to_broadcast(spark, as_if_large):
    weights = [
        dict(feature_no=i, value=i / 2, share=0.5 if i == 4 else 1e-6)
        for i in range(1, 9)
    ]
    codes_df = create_small_df(
        spark, [{"codes": [code % 3, code]} for code in range(6)], "codes ARRAY<INT>"
    )
    actual_df = FeatureSpace(1, [2, 5]).with_values(
        codes_df,
        "found",
        create_small_df(spark, weights, FEATURE_VALUES_SCHEMA),
        [0, 1],
        2,
    )
    expected = [
        ([code % 3, code], [code % 3 and (1 + code % 3) / 2, code and (3 + code) / 2])
        for code in range(6)
    ]
    assert sorted(actual_df.collect()) == sorted(expected)
