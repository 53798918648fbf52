"""Keys and reports ignore case and accents only when the match mode enables it."""

import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scorebook import schemas
from scorebook.cricket import reports
from scorebook.cricket.loading import load_documents
from scorebook.operators.frames import create_small_df
from scorebook.operators.matching import Matching
from scorebook.plans.warehouse import queries
from scorebook.session import checkpoint
from tests.test_warehouse import balls, documents


def fold(value):
    if not isinstance(value, str):
        return value
    return "".join(
        char
        for char in unicodedata.normalize("NFD", value)
        if unicodedata.category(char) != "Mn"
    ).lower()


@pytest.mark.parametrize(
    "matching, expected",
    [
        (
            Matching.EXACT,
            [
                ("Strauss", 1),
                ("Strauß", 1),
                ("Zed", 1),
                ("ash", 1),
                ("ash ", 1),
                ("Åsh", 1),
            ],
        ),
        (
            Matching.FOLDED,
            [("ash", 2), ("ash ", 1), ("Strauss", 1), ("Strauß", 1), ("Zed", 1)],
        ),
        (Matching.UNICODE_CI_AI, [("ash", 2), ("Strauss", 2), ("ash ", 1), ("Zed", 1)]),
    ],
)
def test_match_mode_controls_name_grouping_and_tie_breaking(spark, matching, expected):
    rows = [
        {"bowler": name, "wicket_kind": "bowled"}
        for name in ("Åsh", "ash", "ash ", "Zed", "Strauß", "Strauss")
    ]
    ranked_df = reports.top_bowlers(
        create_small_df(spark, rows, schemas.DELIVERIES), matching=matching
    )
    assert ranked_df.orderBy("place").drop("place").collect() == expected
