"""Tests for match document parsing. All documents are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from scorebook.cricket import rows
from scorebook.cricket.documents import detect_layouts, parse_documents
from scorebook.operators.frames import create_small_df
from scorebook.session import checkpoint
from tests.support import plain_cricket as plain
from tests.support.compare import assert_rows
from tests.support.documents import random_document_bytes

CURRENT_LAYOUT_DOCUMENT = {
    "info": {
        "match_type": "T20",
        "dates": ["2024-03-01", "2024-03-02"],
        "teams": ["Reds", "Blues"],
    },
    "innings": [
        {
            "team": "Reds",
            "overs": [
                {
                    "over": 19,
                    "deliveries": [
                        {
                            "batter": "Ash",
                            "runs": {"batter": 4, "extras": 0, "total": 9},
                        },
                        {"runs": {"extras": 1, "total": 1}, "extras": {"wides": 1}},
                        {"runs": {"batter": 6, "non_boundary": True}},
                        {"runs": {"extras": 3}, "extras": {"noballs": 1, "byes": 2}},
                        {
                            "wickets": [
                                {"kind": "run out", "player_out": "Bo"},
                                {"kind": "retired hurt"},
                            ]
                        },
                        {"wickets": [], "wicket": [{"player_out": "Cy"}]},
                        {"runs": None, "extras": None, "wickets": {"kind": "caught"}},
                    ],
                }
            ],
        },
        {"team": "Strangers"},
    ],
}
LEGACY_LAYOUT_DOCUMENT = {
    "info": {
        "match_id": "2002",
        "dates": "2024-03-05T23:30:00-05:00",
        "country": "",
        "teams": ["Blues"],
    },
    "innings": [
        {},
        {
            "2nd": {
                "team": "Blues",
                "deliveries": [
                    {"0.1": {}},
                    {},
                    "rain",
                    {"0.10": {}},
                    {"3": {}},
                    {"3.x": {}},
                ],
            }
        },
    ],
}


def make_documents_df(spark, contents):
    documents = [
        {"file_id": n, "path": f"a.b/{n}.json", "content": data}
        for n, data in enumerate(contents)
    ]
    return create_small_df(
        spark, documents, "file_id BIGINT, path STRING, content BINARY"
    ).repartition(4)


def values(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_parses_current_layout(spark):
    parsed_df = checkpoint(
        parse_documents(
            make_documents_df(spark, [json.dumps(CURRENT_LAYOUT_DOCUMENT).encode()])
        )
    )
    assert values(rows.header_rows(parsed_df), "match_id", "match_date", "margin") == [
        ("0", date(2024, 3, 1), None)
    ]
    assert values(
        rows.innings_rows(parsed_df),
        "batting_team",
        "bowling_team",
        "runs",
        "wickets",
        "overs",
    ) == [
        ("Reds", "Blues", 19, 2, Decimal("20.17")),
        ("Strangers", "Reds", 0, 0, Decimal("0.00")),
    ]
    assert values(
        rows.delivery_rows(parsed_df),
        "ball",
        "runs_total",
        "extras_type",
        "wicket_kind",
        "player_out",
    ) == [
        (1, 9, None, None, None),
        (2, 1, "wides", None, None),
        (3, 6, None, None, None),
        (4, 3, "noballs", None, None),
        (5, 0, None, "run out", "Bo"),
        (6, 0, None, None, "Cy"),
        (7, 0, None, None, None),
    ]


def test_parses_legacy_layout(spark):
    parsed_df = checkpoint(
        parse_documents(
            make_documents_df(spark, [json.dumps(LEGACY_LAYOUT_DOCUMENT).encode()])
        )
    )
    header = values(
        rows.header_rows(parsed_df), "match_id", "match_date", "country", "team2"
    )
    assert header == [("2002", date(2024, 3, 5), None, None)]
    assert values(
        rows.innings_rows(parsed_df), "inning_number", "bowling_team", "overs"
    ) == [(2, None, Decimal(3))]
    positions = values(rows.delivery_rows(parsed_df), "seq", "overs", "ball")
    assert positions == [(1, 0, 1), (2, 0, 10), (3, 3, 0), (4, None, None)]


def ball(delivery_json: str) -> bytes:
    return f'{{"innings": [{{"team": "A", "overs": [{{"deliveries": [{delivery_json}]}}]}}]}}'.encode()


def make_document_with_ball_keys(*keys: str) -> bytes:
    return json.dumps(
        {"innings": [{"1st": {"deliveries": [{key: {}} for key in keys]}}]}
    ).encode()


EXPECTED_REJECTION_REASONS = {
    b"{}": None,
    b' \n{"innings": null}\t': None,
    b'{"info": {"venue": "A", "venue": "B", "players": {"x": 1, "x": 2}}}': None,
    b'{"info": {"teams": ["A", null, 3], "dates": 7, "toss": null}}': None,
    b'{"_seal": 1, "_mismatch": 2}': None,
    b'{"innings": ["{\\"1st\\": 1}", [{"1st": 1}]]}': None,
    b"\xff{}": "encoding",
    b'{"a": "\xed\xa0\x80"}': "encoding",
    b"": "json",
    b"null": "json",
    b"[{}]": "json",
    b'"{}"': "json",
    b"{},{}": "json",
    b'{},{"_seal":1}]}': "json",
    b"{'a': 1}": "json",
    b'{"a": NaN}': "json",
    b'{"a": 1,}': "json",
    b'{"a": "\t"}': "json",
    b'{"info": 5} x': "json",
    b"\xef\xbb\xbf{}": "json",
    b'{"info": null}': "shape",
    b'{"info": "{}"}': "shape",
    b'{"info": {"teams": null}}': "shape",
    b'{"info": {"match_id": 7, "dates": "never"}}': "shape",
    b'{"innings": {}}': "shape",
    b'{"innings": [{"team": "Reds"}]}': "shape",
    b'{"innings": [{"team": "Reds", "overs": null}]}': "shape",
    b'{"innings": [{"1st": {"deliveries": [{"0.1": "{}"}]}}]}': "shape",
    ball("null"): "shape",
    ball('{"batter": 5}'): "shape",
    ball('{"runs": {"batter": null, "total": 1}}'): "shape",
    ball('{"runs": {"total": "1"}}'): "shape",
    ball('{"runs": {"total": 1.0}}'): "shape",
    ball('{"runs": {"total": 12345678901234567890123.5}}'): "shape",
    ball('{"wickets": ["bowled"]}'): "shape",
    b'{"info": {"dates": ["2023-02-29"]}}': "date",
    b'{"info": {"dates": "2024-3-1"}}': "date",
    b'{"info": {"dates": [""], "match_type": "' + b"x" * 51 + b'"}}': "date",
    ball(f'{{"extras": {{"{"𝕏" * 50}": 1, "{"x" * 99}": 1}}}}'): None,
    ball(f'{{"extras": {{"{"x" * 51}": 1}}}}'): "length",
    ball('{"runs": {"batter": 2147483647, "extras": 1}}'): "range",
    ball('{"runs": {"total": 2147483647}}, {"runs": {"total": 1}}'): "range",
    ball(f'{{"runs": {{"batter": -{"9" * 60}, "total": 1}}}}'): "range",
    ball(f'{{"runs": {{"total": 2147483648}}, "bowler": "{"x" * 256}"}}'): "length",
    make_document_with_ball_keys("999.5"): None,
    make_document_with_ball_keys("1000.1", "0.1"): None,
    make_document_with_ball_keys("1000.1"): "range",
    make_document_with_ball_keys("9" * 30 + ".1", "0.1"): "range",
    b'{"info": {"dates": [{"day": 1, "day": 2}]}}': None,
    ball('{"wicket": {"kind": "a", "kind": "b"}}'): None,
    ball(
        '{"wickets": [{"kind": "caught", "fielders": [{"name": "A", "name": "B"}]}]}'
    ): None,
}


def test_rejection_reasons(spark):
    contents = list(EXPECTED_REJECTION_REASONS)
    actual = values(
        parse_documents(make_documents_df(spark, contents)), "file_id", "reason"
    )
    assert {
        contents[index]: reason for index, reason in actual
    } == EXPECTED_REJECTION_REASONS


@pytest.mark.parametrize("damages", [1, 3])
def test_fuzzed_documents_match_reference_parser(spark, damages):
    rng = random.Random(damages)
    contents = [random_document_bytes(rng, damages=damages) for _ in range(4000)]
    expected = [
        {"file_id": n} | plain.parse_document(data, f"a.b/{n}.json")
        for n, data in enumerate(contents)
    ]
    assert {doc["reason"] for doc in expected} == set(
        EXPECTED_REJECTION_REASONS.values()
    )

    documents_df = make_documents_df(spark, contents)
    parsed_df = checkpoint(parse_documents(documents_df))
    accepted_docs = plain.accepted(expected)
    assert_rows(detect_layouts(documents_df).drop("path"), expected)
    assert_rows(parsed_df.select("file_id", "reason"), expected)
    assert_rows(rows.header_rows(parsed_df, "file_id"), accepted_docs)
    for table, flatten in (
        ("innings", rows.innings_rows),
        ("deliveries", rows.delivery_rows),
    ):
        expected_rows = [
            row | {"file_id": doc["file_id"], "row_no": row_no}
            for doc in accepted_docs
            for row_no, row in enumerate(doc[table], 1)
        ]
        assert_rows(flatten(parsed_df, "file_id"), expected_rows)
