"""Generators for synthetic match documents and archives, both valid and deliberately corrupted."""

import copy
import io
import json
import random
import warnings
import zipfile
from collections.abc import Iterable
from typing import Any

TEAMS = ["Reds", "reds", "Reds ", "Blüs", "Greens", "", "𝔊reys", "ｗhites"]
PLAYERS = [
    "Ash",
    "ASH",
    "Åsh",
    "Bo",
    "Kim ",
    'Cy "Q"',
    "{Di}",
    '{"runs": {"total": 9}}',
    "",
]

# Replacement values used to corrupt a document. Some are strings that look like JSON of another type.
JUNK_VALUES = [
    *(
        None,
        None,
        None,
        True,
        0,
        7,
        -1,
        2.0,
        1.5,
        2**31,
        2**31 - 1,
        10**25,
        "",
        "4",
        "null",
        "{}",
        "[]",
    ),
    *(
        [],
        {},
        [None],
        [{}],
        [[]],
        ["x"],
        [{"kind": 1}],
        {"a": None},
        {"0.1": {}},
        '{"0.1": {}}',
        "2024-02-30",
    ),
    *("x" * 50, "x" * 51, "𝕏" * 100, "x" * 101, "𝕏" * 255, "x" * 256),
]


def random_event(rng: random.Random) -> dict[str, Any]:
    event: dict[str, Any] = {
        role: rng.choice(PLAYERS) for role in ("batter", "bowler", "non_striker")
    }
    event["runs"] = {
        field: rng.choice([0, 1, 4, 6])
        for field in ("batter", "extras", "total")
        if rng.random() < 0.8
    }
    if rng.random() < 0.3:
        event["extras"] = dict.fromkeys(
            rng.sample(["wides", "byes", "noballs"], rng.randint(0, 2)), 1
        )
    for key in ("wickets", "wicket"):
        if rng.random() < 0.25:
            kinds = rng.sample(["bowled", "run out", ""], rng.randint(0, 2))
            event[key] = [
                {"kind": kind, "player_out": rng.choice(PLAYERS)} for kind in kinds
            ]
    return event


def random_document(rng: random.Random, match_id: str | None = None) -> dict[str, Any]:
    teams = rng.sample(TEAMS, rng.choice([1, 2, 2, 2, 3]))
    dates = [
        ["2024-03-01", "2024-03-02"],
        "20230704",
        ["2022-12-31T23:30:00-05:00"],
        [],
        [20240301],
    ]
    info = {
        "match_id": match_id,
        "match_type": rng.choice(["T20", "ODI", "Test", "t20"]),
        "dates": rng.choice(dates),
        "venue": "North Oval",
        "country": rng.choice(["", "Norland"]),
        "teams": teams,
        "toss": {"winner": rng.choice(teams), "decision": "bat"},
        "outcome": rng.choice([{"winner": rng.choice(TEAMS)}, {"result": "tie"}]),
    }

    def make_current_innings(team: str) -> dict[str, Any]:
        overs = [
            [random_event(rng) for _ in range(rng.randint(0, 3))]
            for _ in range(rng.randint(0, 2))
        ]
        return {
            "team": team,
            "overs": [
                {"over": 19 - i, "deliveries": deliveries}
                for i, deliveries in enumerate(overs)
            ],
        }

    def make_legacy_innings(team: str) -> dict[str, Any]:
        keys = [
            "0.1",
            "0.10",
            "07.03",
            "3",
            "3.x",
            "3.",
            "1.2.3",
            "",
            "-1.+2",
            "99999999999.1",
        ]
        entries = [
            {key: random_event(rng) for key in rng.sample(keys, rng.choice([1, 1, 2]))}
            for _ in range(3)
        ]
        return {"z innings": {"team": team, "deliveries": entries}, "a note": 1}

    make_innings = rng.choice([make_current_innings, make_legacy_innings])
    return {
        "info": info,
        "innings": [
            make_innings(rng.choice([*teams, "Others"]))
            for _ in range(rng.randint(0, 3))
        ],
    }


def corrupt_random_value(rng: random.Random, value: Any) -> None:
    """Replace or remove one value in place, at a random nesting depth."""
    while keys := list(value if isinstance(value, dict) else range(len(value))):
        key = rng.choice(keys)
        if isinstance(value[key], dict | list) and value[key] and rng.random() < 0.85:
            value = value[key]
        elif rng.random() < 0.2:
            del value[key]
            return
        else:
            value[key] = copy.deepcopy(rng.choice(JUNK_VALUES))
            return


def random_document_bytes(
    rng: random.Random, match_id: str | None = None, damages: int = 1
) -> bytes:
    """Serialize a random document with ``damages`` value corruptions, varying the JSON formatting and escaping.

    About 5% of documents are also corrupted at the byte level.
    """
    document = random_document(rng, match_id)
    for _ in range(damages):
        corrupt_random_value(rng, document)
    json_options = rng.choice(
        [{}, {"indent": 1}, {"separators": (",", ":"), "ensure_ascii": False}]
    )
    text = json.dumps(document, **json_options)
    if rng.random() < 0.2:
        text = (
            text.replace('"overs"', r'"\u006fvers"')
            .replace('"{', r'"\u007b')
            .replace("Ash", r"\u0041sh")
        )
    content = text.encode()
    corrupted = [
        content[:-1],
        content + b" {}",
        content + b"]}",
        b"\xef\xbb\xbf" + content,
        b"\xe9" + content,
        b"",
    ]
    return (
        rng.choice(corrupted)
        if rng.random() < 0.05
        else content + rng.choice([b"", b" \r\n"])
    )


def make_zip_bytes(
    members: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_simple_match(
    match_id: str, runs: Iterable[int], winner: str = "Reds"
) -> bytes:
    """Build a valid single-over match document with the given batter runs per delivery."""
    deliveries = [
        {"batter": "Ash", "bowler": "Kim", "runs": {"batter": batter_runs}}
        for batter_runs in runs
    ]
    info = {
        "match_id": match_id,
        "match_type": "T20",
        "teams": ["Reds", "Blues"],
        "outcome": {"winner": winner},
    }
    innings = [{"team": "Reds", "overs": [{"over": 0, "deliveries": deliveries}]}]
    return json.dumps({"info": info, "innings": innings}).encode()
