"""Small synthetic edge-case tables: nulls, duplicates, ties, unusual strings and skewed keys."""

import csv
import io
import math
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook import schemas
from tests.support.documents import (
    TEAMS,
    random_document_bytes,
    make_simple_match,
    make_zip_bytes,
)

Rows = list[dict[str, Any]]

CSV_HEADER = [
    "id",
    *[name.replace("_", " ").title() for name in schemas.POLICIES.names[1:]],
]

_TABLE_SCHEMAS = {
    **schemas.WAREHOUSE,
    **schemas.FEEDS,
    "policies": schemas.POLICIES,
    "quote_requests": schemas.QUOTE_REQUESTS,
}
_PLAYERS = [
    None,
    "",
    "Åsh",
    "ASH",
    "Ash ",
    "𝔸sh",
    "ｚed",
    *[f"Player {n}" for n in range(14)],
    *["Ash"] * 10,
]
_TEAM_NAMES = [*TEAMS, None, "T" * 256]
_START_DATES = [
    *(
        "2021-05-06",
        "2022-05-06 07:08:09",
        "2023-09-24T02:30:00.5",
        "2024-02-29 23:59:59.999999",
        "0999-01-01",
    ),
    *(
        "2023-02-29",
        "2021-05-06 24:00:00",
        "2021-5-6",
        "2021-05-06\n",
        "2021-05-06 07:08",
        "0000-01-01",
        "",
        None,
    ),
]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2026, 1, 1) + timedelta(hours=23 * rng.randrange(5))


def _make_warehouse_tables(rng: random.Random) -> dict[str, Rows]:
    match_dates = [
        None,
        date(2014, 12, 31),
        date(2015, 1, 1),
        date(2016, 6, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    headers = []
    for i in range(40):
        team1 = rng.choice(_TEAM_NAMES)
        team2 = rng.choice(_TEAM_NAMES)
        headers.append(
            {
                "match_id": str(i),
                "match_type": (
                    rng.choice(["T20", "T20", "ODI", "Test", "t20", None])
                    if i
                    else "x" * 51
                ),
                "match_date": rng.choice(match_dates),
                "venue": rng.choice(["Oval", "oval", "", None, "𝕍" * 255]),
                "team1": team1,
                "team2": team2,
                "toss_winner": rng.choice([team1, team2, None]),
                "toss_decision": rng.choice(["bat", "field", None]),
                "winner": rng.choice([team1, team1, team2, None, "Strangers"]),
            }
        )
    deliveries = [
        {
            "match_id": str(
                rng.choice([7, rng.randrange(-3, 36), rng.randrange(-3, 36)])
            ),
            "inning_number": rng.randint(1, 2),
            "overs": rng.choice([None, -1, *range(30)]),
            "ball": rng.choice([None, 70, *range(1, 9)]),
            "batting_team": rng.choice(_TEAM_NAMES),
            "bowling_team": rng.choice(TEAMS),
            **{
                role: rng.choice(_PLAYERS)
                for role in ("batter", "bowler", "non_striker")
            },
            **{
                f"runs_{run_type}": rng.choice([0, 0, 1, 4, 6])
                for run_type in ("batter", "extras", "total")
            },
            "wicket_kind": rng.choice(
                ["bowled", "Bowled", "", "run out", *[None] * 20]
            ),
            "player_out": rng.choice(["Ash", *[None] * 5]),
        }
        for _ in range(1200)
    ]
    deliveries += [row for row in deliveries if row["match_id"] in ("7", "8")]
    innings = [
        {
            "id": 3 * i,
            "match_id": str(rng.randrange(-2, 44)),
            "inning_number": rng.randint(1, 3),
            "batting_team": rng.choice(_TEAM_NAMES),
            "runs": rng.choice([0, 0, 20]),
            "wickets": rng.choice([0, 0, 1]),
            "overs": Decimal("1.17"),
        }
        for i in range(70)
    ]
    return {
        "teams": [{"team_name": name} for name in (*TEAMS[:5], "U" * 300)],
        "match_headers": headers,
        "innings": innings,
        "deliveries": [
            {"id": 997 * i - 5000, **row} for i, row in enumerate(deliveries)
        ],
    }


def _make_feed_tables(rng: random.Random) -> dict[str, Rows]:
    def random_path() -> str:
        return (
            rng.choice(["", "a.b/", "é x/"])
            + str(rng.randrange(25, 60))
            + rng.choice([".json", ".JSON", ".2.json"])
        )

    def random_content() -> bytes:
        return random_document_bytes(
            rng, rng.choice([None, None, "7", "-1", ""]), damages=rng.randint(0, 1)
        )

    files = [
        {
            "file_id": file_id,
            "match_format": rng.choice(["T20", "ODI", "odi"]),
            "path": random_path(),
            "published_at": _random_timestamp(rng),
            "content": random_content(),
        }
        for file_id in range(-5, 115)
    ]
    ignored_members = [
        ("README.txt", b"hello"),
        ("dir.json/", b""),
        ("30.json", b"replaced by a namesake"),
    ]
    zips = [
        make_zip_bytes(
            [
                *ignored_members,
                *[(random_path(), random_content()) for _ in range(12)],
                ("30.json", b"{}"),
            ]
        )
        for _ in range(5)
    ]
    uncompressed_zip = make_zip_bytes(
        [("1.json", make_simple_match("1", [1])), ("2.json", b"checksummed")],
        zipfile.ZIP_STORED,
    )
    zips += [
        zips[0],
        zips[1][:-30],
        uncompressed_zip.replace(b"checksummed", b"Checksummed"),
        b"",
        make_zip_bytes(ignored_members[:2]),
    ]
    archives = [
        {
            "archive_id": n,
            "match_format": "T20",
            "archive_name": "a.zip",
            "fetched_at": _random_timestamp(rng),
            "content": data,
        }
        for n, data in enumerate(zips)
    ]
    return {
        "match_files": files + files[:1] * 50 + files[5:9],
        "match_archives": archives,
    }


def _make_policy(rng: random.Random, policy_id: int) -> dict[str, Any]:
    age = rng.randint(18, 80)
    smoker = rng.choice(["No", "Yes"])
    premium = round(300 + 8 * age + 200 * (smoker == "Yes") + rng.gauss(0, 30), 2)
    return {
        "id": policy_id,
        "age": rng.choice([age] * 9 + [None]),
        "annual_income": rng.choice(
            [rng.uniform(1e4, 9e4)] * 20 + [None, math.nan, math.inf, -math.inf, 5e8]
        ),
        "dependants": rng.choice([0, 1, 2, None]),
        "health_score": rng.choice([None, math.nan]),
        "prior_claims": 2 * (smoker == "Yes"),
        "credit_score": rng.uniform(-5, 5),
        "admin_fee": 25.0,
        "cover_level": rng.choice(["Basic", "basic", "Full ", "", None]),
        "area": None,
        "occupation": rng.choice(
            ['Fitter "on call"', "Trader, retail", "Clerk\r\nnights", "𝔸", "ｚ", None]
        ),
        "smoker": smoker,
        "channel": rng.choice(["Web"] * 12 + [f"rare {policy_id}"]),
        "policy_start_date": rng.choice(_START_DATES),
        "premium_amount": rng.choice(
            [premium] * 40 + [None, math.nan, math.inf, -9999.0, 1e6]
        ),
    }


def _make_csv_export(rng: random.Random, policies: Rows) -> str:
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, 0, csv.QUOTE_ALL]),
    )
    writer.writerow(CSV_HEADER)
    for policy in policies:
        fields = [
            rng.choice(["", "NA", "null"]) if value is None else value
            for value in policy.values()
        ]
        wrong_length_rows = [
            fields[:12],
            fields[:1],
            [*fields, ""],
            [*fields, "a,b", "c"],
        ]
        malformed_rows = [*wrong_length_rows, ["", *fields[1:]], [fields[0], "4.5"], []]
        writer.writerow(rng.choice(malformed_rows) if rng.random() < 0.1 else fields)
    return buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))


def _make_insurance_tables(rng: random.Random) -> dict[str, Rows]:
    policies = [_make_policy(rng, policy_id) for policy_id in range(-10, 400)]
    numeric_inputs = [
        "",
        " ",
        " 42 ",
        "+7",
        "-3",
        "31.5",
        "3.",
        ".5",
        "1e3",
        "NaN",
        "42,000",
        "\t5",
        "٤٢",
        "9" * 20,
        None,
    ]
    requests = [
        {
            **{
                name: None if value is None else str(value)
                for name, value in _make_policy(rng, request_id).items()
            },
            "health_score": None,
            "area": rng.choice([None, "Town"]),
            rng.choice(["age", "annual_income", "admin_fee"]): rng.choice(
                numeric_inputs
            ),
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
        }
        for request_id in range(150)
    ]
    param_pairs = [("a", "1"), ("a", None), ("model", "x"), (None, "y")]
    params = [None, [], [{"name": name, "value": value} for name, value in param_pairs]]
    runs = [
        {
            "run_id": f"run{run_index}",
            "experiment": ["base", "Base", "web", "failed"][run_index % 4],
            "model_name": "Linear Regression",
            "started_at": datetime(2026, 1, 20 - run_index // 8),
            "status": "FAILED" if run_index % 4 == 3 else "FINISHED",
            "params": params[run_index % 3],
        }
        for run_index in range(16)
    ]
    invalid_predictions = {0: None, 1: math.nan, 2: -1.0, 3: math.inf}
    predictions = [
        {
            "policy_id": policy_id,
            "run_id": f"run{run_index}",
            "prediction": (
                invalid_predictions.get(run_index, 1.0)
                if policy_id < 9
                else 700.0 + policy_id
            ),
        }
        for run_index in (*range(14), 99)
        for policy_id in (range(1, 2) if run_index == 99 else (*range(30), 9999))
    ]
    versions = [
        {
            "experiment": name,
            "version": version,
            "run_id": "run4",
            "model_name": "Old",
            "stage": stage,
            "created_at": _random_timestamp(rng),
        }
        for name, version, stage in (
            ("base", 2, None),
            ("base", 10, "Production"),
            ("gone", 1, "Staging"),
        )
    ]
    exports = [policies[:300], policies[300:], policies[5:9], []]
    return {
        "policies": policies + policies[20:21] * 120 + policies[:15],
        "policy_files": [
            {
                "file_id": n,
                "file_name": "e.csv",
                "content": _make_csv_export(rng, batch),
            }
            for n, batch in enumerate(exports)
        ],
        "quote_requests": requests + requests[:1] * 70,
        "model_runs": runs,
        "run_predictions": predictions + predictions[::3],
        "model_versions": versions,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name, rows in {
        **_make_warehouse_tables(rng),
        **_make_feed_tables(rng),
        **_make_insurance_tables(rng),
    }.items():
        schema = (
            to_arrow_schema(_TABLE_SCHEMAS[name]) if name in _TABLE_SCHEMAS else None
        )
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
