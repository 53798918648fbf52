"""Tests for player identity resolution, transfers and lineup changes. All names and teams are fictional."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations
from unicodedata import normalize

import regex

from scorebook import cli, schemas
from scorebook.cricket.lineups import MAX_GAP_DAYS, PLACEHOLDER_NAMES, Lineups
from scorebook.operators.frames import create_small_df
from scorebook.plans.analytics import queries
from scorebook.sources.store import Store
from tests.support.compare import assert_rows, collect_rows, read_table_rows


def fold(text):
    stripped = regex.sub(r"[\p{Mn}'’]", "", normalize("NFD", text or "")).lower()
    return regex.sub(r"[\s\p{Z}\p{Pd}.]+", " ", stripped).strip()


def get_normalized_player_names(sheet):
    return set(map(fold, sheet["players"] or ())) - {"", *PLACEHOLDER_NAMES}


def load_sheets_by_date(data_dir):
    sheets = {
        row["sheet_id"]: row for row in read_table_rows(data_dir, "team_sheets")
    }.values()
    valid_sheets = [
        sheet for sheet in sheets if sheet["match_date"] and fold(sheet["team"])
    ]
    return sorted(
        valid_sheets, key=lambda sheet: (sheet["match_date"], sheet["sheet_id"])
    )


def test_resolves_identities_and_transfers_for_synthetic_careers(spark, as_if_large):
    careers = {
        "spelt variously": [
            ("J O'Neil", "Reds", 1),
            ("J O'Neil", "Reds", None),
            ("j  onéil ", "REDS", 2),
        ],
        "journeyman": [("K Ray", f"Club {n}", n) for n in range(6)]
        + [("K Ray", None, 3)],
        "at one team": [("A Khan", "Reds", 0), ("A Khan", "Reds", 9)],
        "moving meanwhile": [("A Khan", "Blues", 2), ("A Khan", "Greens", 4)],
        "the elder": [("B Hall", "Reds", 0)],
        "the younger": [("B Hall", "Blues", 4)],
        "on one side": [("C Roy", "Reds", 5)],
        "on the other": [("C Roy", "Blues", 5)],
        "after either": [("C Roy", "Greens", 6)],
        "of no known team": [("D Fox", " ", 1)],
        None: [
            ("A Khan", None, 3),
            ("A. N. Other", "Reds", 1),
            ("A N Other", "Blues", 2),
        ],
    }

    def to_match_date(year_offset):
        return (
            None
            if year_offset is None
            else date(2010, 1, 1) + timedelta(365 * year_offset)
        )

    appearances = [
        (person, *entry) for person, entries in careers.items() for entry in entries
    ]
    sheets = [
        {
            "sheet_id": n,
            "team": team,
            "match_date": to_match_date(year_offset),
            "players": [None, name, " "],
        }
        for n, (_, name, team, year_offset) in enumerate(appearances)
    ]
    empty_sheets = [{"sheet_id": -1}, {"sheet_id": -2, "players": []}]
    lineups = Lineups(
        create_small_df(spark, sheets + sheets[2:5] + empty_sheets, schemas.TEAM_SHEETS)
    )

    resolved = lineups.identities().collect()
    assert sorted((row.sheet_id, row.place) for row in resolved) == [
        (n, 2) for n in range(len(appearances))
    ]
    identities = {
        (appearances[row.sheet_id][0], row.player_id, row.player) for row in resolved
    }
    assert len(identities) == len({row.player_id for row in resolved}) == len(careers)
    assert all(
        player == (person and careers[person][0][0]) for person, _, player in identities
    )
    assert sorted(lineups.transfers().drop("player_id").collect()) == [
        ("A Khan", "Blues", "Greens", to_match_date(2), to_match_date(4), 1),
        *[
            (
                "K Ray",
                f"Club {n}",
                f"Club {n + 1}",
                to_match_date(n),
                to_match_date(n + 1),
                0,
            )
            for n in range(5)
        ],
    ]


def test_transfers_match_brute_force_reference(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    match_dates = defaultdict(lambda: defaultdict(list))
    expected = []
    for sheet in load_sheets_by_date(data_dir):
        for name in get_normalized_player_names(sheet):
            match_dates[name][fold(sheet["team"])].append(sheet["match_date"])
    for name, dates_by_team in match_dates.items():
        for from_team, to_team in permutations(dates_by_team, 2):
            left_on, joined_on = dates_by_team[from_team][-1], dates_by_team[to_team][0]
            teams_left = [
                team
                for team, dates in dates_by_team.items()
                if left_on <= dates[-1] < joined_on
            ]
            teams_joined = [
                team
                for team, dates in dates_by_team.items()
                if left_on < dates[0] <= joined_on
            ]
            if (teams_left, teams_joined) == ([from_team], [to_team]) and (
                joined_on - left_on
            ).days <= MAX_GAP_DAYS:
                n_concurrent_teams = sum(
                    dates[0] <= left_on < dates[-1] for dates in dates_by_team.values()
                )
                expected.append(
                    (name, from_team, to_team, left_on, joined_on, n_concurrent_teams)
                )
    transfers = queries.player_transfers(spark, data_dir).drop("player_id").collect()
    assert expected and sorted(
        (*map(fold, row[:3]), *row[3:]) for row in transfers
    ) == sorted(expected)


def test_identities_cover_all_names_with_one_team_per_player_per_day(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    resolved = collect_rows(queries.lineup_identities(spark, data_dir))
    expected = {
        (sheet["sheet_id"], position, name)
        for sheet in read_table_rows(data_dir, "team_sheets")
        for position, name in enumerate(sheet["players"] or (), 1)
        if fold(name)
    }
    assert sorted(
        (row["sheet_id"], row["place"], row["name"]) for row in resolved
    ) == sorted(expected)
    valid_rows = [
        row for row in resolved if fold(row["team"]) and not row["is_placeholder"]
    ]
    assert all(
        row["player_id"] and fold(row["player"]) == fold(row["name"])
        for row in valid_rows
    )
    appearances = {
        (row["player_id"], row["match_date"], fold(row["team"]))
        for row in valid_rows
        if row["match_date"]
    }
    assert max(Counter(appearance[:2] for appearance in appearances).values()) == 1


def test_lineup_changes_match_sequential_reference(spark, data_root, as_if_large):
    data_dir = str(data_root / "sf0.01")
    history = defaultdict(lambda: [set()])
    expected = []
    for sheet in load_sheets_by_date(data_dir):
        lineup = get_normalized_player_names(sheet)
        prior_lineups = history[fold(sheet["team"])]
        prev = prior_lineups[-1]
        seen = set().union(*prior_lineups)
        groups = {
            "n_players": lineup,
            "n_kept": lineup & prev,
            "n_debuts": lineup - seen,
            "n_dropped": prev - lineup,
        }
        groups |= {"n_recalled": lineup & (seen - prev), "sheet_no": prior_lineups}
        expected.append(sheet | {name: len(group) for name, group in groups.items()})
        prior_lineups.append(lineup)
    assert_rows(queries.lineup_changes(spark, data_dir), expected)


def test_sheets_command_overwrites_all_tables_and_handles_empty_input(spark, tmp_path):
    sheets = [
        {
            "sheet_id": n,
            "team": f"Club {n}",
            "match_date": date(2020, n, 1),
            "players": ["Ash"],
        }
        for n in (1, 2)
    ]
    for rows, expected_counts in ((sheets, [2, 1, 2]), ([], [0, 0, 0])):
        create_small_df(spark, rows, schemas.TEAM_SHEETS).write.parquet(
            path := f"{tmp_path}/sheets-{len(rows)}"
        )
        cli.main(["sheets", path, f"{tmp_path}/out"])
        store = Store(spark, f"{tmp_path}/out")
        assert [
            store.read(name).count() for name in ("identities", "transfers", "changes")
        ] == expected_counts
