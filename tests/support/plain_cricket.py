"""Pure-Python reference implementation of document parsing, archive extraction and loading, for testing the Spark jobs."""

import hashlib
import io
import json
import re
import zipfile
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from functools import cache
from pathlib import PurePosixPath
from typing import Any

from scorebook import schemas
from tests.support.compare import read_table_rows

Row = dict[str, Any]


class DocumentRejectedError(Exception):
    pass


def _expect_type(value: Any, expected_type: type, nullable: bool = False) -> Any:
    if type(value) is not expected_type and not (nullable and value is None):
        raise DocumentRejectedError("shape")
    return value


def _get_optional(parent: Row, key: str, expected_type: type = str) -> Any:
    """Return a field that may be missing or null; a missing or null object defaults to an empty dict."""
    value = _expect_type(parent.get(key), expected_type, nullable=True)
    return {} if value is None and expected_type is dict else value


def _get_not_null(parent: Row, key: str, expected_type: type) -> Any:
    """Return a field, defaulting to an empty value or 0 if it is missing. An explicit null is rejected."""
    return (
        _expect_type(parent[key], expected_type) if key in parent else expected_type()
    )


def _iter_first_members(entries: list) -> Iterator[tuple[int, str, Row]]:
    for position, entry in enumerate(entries, 1):
        for key, value in list(entry.items())[:1] if type(entry) is dict else ():
            yield position, key, _expect_type(value, dict)


def _parse_ball_key(key: str) -> Row:
    key_match = re.fullmatch(r"([+-]?[0-9]+)(?:\.([+-]?[0-9]+))?", key)
    over, ball = map(int, key_match.groups("0")) if key_match else (None, None)
    return {"ball_key": key, "overs": over, "ball": ball}


def _facts(delivery: Any) -> Row:
    runs = _get_optional(_expect_type(delivery, dict), "runs", dict)
    run_components = {
        f"runs_{run_type}": _get_not_null(runs, run_type, int)
        for run_type in ("batter", "extras")
    }
    raw_wickets = delivery.get(
        "wicket"
        if json.dumps(delivery.get("wickets")) in ("null", "[]", "{}", '""')
        else "wickets"
    )
    counted_wickets = (
        [_expect_type(wicket, dict) for wicket in raw_wickets[:1]]
        if type(raw_wickets) is list
        else []
    )
    return {
        **{
            role: _get_optional(delivery, role)
            for role in ("batter", "bowler", "non_striker")
        },
        **run_components,
        "runs_total": _expect_type(
            runs["total"] if "total" in runs else sum(run_components.values()), int
        ),
        "extras_type": [*_get_optional(delivery, "extras", dict), None][0],
        "wicket_kind": (
            _get_optional(counted_wickets[0], "kind") if counted_wickets else None
        ),
        "player_out": (
            _get_optional(counted_wickets[0], "player_out") if counted_wickets else None
        ),
        "fallen": len(counted_wickets),
    }


def _iter_innings(layout: str, entries: list) -> Iterator[tuple[int, Row, list[Row]]]:
    """Yield the number, JSON object and parsed deliveries of each innings."""
    if layout == "v1":
        for inning_number, _, inning in _iter_first_members(entries):
            keyed_deliveries = _iter_first_members(
                _get_not_null(inning, "deliveries", list)
            )
            yield inning_number, inning, [
                _parse_ball_key(key) | _facts(delivery)
                for _, key, delivery in keyed_deliveries
            ]
        return
    for inning_number, inning in enumerate(entries, 1):
        raw_overs = _get_not_null(_expect_type(inning, dict), "overs", list)
        overs = [
            (_get_optional(_expect_type(over, dict), "over", int), over)
            for over in raw_overs
        ]
        yield inning_number, inning, [
            {"ball_key": None, "overs": over_number, "ball": ball_number}
            | _facts(delivery)
            for over_number, over in overs
            for ball_number, delivery in enumerate(
                _get_not_null(over, "deliveries", list), 1
            )
        ]


def _header(info: Row, path: str) -> Row:
    toss = _get_optional(info, "toss", dict)
    outcome = _get_optional(info, "outcome", dict)
    teams = dict(zip(("team1", "team2"), _get_not_null(info, "teams", list)))
    return {
        "match_id": _get_optional(info, "match_id") or PurePosixPath(path).stem,
        **{name: _get_optional(info, name) for name in ("match_type", "venue", "city")},
        "country": _get_optional(info, "country") or None,
        **{name: _get_optional(teams, name) for name in ("team1", "team2")},
        **{
            f"toss_{name}": _get_optional(toss, name) for name in ("winner", "decision")
        },
        **{name: _get_optional(outcome, name) for name in ("winner", "result")},
        "margin": None,
    }


def _parse_match_date(info: Row) -> date | None:
    match info.get("dates"):
        case str(text) | [str(text), *_]:
            try:
                return date(
                    *map(
                        int,
                        re.fullmatch(r"(\d{4})(-?)(\d\d)\2(\d\d)", text[:10]).group(
                            1, 3, 4
                        ),
                    )
                )
            except (AttributeError, ValueError):
                raise DocumentRejectedError("date") from None
    return None


def _tables(document: Row, layout: str, path: str) -> Row:
    info = _get_not_null(document, "info", dict)
    header, innings, deliveries = _header(info, path), [], []
    for inning_number, inning, inning_deliveries in _iter_innings(
        layout, _get_optional(document, "innings", list) or []
    ):
        batting_team = _get_optional(inning, "team")
        bowling_team = {header["team1"]: header["team2"]}.get(
            batting_team, header["team1"]
        )
        common_fields = dict(
            match_id=header["match_id"],
            inning_number=inning_number,
            batting_team=batting_team,
            bowling_team=bowling_team,
        )
        last_over, last_ball = (
            [
                0,
                *[
                    delivery[name]
                    for delivery in inning_deliveries
                    if delivery[name] is not None
                ],
            ][-1]
            for name in ("overs", "ball")
        )
        overs = Decimal(f"{last_over + last_ball / 6:.2f}")
        runs = sum(delivery["runs_total"] for delivery in inning_deliveries)
        wickets = sum(delivery["fallen"] for delivery in inning_deliveries)
        innings.append(
            common_fields
            | {
                "runs": runs,
                "wickets": wickets,
                "overs": overs,
                "delivery_rows": len(inning_deliveries),
            }
        )
        deliveries += [
            common_fields | delivery | {"seq": seq}
            for seq, delivery in enumerate(inning_deliveries, 1)
        ]
    header["match_date"] = _parse_match_date(info)
    for row in (header, *innings, *deliveries):
        string_fields = {
            name: value
            for name, value in row.items()
            if type(value) is str and name != "ball_key"
        }
        if any(
            len(value) > schemas.text_limit(name)
            for name, value in string_fields.items()
        ):
            raise DocumentRejectedError("length")
    int_values = [
        value
        for row in (*innings, *deliveries)
        for value in row.values()
        if type(value) is int
    ]
    if any(value not in range(-(2**31), 2**31) for value in int_values):
        raise DocumentRejectedError("range")
    if any(
        len(row["overs"].as_tuple().digits)
        > schemas.INNINGS["overs"].dataType.precision
        for row in innings
    ):
        raise DocumentRejectedError("range")
    return header | {
        "innings": innings,
        "deliveries": deliveries,
        "innings_rows": len(innings),
        "delivery_rows": len(deliveries),
        "total_runs": sum(row["runs"] for row in innings),
    }


def parse_document(content: bytes, path: str) -> Row:
    """Return the document's layout and rejection ``reason``, plus header fields, innings and deliveries if it is None."""
    unreadable = {"layout": "unreadable", "innings_entries": None}
    try:
        document = _expect_type(json.loads(content.decode(), parse_constant=int), dict)
    except UnicodeDecodeError:
        return unreadable | {"reason": "encoding"}
    except (ValueError, DocumentRejectedError):
        return unreadable | {"reason": "json"}
    match document.get("innings"):
        case [{"team": _, "overs": _}, *rest]:
            layout_info = {"layout": "v2", "innings_entries": 1 + len(rest)}
        case [_, *rest]:
            layout_info = {"layout": "v1", "innings_entries": 1 + len(rest)}
        case _:
            layout_info = {"layout": "none", "innings_entries": 0}
    try:
        return (
            layout_info
            | {"reason": None}
            | _tables(document, layout_info["layout"], path)
        )
    except DocumentRejectedError as error:
        return layout_info | {"reason": str(error)}


@cache
def files(data_dir: str) -> list[Row]:
    """Return the parsed match files in load order, deduplicated by ``file_id``."""
    files_by_id = {
        row["file_id"]: row for row in read_table_rows(data_dir, "match_files")
    }
    sorted_files = sorted(
        files_by_id.values(), key=lambda row: (row["published_at"], row["file_id"])
    )
    return [row | parse_document(row["content"], row["path"]) for row in sorted_files]


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [
            entry
            for entry in archive.infolist()
            if re.search(r"(?i)\.json\Z", entry.filename)
        ]
        return {entry.filename: archive.read(entry) for entry in entries}
    except zipfile.BadZipFile:
        return None


@cache
def members(data_dir: str, sample_size: int | None = None) -> list[Row]:
    """Return the parsed JSON members of the readable archives, in load order."""
    sorted_archives = sorted(
        read_table_rows(data_dir, "match_archives"),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    )
    return [
        archive
        | {
            "member": name,
            "n_bytes": len(data),
            "sha256": hashlib.sha256(data).hexdigest(),
        }
        | parse_document(data, name)
        for archive in sorted_archives
        for name, data in sorted((unzip(archive["content"]) or {}).items())[
            :sample_size
        ]
    ]


def accepted(documents: list[Row]) -> list[Row]:
    return [doc for doc in documents if doc["reason"] is None]


def get_latest_accepted_documents(documents: list[Row]) -> dict[str, Row]:
    """Return the latest accepted document for each match, in load order."""
    latest_by_match = {doc["match_id"]: doc for doc in accepted(documents)}
    return {
        doc["match_id"]: doc
        for doc in accepted(documents)
        if latest_by_match[doc["match_id"]] is doc
    }


def compute_merged_rows(data_dir: str, table: str) -> tuple[list[Row], list[Row]]:
    """Return the retained and appended rows of ``innings`` or ``deliveries`` after merging the match files."""
    existing_rows = read_table_rows(data_dir, table)
    latest_by_match = get_latest_accepted_documents(files(data_dir))
    new_rows = [row for document in latest_by_match.values() for row in document[table]]
    first_id = max((row["id"] for row in existing_rows), default=0) + 1
    retained_rows = [
        row for row in existing_rows if row["match_id"] not in latest_by_match
    ]
    return retained_rows, [
        row | {"id": new_id} for new_id, row in enumerate(new_rows, first_id)
    ]
