"""Tests that the document and archive queries match the pure-Python reference implementation on the same feeds."""

from collections import Counter

import pytest

from scorebook import schemas
from scorebook.plans.ingest import queries as ingest
from scorebook.plans.warehouse import queries as warehouse
from tests.support import plain_cricket as plain
from tests.support.compare import assert_rows, read_table_rows


def children(documents, table):
    return [
        row | {"file_id": doc["file_id"]}
        for doc in plain.accepted(documents)
        for row in doc[table]
    ]


def test_archive_sample(spark, data_dir):
    assert_rows(ingest.archive_sample(spark, data_dir), plain.members(data_dir, 4))


def test_raw_landing_keeps_latest_member_per_basename(spark, data_dir, tmp_path):
    latest_by_basename = {
        member["member"].rpartition("/")[2]: member
        for member in plain.members(data_dir)
    }
    expected = [
        member | {"file_name": name} for name, member in latest_by_basename.items()
    ]
    for _ in range(2):
        assert_rows(ingest.raw_landing_sink(spark, data_dir, str(tmp_path)), expected)


def test_match_json_scan(spark, data_dir):
    null_defaults = dict.fromkeys(["match_id", "innings_rows", "delivery_rows"])
    expected = [
        null_defaults | doc | {"n_bytes": len(doc["content"])}
        for doc in plain.files(data_dir)
    ]
    assert_rows(ingest.match_json_scan(spark, data_dir).drop("detail"), expected)


def test_quarantine_preserves_content_of_rejected_files(spark, data_dir, tmp_path):
    rejected_docs = [doc for doc in plain.files(data_dir) if doc["reason"]]
    assert_rows(
        ingest.ingest_quarantine(spark, data_dir, str(tmp_path)).drop("detail"),
        rejected_docs,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("file_id", "content"),
        rejected_docs,
    )


def test_match_header(spark, data_dir):
    assert_rows(
        ingest.match_header(spark, data_dir), plain.accepted(plain.files(data_dir))
    )


@pytest.mark.parametrize(
    "layout, query", [("v1", ingest.flatten_v1), ("v2", ingest.flatten_v2)]
)
def test_flatten(spark, data_dir, layout, query):
    documents = [doc for doc in plain.files(data_dir) if doc["layout"] == layout]
    assert_rows(query(spark, data_dir), children(documents, "deliveries"))


def test_deliveries_build(spark, data_dir):
    assert_rows(
        ingest.deliveries_build(spark, data_dir),
        children(plain.files(data_dir), "deliveries"),
    )


def test_innings_totals(spark, data_dir):
    assert_rows(
        ingest.innings_totals(spark, data_dir),
        children(plain.files(data_dir), "innings"),
    )


def test_load_report(spark, data_dir):
    def build_expected_row(match_format):
        documents = [
            doc
            for doc in plain.files(data_dir)
            if match_format in (None, doc["match_format"])
        ]
        accepted_docs = plain.accepted(documents)
        return {
            "match_format": match_format,
            "attempted": len(documents),
            "rejected": len(documents) - len(accepted_docs),
            "accepted": len(accepted_docs),
            "distinct_matches": len(plain.get_latest_accepted_documents(accepted_docs)),
            **{
                name: sum(doc[name] for doc in accepted_docs)
                for name in ("innings_rows", "delivery_rows")
            },
        }

    formats = {None, *[doc["match_format"] for doc in plain.files(data_dir)]}
    assert_rows(ingest.load_report(spark, data_dir), map(build_expected_row, formats))


def test_teams_upsert(spark, data_dir):
    existing_teams = {row["team_name"] for row in read_table_rows(data_dir, "teams")}
    incoming_teams = {
        doc[column]
        for doc in plain.accepted(plain.files(data_dir))
        for column in schemas.HEADER_TEAM_COLUMNS
    }
    expected = [
        {"team_name": name, "is_new": name not in existing_teams}
        for name in existing_teams | (incoming_teams - {None, ""})
    ]
    assert_rows(warehouse.teams_upsert(spark, data_dir), expected)


def test_matches_replace_and_corrections_preview(spark, data_dir):
    existing_by_match = {
        row["match_id"]: row for row in read_table_rows(data_dir, "match_headers")
    }
    latest_by_match = plain.get_latest_accepted_documents(plain.files(data_dir))
    merged = {key: row | {"action": "kept"} for key, row in existing_by_match.items()}
    merged |= {
        key: row | {"action": "replaced" if key in existing_by_match else "inserted"}
        for key, row in latest_by_match.items()
    }
    assert_rows(warehouse.matches_replace(spark, data_dir), merged.values())

    def cast_to_string(value):
        return None if value is None else str(value)

    changes = [
        {
            "match_id": key,
            "column_name": name,
            "old_value": cast_to_string(old_value),
            "new_value": cast_to_string(latest_by_match[key][name]),
        }
        for key in existing_by_match.keys() & latest_by_match.keys()
        for name, old_value in existing_by_match[key].items()
        if old_value != latest_by_match[key][name]
    ]
    assert_rows(warehouse.match_corrections(spark, data_dir), changes)


def test_innings_append(spark, data_dir):
    retained_rows, appended_rows = plain.compute_merged_rows(data_dir, "innings")
    assert_rows(
        warehouse.innings_append(spark, data_dir), retained_rows + appended_rows
    )


def test_deliveries_append(spark, data_dir, tmp_path, as_if_large):
    retained_rows, appended_rows = plain.compute_merged_rows(data_dir, "deliveries")
    assert_rows(
        warehouse.deliveries_append(spark, data_dir, str(tmp_path)), appended_rows
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/deliveries.parquet"),
        retained_rows + appended_rows,
    )


def test_incremental_totals_match_full_recompute(spark, data_dir, tmp_path):
    retained_rows, appended_rows = plain.compute_merged_rows(data_dir, "deliveries")
    totals = {}
    for state, deliveries in (
        ("old", read_table_rows(data_dir, "deliveries")),
        ("new", retained_rows + appended_rows),
    ):
        for delivery in deliveries:
            increments = {f"{state}_balls": 1, f"{state}_runs": delivery["runs_batter"]}
            totals.setdefault(delivery["batter"], Counter()).update(increments)
    changed_totals = [
        {
            "batter": batter,
            **{
                name: sums[name]
                for name in ("old_balls", "new_balls", "old_runs", "new_runs")
            },
        }
        for batter, sums in totals.items()
        if batter is not None
        and (sums["old_balls"], sums["old_runs"])
        != (sums["new_balls"], sums["new_runs"])
    ]
    assert_rows(
        warehouse.player_totals_incremental(spark, data_dir, str(tmp_path)),
        changed_totals,
    )
    assert warehouse.player_totals_incremental(spark, data_dir, str(tmp_path)).isEmpty()
