"""Streaming results match batch results regardless of micro-batch boundaries or crash recovery."""

import hashlib
from collections import Counter, defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest

from scorebook import schemas
from scorebook.sources.store import Batch, Store
from scorebook.sources.tables import read_table
from scorebook.streaming import deliveries, matches
from scorebook.streaming.feeds import run_available_now, read_feed
from tests.support import plain_cricket as plain
from tests.support.compare import assert_matches_sql, assert_rows, read_table_rows


@pytest.fixture(params=["before its commit", "after its commit"])
def stream(request, spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table in three micro-batches, crashing in the second and then restarting."""
    original_commit = Batch.commit

    def crash_in_second_batch(batch, **metadata):
        is_second_batch = Store(spark, f"{tmp_path}/out").n_batches == 1
        if not is_second_batch or request.param == "after its commit":
            original_commit(batch, **metadata)
        if is_second_batch:
            monkeypatch.undo()
            raise RuntimeError("simulated crash")

    def run_with_restart(table_name, schema, job):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        (tmp_path / "in").mkdir()
        for part in range(3):
            pq.write_table(table[part::3], tmp_path / f"in/{part}.parquet")
        monkeypatch.setattr(Batch, "commit", crash_in_second_batch)
        with pytest.raises(Exception, match="simulated crash"):
            run_available_now(
                job(
                    read_feed(spark, f"{tmp_path}/in", schema, files_per_batch=1),
                    f"{tmp_path}/out",
                )
            )
        run_available_now(
            job(
                read_feed(spark, f"{tmp_path}/in", schema, files_per_batch=1),
                f"{tmp_path}/out",
            )
        )
        store = Store(spark, f"{tmp_path}/out")
        assert store.n_batches == 3
        return store

    return run_with_restart


def test_ingests_archives_exactly_once_and_chunks_large_members(stream, odd_dir):
    store = stream(
        "match_archives",
        schemas.MATCH_ARCHIVES,
        partial(matches.land_archives, chunk_bytes=500),
    )
    raw_members_df = store.read(matches.RAW_MEMBERS)
    assert_rows(
        raw_members_df.filter("chunk_no <= 1").drop("chunk_no", "content"),
        plain.members(odd_dir),
    )
    contents = defaultdict(bytes)
    for row in raw_members_df.orderBy("chunk_no").collect():
        assert len(row.content) <= 500
        contents[row.archive_id, row.member, row.sha256] += row.content
    assert all(
        hashlib.sha256(data).hexdigest() == key[2] for key, data in contents.items()
    )
    assert max(map(len, contents.values())) > 1000
    expected = [
        {
            **archive,
            "readable": members is not None,
            "n_members": len(members or {}),
            "n_bytes": sum(map(len, (members or {}).values())),
        }
        for archive in read_table_rows(odd_dir, "match_archives")
        for members in [plain.unzip(archive["content"])]
    ]
    assert_rows(matches.read_landed_archives(store), expected)


def test_daily_load_report_matches_reference(stream, odd_dir):
    daily_metrics = {}
    for document in plain.files(odd_dir):
        counts = daily_metrics.setdefault(
            (document["published_at"].date(), document["match_format"]),
            Counter(rejected=0),
        )
        counts.update(attempted=1, rejected=bool(document["reason"]))
        counts.update(
            n_bytes=len(document["content"]),
            delivery_rows=document.get("delivery_rows", 0),
        )
    expected = [
        {"published_day": day, "match_format": match_format, **metrics}
        for (day, match_format), metrics in daily_metrics.items()
    ]
    assert_rows(
        matches.read_daily_loads(
            stream("match_files", schemas.MATCH_FILES, matches.report_daily_loads)
        ),
        expected,
    )


def test_format_kpis_match_batch_sql(stream, spark, odd_dir):
    headers_df = read_table(spark, odd_dir, "match_headers")
    store = stream(
        "deliveries",
        schemas.DELIVERIES,
        lambda stream_df, output_dir: deliveries.track_format_kpis(
            stream_df, headers_df, output_dir
        ),
    )
    sql = """
        SELECT match_type, count(*) AS balls, sum(runs_total)::BIGINT AS total_runs,
               count(wicket_kind) AS total_wickets,
               count(*) FILTER (runs_batter = 6) AS total_sixes, count(*) FILTER (runs_batter = 4) AS total_fours
        FROM deliveries LEFT JOIN match_headers USING (match_id) GROUP BY ALL"""
    assert_matches_sql(deliveries.format_kpis(store), sql, odd_dir)


def test_batter_totals_match_batch_sql(stream, odd_dir):
    store = stream(
        "deliveries",
        schemas.DELIVERIES,
        partial(deliveries.track_batter_totals, rewrite_every=2),
    )
    sql = """
        SELECT batter, count(*) AS balls, sum(runs_batter)::BIGINT AS total_runs,
               count(*) FILTER (runs_batter = 4) AS fours, count(*) FILTER (runs_batter = 6) AS sixes,
               count(DISTINCT match_id) AS matches_played
        FROM deliveries GROUP BY ALL"""
    assert_matches_sql(deliveries.batter_totals(store), sql, odd_dir)
