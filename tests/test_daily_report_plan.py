"""Tests that the daily report does not send raw document content to Python workers."""

from scorebook import schemas
from scorebook.streaming import feeds, matches


def test_deduplication_receives_only_summary_columns(spark, tmp_path, monkeypatch):
    captured_columns = []
    original_thin_repeats = feeds.thin_repeats
    monkeypatch.setattr(
        feeds,
        "thin_repeats",
        lambda df, keys: captured_columns.extend(df.columns)
        or original_thin_repeats(df, keys),
    )
    matches.report_daily_loads(
        feeds.read_feed(spark, str(tmp_path), schemas.MATCH_FILES), f"{tmp_path}/report"
    )
    assert captured_columns == [
        "file_id",
        "published_at",
        "match_format",
        "reason",
        "n_bytes",
        "delivery_rows",
    ]
