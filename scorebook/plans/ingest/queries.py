"""Queries that land, validate and flatten the ``match_archives`` and ``match_files`` feeds."""

from pyspark.sql import DataFrame, SparkSession

from scorebook import schemas
from scorebook.cricket import landing, rows
from scorebook.cricket.loading import DEFAULT_SAMPLE_SIZE
from scorebook.plans.inputs import read_parsed_files, read_unpacked_archives
from scorebook.session import new_scratch_path
from scorebook.sources import archives
from scorebook.sources.store import Store
from scorebook.sources.tables import write_table


def archive_sample(
    spark: SparkSession, data_dir: str, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``sample_size`` JSON members of each archive by name, with their sizes and hashes."""
    sample_df = archives.members(read_unpacked_archives(spark, data_dir, sample_size))
    return sample_df.select("archive_id", "member", "match_format", "n_bytes", "sha256")


def raw_landing_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    chunk_bytes: int = archives.LANDED_CONTENT_BYTES,
) -> DataFrame:
    """Write each archive member to the raw store under its base name and return the store's file listing."""
    store = Store(spark, output or new_scratch_path(spark, "raw"))
    landing.land_files(
        store, read_unpacked_archives(spark, data_dir, max_content_bytes=chunk_bytes)
    )
    lineage_cols = ("match_format", "archive_id", "member")
    return landing.checksum_landed_files(store).select(
        "file_name", *lineage_cols, "n_bytes", "sha256"
    )


def match_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return each document's layout, match and row counts, or its rejection reason."""
    return rows.build_outcome_rows(
        read_parsed_files(spark, data_dir), "file_id", "path", "match_format", "layout"
    )


def ingest_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine documents that cannot be loaded, including their raw content, and return the rejection reasons."""
    output = output or new_scratch_path(spark, "quarantine")
    rejects_df = rows.build_reject_rows(
        read_parsed_files(spark, data_dir), "file_id", "path"
    )
    return write_table(rejects_df, f"{output}/rejects").drop("content")


def match_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed match header row per accepted document."""
    return rows.header_rows(read_parsed_files(spark, data_dir), "file_id")


def _get_deliveries_for_layout(
    spark: SparkSession, data_dir: str, layout: str, *position_cols: str
) -> DataFrame:
    deliveries_df = rows.delivery_rows(
        read_parsed_files(spark, data_dir, layout), "file_id"
    )
    return deliveries_df.select(
        "file_id",
        "inning_number",
        "seq",
        *position_cols,
        "batting_team",
        "batter",
        "bowler",
    )


def flatten_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted v2 (current layout) documents into deliveries with over and ball numbers."""
    return _get_deliveries_for_layout(spark, data_dir, "v2", "overs", "ball")


def flatten_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted v1 (legacy layout) documents into deliveries with ball keys and over and ball numbers."""
    return _get_deliveries_for_layout(
        spark, data_dir, "v1", "ball_key", "overs", "ball"
    )


def deliveries_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ball-by-ball rows for all accepted documents in either layout."""
    deliveries_df = rows.delivery_rows(read_parsed_files(spark, data_dir), "file_id")
    _, match_id, inning_number, *fact_cols = schemas.DELIVERIES.names
    return deliveries_df.select("file_id", match_id, inning_number, "seq", *fact_cols)


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs, wickets and overs for each innings in the accepted documents."""
    return rows.innings_rows(read_parsed_files(spark, data_dir), "file_id").drop(
        "row_no"
    )


def load_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one outcome row per document and return the per-format and overall totals."""
    output = output or new_scratch_path(spark, "load-report")
    return rows.summarise_outcomes(
        write_table(match_json_scan(spark, data_dir), f"{output}/documents")
    )
