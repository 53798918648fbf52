"""Queries that load, merge, audit and export the four warehouse tables. Input tables are never modified."""

from contextlib import nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from scorebook import schemas
from scorebook.cricket import (
    buckets,
    catalog,
    compaction,
    loading,
    merging,
    players,
    repair,
    reports,
)
from scorebook.cricket.exploration import format_summary
from scorebook.cricket.publishing import (
    to_report_lines,
    load_and_publish,
    publish_reports,
    read_report_lines,
)
from scorebook.operators.matching import Matching
from scorebook.plans.inputs import (
    read_parsed_files,
    read_warehouse_tables,
    read_unpacked_archives,
)
from scorebook.session import new_scratch_path
from scorebook.sources.store import BATCH_NO, Store
from scorebook.sources.tables import read_table, staged, write_table


def _write_output_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    return write_table(
        df, f"{output or new_scratch_path(df.sparkSession, name)}/{name}.parquet"
    )


def _split_document_batches(
    spark: SparkSession, data_dir: str, n_batches: int
) -> dict[str, DataFrame]:
    documents_df = read_table(spark, data_dir, "match_files")
    batch_index = pmod(xxhash64("file_id"), n_batches)
    return {
        f"part-{index + 1}-of-{n_batches}": documents_df.filter(batch_index == index)
        for index in range(n_batches)
    }


def archives_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all archives, publish the reports and dashboard datasets, and summarise each format."""
    warehouse = load_and_publish(
        read_unpacked_archives(spark, data_dir),
        output or new_scratch_path(spark, "workflow"),
    )
    return format_summary(
        warehouse.table("deliveries"), warehouse.table("match_headers")
    )


def warehouse_bucketed_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "cricket_by_match",
    n_buckets: int | None = None,
) -> DataFrame:
    """Publish matches, innings and deliveries bucketed by match, and return each match's bucket and row counts."""
    output = output or new_scratch_path(spark, "buckets")
    buckets.publish_bucketed_tables(
        read_warehouse_tables(spark, data_dir), database, output, n_buckets
    )
    return buckets.summarise_bucketed_tables(spark, database)


def warehouse_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "cricket",
) -> DataFrame:
    """Publish the warehouse tables to a catalog database and profile them from a separate session."""
    output = output or new_scratch_path(spark, "catalog")
    catalog.publish_to_catalog(read_warehouse_tables(spark, data_dir), database, output)
    profile_df = catalog.profile_published_tables(spark.newSession(), database)
    return spark.createDataFrame(profile_df.toArrow(), profile_df.schema)


def warehouse_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a repaired copy of the warehouse tables that passes the audit, and report the outcome for each match."""
    tables = read_warehouse_tables(spark, data_dir)
    return repair.build_repair_report(
        tables,
        repair.repair_warehouse(tables, output or new_scratch_path(spark, "repaired")),
    )


def teams_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new team names from the documents into the teams table and write the result."""
    merged_df = merging.merge_teams(
        read_table(spark, data_dir, "teams"), read_parsed_files(spark, data_dir)
    )
    return _write_output_table(merged_df, output, "teams")


def matches_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each match's header from its latest document and write the result."""
    merged_df = merging.merge_headers(
        read_table(spark, data_dir, "match_headers"), read_parsed_files(spark, data_dir)
    )
    return _write_output_table(merged_df, output, "match_headers")


def match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff between the stored match headers and the latest documents."""
    return merging.diff_headers(
        read_table(spark, data_dir, "match_headers"), read_parsed_files(spark, data_dir)
    )


def innings_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge in the latest documents' innings, replacing existing rows for the same matches, and write the result."""
    existing_df = read_table(spark, data_dir, "innings")
    with staged(
        read_parsed_files(spark, data_dir).drop("balls"), "parsed-documents"
    ) as parsed_df:
        return _write_output_table(
            merging.merge_innings(
                existing_df, parsed_df, merging.get_max_id(existing_df)
            ),
            output,
            "innings",
        )


def deliveries_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deliveries table merged with the latest documents, and return the appended rows."""
    existing_df = read_table(spark, data_dir, "deliveries")
    max_id = merging.get_max_id(existing_df)
    with staged(read_parsed_files(spark, data_dir), "parsed-documents") as parsed_df:
        merged_df = _write_output_table(
            merging.merge_deliveries(existing_df, parsed_df, max_id),
            output,
            "deliveries",
        )
    return merged_df.filter(col("id") > max_id)


def player_totals_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update batter totals from the loaded matches and return the totals that changed.

    The totals are initialised from the stored deliveries unless they already exist in ``output``.
    """
    store = Store(spark, output or new_scratch_path(spark, "batter-totals"))
    if not store.has_table(players.BATTER_TOTALS):
        players.save_batter_totals(store, read_table(spark, data_dir, "deliveries"))
    before_df = store.read(players.BATTER_TOTALS)
    with staged(read_parsed_files(spark, data_dir), "parsed-documents") as parsed_df:
        after_df = players.update_batter_totals(store, parsed_df)
    return players.diff_batter_totals(before_df, after_df)
