"""Compact a warehouse by removing the stale rows of replaced matches, and verify that visible data is unchanged."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from scorebook import schemas
from scorebook.cricket.warehouse import IS_STALE, VERSIONS, Warehouse
from scorebook.functions.nested import any_of
from scorebook.operators.frames import broadcast_if_small, union_all
from scorebook.session import checkpoint, map_concurrently
from scorebook.sources import files
from scorebook.sources.store import Store

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class StorageStats(NamedTuple):
    """A table's physical row count, file count and size in bytes, including stale rows."""

    rows: int
    files: int
    bytes: int


@dataclass(frozen=True)
class CompactionResult:
    """Storage statistics for each table before and after compaction.

    ``changed`` holds the per-match counts of differing rows and is always empty, since any difference aborts the
    compaction. ``replaced`` lists the previous snapshot's folders, which are retained for readers still using them.
    """

    store: Store
    before: dict[str, StorageStats]
    after: dict[str, StorageStats]
    changed: DataFrame
    replaced: list[str]

    def free_storage(self) -> list[str]:
        """Delete the replaced folders. Call this only after readers that started before the compaction have finished.

        A job deletes only the folders it wrote, so folders from earlier runs are returned for their owner to delete.
        """
        return self.store.free(self.replaced)


def compact_warehouse(
    spark: SparkSession, root: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite the visible rows into files of about ``target_file_bytes``, so reads need no join and open few files.

    The new tables are compared in full with the old ones and then committed atomically. Version, reject and id records
    are preserved. No files are deleted, so active readers are unaffected; call :meth:`CompactionResult.free_storage`
    separately to reclaim space.
    """
    warehouse = Warehouse.existing(spark, root)
    store = warehouse.store
    visible_tables = warehouse.tables()
    tables_to_rewrite = {
        **visible_tables,
        VERSIONS: warehouse.table(VERSIONS).withColumn("replaced", lit(False)),
    }
    replaced_folders = [
        folder for name in tables_to_rewrite for folder in store.folders(name)
    ]

    n_bytes = {
        name: _get_file_count_and_size(store, name)[1] for name in tables_to_rewrite
    }
    coalesced_tables = {
        name: df.coalesce(math.ceil(n_bytes[name] / target_file_bytes) or 1)
        for name, df in tables_to_rewrite.items()
    }
    batch = store.begin().write_all(coalesced_tables, replace=True)
    observations = {name: Observation() for name in visible_tables}
    diffs = [
        changed_rows(
            name,
            warehouse.with_stale_rows(name),
            batch.written[name],
            observations[name],
        )
        for name in visible_tables
    ]
    changed_df = checkpoint(union_all(diffs))
    if mismatch := changed_df.first():
        raise RuntimeError(
            f"compaction would change {mismatch.table_name}, so it was abandoned: {mismatch}"
        )
    stats_before = _collect_storage_stats(
        store,
        {
            name: observation.get["old_rows"]
            for name, observation in observations.items()
        },
    )
    batch.commit(replaced_matches=0)
    stats_after = _collect_storage_stats(
        store,
        {
            name: observation.get["new_rows"]
            for name, observation in observations.items()
        },
    )

    result = CompactionResult(
        store, stats_before, stats_after, changed_df, replaced_folders
    )
    log.info(
        "compacted %s from %s to %s; replaced: %s",
        root,
        result.before,
        result.after,
        result.replaced,
    )
    return result


def changed_rows(
    table_name: str,
    old_df: DataFrame,
    new_df: DataFrame,
    observation: Observation | None = None,
) -> DataFrame:
    """Count the rows per ``match_id`` that appear in only one of two versions of a table.

    The comparison is null-safe and counts duplicates. Rows are first aggregated into a 128-bit checksum per match, and
    only matches whose checksums differ are shuffled for a row-level diff. Rows of ``old_df`` flagged ``IS_STALE`` are
    not compared. The same pass records the ``old_rows`` (including stale rows) and ``new_rows`` counts in
    ``observation``.
    """
    old_sign = (
        when(col(IS_STALE), 0).otherwise(1) if IS_STALE in old_df.columns else lit(1)
    )
    signed_df = (
        old_df.withColumn("_sign", old_sign)
        .drop(IS_STALE)
        .unionByName(new_df.withColumn("_sign", lit(-1)))
    )
    match_id = (
        col("match_id") if "match_id" in old_df.columns else lit(None).cast("string")
    )
    differing_matches_df = broadcast_if_small(
        checkpoint(
            _find_differing_matches(
                signed_df, new_df.columns, match_id, observation or Observation()
            )
        )
    )
    candidates_df = signed_df.join(
        differing_matches_df, match_id.eqNullSafe(col("_match")), "left_semi"
    )
    diff_df = (
        candidates_df.groupBy(*new_df.columns)
        .agg(F.abs(F.sum("_sign")).alias("_surplus"))
        .filter("_surplus > 0")
    )
    by_match = diff_df.groupBy(
        lit(table_name).alias("table_name"), match_id.alias("match_id")
    )
    return by_match.agg(F.sum("_surplus").alias("changed_rows"))


def _find_differing_matches(
    signed_df: DataFrame, columns: list[str], match_id: Column, observation: Observation
) -> DataFrame:
    # xxhash64 skips nulls, so hash the null flags too. Sum each hash as two 32-bit halves to avoid overflow.
    hashes = {
        f"_hash_{seed}": xxhash64(lit(seed), *columns, *map(isnull, columns))
        for seed in range(2)
    }
    hash_halves = [
        half
        for name in hashes
        for half in (shiftright(name, 32), col(name).bitwiseAND(2**32 - 1))
    ]
    sign = col("_sign")
    checksum_deltas = {
        f"_sum_{i}": F.sum(sign * part) for i, part in enumerate([lit(1), *hash_halves])
    }
    row_counts = {"old_rows": count_if(sign >= 0), "new_rows": count_if(sign < 0)}
    by_match = signed_df.withColumns(hashes).groupBy(match_id.alias("_match"))
    deltas_df = by_match.agg(
        *[expr.alias(name) for name, expr in (checksum_deltas | row_counts).items()]
    )
    observed_df = deltas_df.observe(
        observation, *[coalesce(F.sum(name), lit(0)).alias(name) for name in row_counts]
    )
    return observed_df.filter(
        any_of(col(name) != 0 for name in checksum_deltas)
    ).select("_match")


def summarise_stored_matches(warehouse: Warehouse) -> DataFrame:
    """Return the physical row counts and total runs per match, including stale rows."""
    read, one = warehouse.store.read, lit(1)
    dfs = [
        read("match_headers").select("match_id", one.alias("header_rows")),
        read("innings").select("match_id", one.alias("innings_rows")),
        read("deliveries").select(
            "match_id",
            one.alias("delivery_rows"),
            col("runs_total").alias("total_runs"),
        ),
    ]
    combined_df = union_all(dfs, allow_missing=True).fillna(0)
    return combined_df.groupBy("match_id").agg(
        *[F.sum(name).alias(name) for name in combined_df.columns[1:]]
    )


def _get_file_count_and_size(store: Store, table: str) -> tuple[int, int]:
    n_files, n_bytes = zip(
        *[
            files.get_folder_usage(store.spark, folder)
            for folder in store.folders(table)
        ]
    )
    return sum(n_files), sum(n_bytes)


def _collect_storage_stats(
    store: Store, known_row_counts: Mapping[str, int]
) -> dict[str, StorageStats]:
    def get_table_stats(table: str) -> StorageStats:
        n_rows = (
            known_row_counts[table]
            if table in known_row_counts
            else store.read(table).count()
        )
        return StorageStats(n_rows, *_get_file_count_and_size(store, table))

    table_names = [*schemas.WAREHOUSE, VERSIONS]
    return dict(
        zip(table_names, map_concurrently(store.spark, get_table_stats, table_names))
    )
