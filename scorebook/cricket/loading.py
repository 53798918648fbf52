"""Load match documents and archives into a warehouse.

Each load is one atomic batch. Previously loaded documents are skipped, and an older version never
overwrites a newer one, so loads are idempotent and can be split or run in any order.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from scorebook.cricket import merging, rows
from scorebook.cricket.documents import parse_documents
from scorebook.cricket.merging import LOAD_ORDER
from scorebook.cricket.warehouse import (
    LOAD_LOG,
    RAW_DOCUMENTS,
    REJECTS,
    VERSIONS,
    Warehouse,
)
from scorebook.operators.frames import repartition_if_underparallelized
from scorebook.operators.keyed import deduplicate_by_key
from scorebook.operators.matching import Matching
from scorebook.session import run_concurrently, new_scratch_path
from scorebook.sources import files
from scorebook.sources.archives import unpack_archive_folder, drop_chunk_rows
from scorebook.sources.store import Batch
from scorebook.sources.tables import staged, write_table

log = logging.getLogger(__name__)

# Number of documents read from each archive in a sample load.
DEFAULT_SAMPLE_SIZE = 4

# Maps document key columns to their archive equivalents.
ARCHIVE_MEMBER_COLUMN_MAP = {"file_id": "archive_id", "path": "member"}


class LoadStopped(Exception):
    """Raised when a load is stopped mid-batch. The uncommitted batch is not visible to readers."""


@dataclass(frozen=True)
class LoadSummary:
    """Load metrics for one batch. ``attempted`` counts all new documents, including ``rejected`` ones.

    The summary is returned to the caller, logged, and stored in the batch's commit marker.
    """

    attempted: int
    rejected: int
    stored_matches: int
    replaced_matches: int
    innings_rows: int
    delivery_rows: int


def _filter_new_documents(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    if not warehouse.store.has_table(LOAD_LOG):
        return documents
    return documents.join(warehouse.table(LOAD_LOG), list(LOAD_ORDER), "left_anti")


def _summarise_batch(parsed: DataFrame, versions: DataFrame) -> LoadSummary:
    documents = parsed.select(*LOAD_ORDER, "reason").join(
        versions, list(LOAD_ORDER), "left"
    )
    totals = documents.agg(
        count("*").alias("attempted"),
        count("reason").alias("rejected"),
        count("match_id").alias("stored_matches"),
        count_if("replaced").alias("replaced_matches"),
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("innings_rows", "delivery_rows")
        ],
    )
    return LoadSummary(**totals.first().asDict())


def _fingerprint_documents(documents: DataFrame) -> str:
    """Return an order-independent fingerprint of the documents, using every column except ``content``."""
    row_hash = xxhash64(
        to_json(struct(*documents.drop("content").columns)), *LOAD_ORDER
    )
    return "{}:{}".format(
        *documents.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    )


@contextmanager
def _stage_parsed_documents(
    warehouse: Warehouse, documents: DataFrame
) -> Iterator[DataFrame]:
    """Parse new documents into a staging table. If the batch is stopped, keep it for a restart with the same input."""
    spark, store = warehouse.spark, warehouse.store
    marker_path = f"{store.root}/_stopped/{store.n_batches + 1:08d}.json"
    marker = (
        files.read_json(spark, marker_path)
        if files.exists(spark, marker_path)
        else None
    )
    if (
        marker
        and files.exists(spark, f"{marker['folder']}/_SUCCESS")
        and marker["documents"] == _fingerprint_documents(documents)
    ):
        yield spark.read.parquet(marker["folder"])
        return
    new_documents = _filter_new_documents(
        warehouse, deduplicate_by_key(documents, LOAD_ORDER)
    )
    staging_path = new_scratch_path(spark, "parsed-documents")
    keep_staging = False
    try:
        yield write_table(
            parse_documents(repartition_if_underparallelized(new_documents, documents)),
            staging_path,
        )
    except LoadStopped:
        if not marker:
            files.create_json(
                spark,
                marker_path,
                {
                    "folder": staging_path,
                    "documents": _fingerprint_documents(documents),
                },
            )
            keep_staging = True
        raise
    finally:
        if not keep_staging:
            files.remove_own_folder(spark, staging_path)


def _store(
    warehouse: Warehouse,
    batch: Batch,
    staging: AbstractContextManager[DataFrame],
    should_stop: Callable[[], bool] | None = None,
) -> LoadSummary:
    """Write the parsed documents from ``staging`` to all tables and commit the batch."""
    store = warehouse.store
    matching = warehouse.matching
    last_innings_id = store.fact("last_innings_id", 0)
    last_delivery_id = store.fact("last_delivery_id", 0)
    with staging as parsed:
        newer_versions = merging.filter_newer_versions(
            merging.get_latest_versions(parsed, matching),
            warehouse.table(VERSIONS),
            matching,
        )
        versions = merging.allocate_id_ranges(
            newer_versions, last_innings_id, last_delivery_id
        )
        latest_documents = merging.join_id_ranges(parsed, versions)
        batch.write_all(
            {
                "teams": merging.new_teams(parsed, warehouse.table("teams"), matching),
                "match_headers": rows.header_rows(latest_documents),
                VERSIONS: versions.select("match_id", *LOAD_ORDER, "replaced"),
                LOAD_LOG: rows.build_outcome_rows(parsed, *LOAD_ORDER, "match_format"),
                REJECTS: rows.build_reject_rows(parsed, *LOAD_ORDER, "match_format"),
            }
        )
        if should_stop and should_stop():
            raise LoadStopped(
                f"stopped before the innings and deliveries of batch {store.n_batches + 1}"
            )
        *_, summary = run_concurrently(
            warehouse.spark,
            lambda: batch.write(
                "deliveries", merging.build_delivery_rows(latest_documents)
            ),
            lambda: batch.write(
                "innings", merging.build_innings_rows(latest_documents)
            ),
            lambda: _summarise_batch(parsed, versions),
        )
    batch.commit(
        last_innings_id=last_innings_id + summary.innings_rows,
        last_delivery_id=last_delivery_id + summary.delivery_rows,
        replaced_matches=store.fact("replaced_matches", 0) + summary.replaced_matches,
        summary=asdict(summary),
        matching=matching,
    )
    log.info("batch %d of %s: %s", store.n_batches, store.root, summary)
    return summary


def load_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    name: str | None = None,
    should_stop: Callable[[], bool] | None = None,
) -> LoadSummary:
    """Load documents with the ``schemas.MATCH_FILES`` schema as one batch, recorded under ``name``.

    ``should_stop`` is called after the headers are written and before the expensive deliveries write.
    If it returns true, the batch is aborted with :class:`LoadStopped`. A restart can reuse the parsed documents.
    """
    return _store(
        warehouse,
        warehouse.store.begin(name),
        _stage_parsed_documents(warehouse, documents),
        should_stop,
    )


def load_batches(
    warehouse: Warehouse,
    batches: Mapping[str, DataFrame],
    should_stop: Callable[[], bool] | None = None,
) -> dict[str, LoadSummary]:
    """Load named batches of documents sequentially, skipping those already committed."""
    return {
        name: load_documents(warehouse, documents, name, should_stop)
        for name, documents in batches.items()
        if not warehouse.store.has_batch(name)
    }


def load_unpacked(warehouse: Warehouse, unpacked: DataFrame) -> LoadSummary:
    """Load unpacked archives as one batch, persisting each member's raw bytes before parsing.

    A member's ``file_id`` is its archive's id, and its ``published_at`` is the archive's fetch time.
    An unreadable archive is recorded as one rejected document with an empty path. A member too large to parse is
    rejected with reason ``size``.
    """
    is_unreadable = col("error").isNotNull()
    documents = (
        drop_chunk_rows(unpacked)
        .filter(col("member").isNotNull() | is_unreadable)
        .select(
            col("fetched_at").alias("published_at"),
            col("archive_id").alias("file_id"),
            coalesce("member", lit("")).alias("path"),
            "match_format",
            "content",
            "error",
        )
    )
    batch = warehouse.store.begin()
    raw = batch.write(RAW_DOCUMENTS, _filter_new_documents(warehouse, documents))
    reason = when(col("path") == "", "archive").otherwise("size")
    failures = (
        raw.filter(is_unreadable)
        .withColumnRenamed("error", "detail")
        .withColumn("reason", reason)
    )
    parsed = parse_documents(
        repartition_if_underparallelized(raw.filter(~is_unreadable).drop("error"))
    )
    return _store(
        warehouse,
        batch,
        staged(
            parsed.unionByName(failures, allowMissingColumns=True), "parsed-documents"
        ),
    )


def load_archive_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    sample_size: int | None = None,
    matching: Matching | None = None,
) -> Warehouse:
    """Load the ZIP files under ``folder`` into the warehouse at ``output``, and create its SQL views."""
    warehouse = Warehouse(spark, output, matching)
    load_unpacked(warehouse, unpack_archive_folder(spark, folder, sample_size))
    warehouse.create_views()
    return warehouse


def get_member_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the load outcome of each archive member submitted to the warehouse."""
    outcomes = warehouse.document_outcomes().withColumnsRenamed(
        {**ARCHIVE_MEMBER_COLUMN_MAP, "delivery_runs": "total_runs"}
    )
    return outcomes.select(
        "archive_id",
        "member",
        "status",
        "reason",
        "match_id",
        "innings_rows",
        "delivery_rows",
        "total_runs",
    )
