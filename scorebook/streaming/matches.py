"""Streaming ingestion of match archives and match documents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length
from pyspark.sql.streaming import DataStreamWriter

from scorebook.cricket.documents import parse_documents
from scorebook.cricket.loading import load_documents
from scorebook.cricket.warehouse import Warehouse
from scorebook.sources import archives
from scorebook.sources.store import Store
from scorebook.sources.tables import staged
from scorebook.streaming.feeds import deduplicate_stream, store_sink

RAW_MEMBERS = "raw_members"
ARCHIVES = "archives"
DAILY_REPORT = "daily_report"


def land_archives(
    feed: DataFrame, output: str, chunk_bytes: int = archives.LANDED_CONTENT_BYTES
) -> DataStreamWriter:
    """Append each new archive's members to ``raw_members``, and the archive with any error to ``archives``.

    A member is stored as one row with ``chunk_no`` 0 or, if larger than ``chunk_bytes``, as chunks numbered from 1.
    """
    store = Store(feed.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with staged(
            archives.unpack_archives(batch_df, max_content_bytes=chunk_bytes),
            "unpacked",
        ) as unpacked:
            tables = {
                RAW_MEMBERS: archives.select_chunks(unpacked),
                ARCHIVES: archives.get_archive_outcomes(unpacked),
            }
            store.begin(batch_name).write_all(tables).commit()

    return store_sink(feed.dropDuplicates(["archive_id"]), store, write_batch)


def read_landed_archives(store: Store) -> DataFrame:
    """Summarize each archive processed by :func:`land_archives`: readability, and stored member and byte counts."""
    raw_members = store.read(
        RAW_MEMBERS, "archive_id BIGINT, chunk_no INT, content BINARY"
    )
    member_stats = raw_members.groupBy("archive_id").agg(
        count_if(col("chunk_no") <= 1).alias("n_members"),
        F.sum(octet_length("content")).alias("n_bytes"),
    )
    outcomes = store.read(
        ARCHIVES, "archive_id BIGINT, match_format STRING, error STRING"
    )
    statuses = outcomes.select(
        "archive_id", "match_format", col("error").isNull().alias("readable")
    )
    return statuses.join(member_stats, "archive_id", "left").fillna(
        0, ["n_members", "n_bytes"]
    )


def load_matches(feed: DataFrame, output: str) -> DataStreamWriter:
    """Merge each micro-batch of documents into the warehouse at ``output``.

    The warehouse tracks which versions it has loaded, so the stream needs no state or watermark, and
    late-arriving documents are always processed.
    """
    warehouse = Warehouse(feed.sparkSession, output)
    return store_sink(feed, warehouse.store, partial(load_documents, warehouse))


def report_daily_loads(feed: DataFrame, output: str) -> DataStreamWriter:
    """Maintain ``daily_report``: document, reject, byte and delivery counts per publication day and format.

    Late documents count toward their publication day. The state is one id per document and one row per day and
    format. Documents are parsed first, across all cores, so only their metrics pass through deduplication.
    """
    report_columns = (
        "published_at",
        "match_format",
        "reason",
        "n_bytes",
        "delivery_rows",
    )
    parsed = parse_documents(
        feed.repartition(feed.sparkSession.sparkContext.defaultParallelism)
    )
    counts = (
        deduplicate_stream(parsed.select("file_id", *report_columns), ["file_id"])
        .groupBy(
            col("published_at").cast("date").alias("published_day"), "match_format"
        )
        .agg(
            count("*").alias("attempted"),
            count("reason").alias("rejected"),
            F.sum("n_bytes").alias("n_bytes"),
            coalesce(F.sum("delivery_rows"), lit(0)).alias("delivery_rows"),
        )
    )
    store = Store(feed.sparkSession, output)

    def overwrite_report(report: DataFrame, batch_name: str) -> None:
        store.begin(batch_name).write_all({DAILY_REPORT: report}, replace=True).commit()

    return store_sink(counts, store, overwrite_report, mode="complete")


def read_daily_loads(store: Store) -> DataFrame:
    """Read the latest report committed by :func:`report_daily_loads`."""
    columns = "attempted BIGINT, rejected BIGINT, n_bytes BIGINT, delivery_rows BIGINT"
    return store.read(
        DAILY_REPORT, f"published_day DATE, match_format STRING, {columns}"
    )
