"""Unpack JSON match documents from ZIP archives.

The output has one row per archive, with a null ``member``, and one row per JSON member, with its ``n_bytes``,
``sha256`` and ``content``. Unpacking is all-or-nothing: an incomplete ZIP, or one with a corrupt JSON member,
produces only the archive row, with ``error`` set. Member rows have ``chunk_no`` 0. A member larger than
``max_content_bytes`` has an ``error`` instead of content, and its bytes follow in chunk rows numbered from 1.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, struct

from scorebook.sources import unzip
from scorebook.sources.folders import expand_rows, read_archive_folder
from scorebook.sources.tables import materialize_to_scratch

# Pickle the worker module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

SPLIT_BYTES = 32 << 20
# Parsing needs each document in a single value. Landing does not, so it uses a lower limit to keep rows small.
MAX_CONTENT_BYTES = 1 << 30
LANDED_CONTENT_BYTES = 4 << 20

_ARCHIVE_FIELD = (
    "archive STRUCT<archive_id BIGINT, match_format STRING, fetched_at TIMESTAMP_NTZ>"
)
_UNPACKED_SCHEMA = f"{_ARCHIVE_FIELD}, member STRING, n_bytes BIGINT, sha256 STRING, chunk_no INT, content BINARY, error STRING"
_ENTRY_SCHEMA = f"member STRING, wanted BOOLEAN, {', '.join(f'{name} BIGINT' for name in unzip.ENTRY_FIELDS)}"
_SPLIT_SCHEMA = f"{_ARCHIVE_FIELD}, location STRING, entries ARRAY<STRUCT<{_ENTRY_SCHEMA}>>, error STRING"


def _archive_struct() -> Column:
    return struct("archive_id", "match_format", "fetched_at").alias("archive")


def unpack_archives(
    archives: DataFrame,
    sample_size: int | None = None,
    max_content_bytes: int = MAX_CONTENT_BYTES,
) -> DataFrame:
    """Unpack archives stored in a ``content`` column, optionally only the first ``sample_size`` members by name."""
    if sample_size is not None and sample_size < 0:
        raise ValueError(f"sample_size must not be negative, but is {sample_size}")
    unpack = partial(unzip.unpack_whole, first=sample_size, max_bytes=max_content_bytes)
    return _flatten_archive_struct(
        expand_rows(
            archives.select(_archive_struct(), "content"), unpack, _UNPACKED_SCHEMA
        )
    )


def unpack_archive_folder(
    spark: SparkSession,
    folder: str,
    sample_size: int | None = None,
    split_bytes: int = SPLIT_BYTES,
    max_content_bytes: int = MAX_CONTENT_BYTES,
) -> DataFrame:
    """Unpack the ZIP files under a folder.

    For a file larger than ``split_bytes``, the central directory is read once and the members are distributed
    across tasks, so archive size does not drive memory use or limit parallelism. The members are decompressed
    once into a scratch table, and archives with a corrupt split are then filtered out.
    """
    archives = read_archive_folder(spark, folder, split_bytes)
    large_archives = archives.filter(col("length") > split_bytes)
    unpacked = unpack_archives(
        archives.filter(col("length") <= split_bytes), sample_size, max_content_bytes
    )
    n_splits = large_archives.agg(F.sum(ceil(col("length") / split_bytes))).first()[0]
    if not n_splits:
        return unpacked

    list_entries = partial(
        unzip.list_entries, first=sample_size, split_bytes=split_bytes
    )
    splits = expand_rows(
        large_archives.select(_archive_struct(), "location"),
        list_entries,
        _SPLIT_SCHEMA,
    ).repartition(n_splits)
    decompressed = expand_rows(
        splits,
        partial(unzip.unpack_part, max_bytes=max_content_bytes),
        _UNPACKED_SCHEMA,
    )
    materialized = materialize_to_scratch(
        _flatten_archive_struct(decompressed), "archive-members"
    )
    archive_errors = (
        get_archive_outcomes(materialized)
        .groupBy("archive_id")
        .agg(F.min("error").alias("error"))
    )
    outcomes = _flatten_archive_struct(large_archives.select(_archive_struct())).join(
        archive_errors, "archive_id", "left"
    )
    valid_members = materialized.join(archive_errors, "archive_id", "left_anti")
    return unpacked.unionByName(valid_members).unionByName(
        outcomes, allowMissingColumns=True
    )


def _flatten_archive_struct(df: DataFrame) -> DataFrame:
    return df.select("archive.*", "*").drop("archive")


def drop_chunk_rows(unpacked: DataFrame) -> DataFrame:
    """Drop the chunk rows, leaving one row per archive and one per member."""
    return unpacked.filter(coalesce("chunk_no", lit(0)) == 0)


def members(unpacked: DataFrame) -> DataFrame:
    """Return one row per JSON member. Chunked members have null ``content``."""
    return unpacked.filter(col("chunk_no") == 0).drop("chunk_no", "error")


def select_chunks(unpacked: DataFrame) -> DataFrame:
    """Return all rows with ``content``. Concatenating a member's chunks in ``chunk_no`` order gives its full content."""
    return unpacked.filter(col("content").isNotNull()).drop("error")


def get_archive_outcomes(unpacked: DataFrame) -> DataFrame:
    """Return one row per archive, with ``error`` set if it is unreadable."""
    return unpacked.filter(col("member").isNull()).select(
        "archive_id", "match_format", "fetched_at", "error"
    )
