"""Landing layer: persist an inventory and the raw bytes of archive members before any parsing.

Bytes are stored in the same chunks they were unpacked in, so members of any size are stored in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct

from scorebook.functions.text import base_name
from scorebook.operators.digests import digest_chunks
from scorebook.operators.frames import broadcast_if_small
from scorebook.operators.keyed import latest_per_key
from scorebook.sources import archives
from scorebook.sources.store import Store
from scorebook.sources.tables import staged, write_table

_RAW_FILES = "raw_files"
_RAW_CHUNKS = "raw_chunks"
_ARRIVAL_ORDER = ["fetched_at", "archive_id", "member"]


def write_inventory(unpacked: DataFrame, output: str) -> DataFrame:
    """Record each member's size and hash, and report unreadable archives.

    Writes ``<output>/inventory`` and ``<output>/unreadable_archives``, and returns the members.
    """
    inventory = write_table(
        archives.drop_chunk_rows(unpacked).drop("content"), f"{output}/inventory"
    )
    unreadable = archives.get_archive_outcomes(inventory).filter(
        col("error").isNotNull()
    )
    write_table(unreadable, f"{output}/unreadable_archives")
    return archives.members(inventory)


def land_files(store: Store, unpacked: DataFrame) -> None:
    """Upsert each member's bytes by base name, unless the store already has the same or a newer version.

    Members are selected by name and timestamp only, without reading or shuffling their content.
    """
    with staged(unpacked, "unpacked") as staged_df:
        members = (
            archives.members(staged_df)
            .select(base_name(col("member")).alias("file_name"), "*")
            .drop("content")
        )
        latest = latest_per_key(members, ["file_name"], _ARRIVAL_ORDER)
        if store.has_table(_RAW_FILES):
            existing = (
                store.read(_RAW_FILES)
                .groupBy("file_name")
                .agg(F.max(struct(*_ARRIVAL_ORDER)).alias("held"))
            )
            is_newer = col("held").isNull() | (struct(*_ARRIVAL_ORDER) > col("held"))
            latest = (
                latest.join(existing, "file_name", "left").filter(is_newer).drop("held")
            )
        batch = store.begin()
        written_keys = broadcast_if_small(
            batch.write(_RAW_FILES, latest).select(_ARRIVAL_ORDER)
        )
        batch.write(
            _RAW_CHUNKS,
            archives.select_chunks(staged_df)
            .select(*_ARRIVAL_ORDER, "chunk_no", "content")
            .join(written_keys, _ARRIVAL_ORDER),
        )
        batch.commit(landings=store.fact("landings", 0) + 1)


def list_landed_files(store: Store) -> DataFrame:
    """Return each ``file_name`` with the archive member metadata recorded when its latest version was landed."""
    landed = store.read(_RAW_FILES)
    return (
        landed
        if store.fact("landings") == 1
        else latest_per_key(landed, ["file_name"], _ARRIVAL_ORDER)
    )


def read_landed_chunks(store: Store) -> DataFrame:
    """Read the latest ``content`` of each ``file_name`` as chunks numbered by ``chunk_no``. Chunk 0 is a whole file."""
    latest = list_landed_files(store).select("file_name", *_ARRIVAL_ORDER)
    return (
        store.read(_RAW_CHUNKS)
        .join(broadcast_if_small(latest), _ARRIVAL_ORDER)
        .drop(*_ARRIVAL_ORDER)
    )


def checksum_landed_files(store: Store) -> DataFrame:
    """Like :func:`list_landed_files`, but with ``n_bytes`` and ``sha256`` recomputed from the stored bytes."""
    chunks = read_landed_chunks(store)
    is_whole_file = col("chunk_no") == 0
    digest_columns = [
        octet_length("content").cast("long").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    ]
    multipart_digests = digest_chunks(chunks.filter(~is_whole_file), "file_name")
    digests = (
        chunks.filter(is_whole_file)
        .select("file_name", *digest_columns)
        .unionByName(multipart_digests)
    )
    return (
        list_landed_files(store)
        .drop("n_bytes", "sha256")
        .join(digests, "file_name", "left")
    )
