"""SHA-256 digests of values that are stored in chunks because they may be too large for a single row."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

_BATCH_ROWS = 10_000


def digest_chunks(chunks: DataFrame, key: str, separator: bytes = b"") -> DataFrame:
    """Return ``n_bytes`` and the hex ``sha256`` of each ``key``'s ``content``, concatenated in ``chunk_no`` order.

    SHA-256 is sequential, so all chunks of a value are streamed through one task, which holds only one batch in memory
    at a time.
    """
    schema = chunks.select(key).schema.add("n_bytes", "long").add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key].to_pylist(), batch["content"])
        )
        for key_value, key_chunks in groupby(rows, itemgetter(0)):
            digest, n_bytes = hashlib.sha256(), 0
            for index, (_, content) in enumerate(key_chunks):
                digest.update(data := separator * (index > 0) + content.as_py())
                n_bytes += len(data)
            yield {key: key_value, "n_bytes": n_bytes, "sha256": digest.hexdigest()}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned_df = chunks.select(
        key, "chunk_no", col("content").cast("binary")
    ).repartition(key)
    return partitioned_df.sortWithinPartitions(key, "chunk_no").mapInArrow(
        digest_partition, schema
    )
