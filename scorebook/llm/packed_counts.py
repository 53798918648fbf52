"""Sum counts by a string key, for billions of keys of which most occur only once.

With one Spark row per key, partial aggregation fills the executor heaps with hash tables while barely reducing the
data. Instead, each batch is shuffled as one compressed row per hash bucket, and tasks sum each bucket with NumPy.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scorebook.llm.batches import (
    hash_ranges,
    lengths_to_offsets,
    pack_column,
    run_offsets,
    unpack_column,
)
from scorebook.llm.compressed_rows import compress_rows, decompress_rows

BatchCounter = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_PACKED_SCHEMA = "bucket long, n_keys long, keys binary, sizes binary, counts binary"
_MAX_PENDING_KEYS = 1 << 20
_MIN_COMPRESS_BYTES = 128


def sum_by_key(
    df: DataFrame,
    count_fn: BatchCounter,
    n_buckets: int,
    min_count: int,
    always_prefix: str,
) -> DataFrame:
    """Apply ``count_fn`` to ``df`` and sum ``count`` by ``key``. Keys must be distinct within each batch it yields.

    Keys with a total below ``min_count`` are dropped, unless they start with ``always_prefix``. Task memory scales with
    the number of distinct keys in one bucket, regardless of how often a key occurs.
    """

    def count_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_by_bucket(counts, n_buckets)
            for counts in count_fn(batches)
            if len(counts)
        )

    def sum_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pa.array([], pa.binary())
        totals = np.zeros(0, np.int64)
        pending = []
        n_pending = 0
        for batch in batches:
            if n_pending > _MAX_PENDING_KEYS:
                (keys, totals), pending, n_pending = (
                    _merge_packed_counts(keys, totals, pending),
                    [],
                    0,
                )
            pending.append(batch)
            n_pending += pc.sum(batch["n_keys"]).as_py()
        keys, totals = _merge_packed_counts(keys, totals, pending)
        keep_mask = pc.or_(totals >= min_count, pc.starts_with(keys, always_prefix))
        yield pa.record_batch({"key": keys.view(pa.string()), "count": totals}).filter(
            keep_mask
        )

    return (
        df.mapInArrow(count_and_pack, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_bucket, "key string, count long")
    )


def _pack_by_bucket(counts: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    data, offsets = unpack_column(counts["key"])
    buckets = (
        hash_ranges(data, offsets[:-1], np.diff(offsets)) % np.uint64(n_buckets)
    ).view(np.int64)
    order = np.argsort(buckets)
    (data, offsets), bounds = unpack_column(counts["key"].take(order)), run_offsets(
        buckets[order]
    )
    columns = {
        "keys": pack_column(data, offsets[bounds]),
        "sizes": pack_column(np.diff(offsets).astype(np.int32), bounds),
        "counts": pack_column(
            counts["count"].cast(pa.int32()).to_numpy()[order], bounds
        ),
    }
    compressed = {
        name: compress_rows(rows, _MIN_COMPRESS_BYTES) for name, rows in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[bounds[:-1]]], "n_keys": np.diff(bounds), **compressed}
    )


def _merge_packed_counts(
    keys: pa.Array, totals: np.ndarray, packed_batches: list[pa.RecordBatch]
) -> tuple[pa.Array, np.ndarray]:
    table = pa.Table.from_batches(packed_batches)
    n_keys = table["n_keys"].to_numpy()
    sizes, counts = (
        decompress_rows(table[name], 4 * n_keys).view(np.int32)
        for name in ("sizes", "counts")
    )
    offsets = lengths_to_offsets(sizes)
    incoming_keys = pack_column(
        decompress_rows(table["keys"], np.diff(offsets[lengths_to_offsets(n_keys)])),
        offsets,
    )
    encoded = pc.dictionary_encode(pa.concat_arrays([keys, incoming_keys]))
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), np.append(totals, counts))
    return encoded.dictionary, sums
