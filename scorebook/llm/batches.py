"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# Bit masks that select the first 0 to 8 bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)

SLICE_BYTES = 1 << 20


class WorkerLocalModel(Generic[Built]):
    """Broadcasts bounded-size model data and lazily builds an object from it once per Python worker."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *model: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"model": model})

    def get(self) -> Built:
        """Return this worker's cached instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["model"])
        return cache["built"]


class PieceCache:
    """Per-worker cache from strings to packed 32-bit token IDs. It is cleared when it would exceed ``max_bytes``.

    Strings and their IDs are interleaved in one buffer. Each hash table slot points to the last string inserted there,
    and hits are verified by string comparison. Empty slots point to the empty string, which has no IDs.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 20 << 20
    ):
        self._encode, self._n_rows = encode, 2
        self._contents = np.zeros(max_bytes, np.uint8)
        self._offsets = np.zeros(max_bytes // 12 + 3, np.int32)
        self._slots = np.zeros(max_bytes // 8 + 1, np.int32)

    def lookup(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of each piece, encoding only the distinct cache misses."""
        dict_array = pc.dictionary_encode(pieces)
        strings, (data, offsets) = dict_array.dictionary.cast(
            pa.binary()
        ), unpack_column(dict_array.dictionary)
        slots = hash_ranges(data, offsets[:-1], np.diff(offsets)) % np.uint64(
            len(self._slots)
        )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._contents)]
        rows = self._slots[slots]
        cached = pa.Array.from_buffers(pa.binary(), self._n_rows, buffers)
        misses = np.flatnonzero(pc.not_equal(cached.take(rows), strings))
        encoded = self._encode(dict_array.dictionary.take(misses))
        token_ids = pa.concat_arrays([cached.take(rows + 1), encoded])
        positions = np.arange(len(strings))
        positions[misses] = len(strings) + np.arange(len(misses))
        self._remember(slots[misses], strings.take(misses), encoded)
        return token_ids.cast(pa.large_binary()).take(
            positions[dict_array.indices.to_numpy()]
        )

    def _remember(
        self, slots: np.ndarray, strings: pa.Array, token_ids: pa.Array
    ) -> None:
        interleaved_indices = np.arange(2 * len(slots)).reshape(2, -1).T.ravel()
        data, offsets = unpack_column(
            pa.concat_arrays([strings, token_ids]).take(interleaved_indices)
        )
        next_row = self._n_rows
        used_bytes = int(self._offsets[self._n_rows])
        if used_bytes + len(data) > len(self._contents) or next_row + len(
            offsets
        ) > len(self._offsets):
            self._slots[:], self._n_rows = 0, 2
            return
        self._contents[used_bytes : used_bytes + len(data)] = data
        self._offsets[next_row : next_row + len(offsets)] = used_bytes + offsets
        self._slots[slots], self._n_rows = next_row + 2 * np.arange(
            len(slots)
        ), next_row + 2 * len(slots)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that memory use scales with ``max_bytes`` or the longest text."""
    for batch in batches:
        _, offsets = unpack_column(batch[column])
        for start, end in iter_bounded_ranges(offsets, max_bytes):
            yield batch.slice(start, end - start)


def iter_bounded_ranges(
    offsets: np.ndarray, max_span: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that span at most ``max_span`` in ``offsets``, or hold one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_span, "right")) - 1,
        )
        yield start, end
        start = end


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: Any = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and zero-based row offsets of a string or binary column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_binary()).combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    is_large_type = column.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large_type else np.int32)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def pack_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat ``values`` and row ``offsets``."""
    offsets_buffer = (
        pa.array(np.asarray(offsets, np.int64) * values.itemsize)
        .cast(pa.int32())
        .buffers()[1]
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_in_sorted(
    sorted_hashes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_hashes``, and their positions in that array."""
    low_bits_mask = (1 << 22) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[sorted_hashes & low_bits_mask] = True
    candidates = np.flatnonzero(prefilter[queries & low_bits_mask])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, queries[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == queries[candidates]
    return candidates[is_match], positions[is_match]


def eight_byte_view(
    data: np.ndarray, dtype: str = "<u8", padding: int = 8
) -> np.ndarray:
    """Return a sliding window view of the zero-padded data, where element i is the 8-byte word at offset i."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values in ``mask``, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range from its full contents and length."""
    words = eight_byte_view(data)
    long_ranges = np.flatnonzero(sizes > 8)
    hashes = splitmix64_mix(
        words[starts] & BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    n_tail_words = (sizes[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_tail_words)
    byte_offsets = 8 * expand_ranges(np.ones_like(n_tail_words), n_tail_words)
    tail_words = (
        words[starts[range_ids] + byte_offsets]
        & BYTE_PREFIX_MASKS[np.minimum(sizes[range_ids] - byte_offsets, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        splitmix64_mix(splitmix64_mix(tail_words) + byte_offsets.astype(np.uint64)),
        lengths_to_offsets(n_tail_words)[:-1],
    )
    return splitmix64_mix(hashes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
