"""Per-row compression of binary columns before a shuffle, since the shuffle codec compresses short texts poorly."""

import numpy as np
import pyarrow as pa
import zstandard


def compress_rows(rows: pa.Array, min_bytes: int) -> pa.Array:
    """Compress each row of at least ``min_bytes``, keeping the original unless compression makes it smaller."""
    compress = zstandard.ZstdCompressor(level=3).compress
    encoded_rows = [
        min(row, compress(row), key=len) if len(row) >= min_bytes else row
        for row in rows.to_pylist()
    ]
    return pa.array(encoded_rows, pa.binary())


def decompress_rows(
    rows: pa.Array | pa.ChunkedArray, original_sizes: np.ndarray
) -> np.ndarray:
    """Decompress the output of :func:`compress_rows` into one concatenated byte array, given the original sizes."""
    decompress = zstandard.ZstdDecompressor().decompress
    decoded_rows = (
        row if len(row) == size else decompress(row)
        for row, size in zip(rows.to_pylist(), original_sizes.tolist())
    )
    return np.frombuffer(b"".join(decoded_rows), np.uint8)
