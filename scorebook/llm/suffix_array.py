"""Suffix array construction for a single block of bytes, using two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np

from scorebook.llm.batches import eight_byte_view, lengths_to_offsets, run_offsets


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the remaining
    L-type suffixes is induced from them.
    """
    if not len(data):
        return np.empty(0, np.int64)
    is_s_type = _classify_s_type_suffixes(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``limit``."""
    words = eight_byte_view(data, padding=limit + 8)
    lcp = np.full(max(len(suffixes) - 1, 0), limit)
    pending = np.arange(len(lcp))
    for offset in range(0, limit, 8):
        xor = words[suffixes[pending] + offset] ^ words[suffixes[pending + 1] + offset]
        is_mismatch = xor != 0
        diff_bits = xor[is_mismatch]
        lcp[pending[is_mismatch]] = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.int64)
        pending = pending[~is_mismatch]
    return np.minimum(
        lcp, np.minimum(len(data) - np.maximum(suffixes[:-1], suffixes[1:]), limit)
    )


def _classify_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the S-type suffixes.

    A run of equal bytes is classified by the byte that follows it. The trailing empty suffix sorts first.
    """
    offsets = run_offsets(data)
    run_values = data[offsets[:-1]]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], False), np.diff(offsets)
    )


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort by the first eight bytes, then break ties with 64-bit keys that pack a group id and the next bytes."""
    words = eight_byte_view(data, ">u8", padding=depth + 8)
    tied = np.arange(len(suffixes))
    keys = words[suffixes].astype(np.uint64)
    sorted_depth = 8
    while True:
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        group_sizes = np.diff(run_offsets(keys[order]))
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        group_sizes = group_sizes[group_sizes > 1]
        group_ids = np.repeat(np.arange(len(group_sizes), dtype=np.uint64), group_sizes)
        if sorted_depth >= depth or not len(tied):
            break
        data_bits = 8 * ((64 - len(group_sizes).bit_length()) // 8)
        keys = (group_ids << np.uint64(data_bits)) | (
            words[suffixes[tied] + sorted_depth] >> np.uint64(64 - data_bits)
        )
        sorted_depth += data_bits // 8
    # Zero padding makes a short suffix tie with a longer one that continues with zeros; the shorter must sort first.
    suffixes[tied] = suffixes[tied[np.lexsort((-suffixes[tied], group_ids))]]
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Scan the buckets in order, inserting each suffix's L-type predecessor into the next free slot of its own bucket.

    L-type suffixes come first within a bucket, so each one is placed before the scan reaches it.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_offsets = lengths_to_offsets(np.bincount(data[sorted_s_suffixes], minlength=256))
    suffixes = np.empty(len(data), np.int64)
    next_free = bucket_offsets[:-1].copy()
    has_l_predecessor = np.append(False, ~is_s_type)

    def place_predecessors(scanned_suffixes: np.ndarray) -> None:
        predecessors = scanned_suffixes[has_l_predecessor[scanned_suffixes]] - 1
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        slots = np.repeat(
            next_free - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(len(predecessors))
        suffixes[slots] = predecessors[np.argsort(first_bytes, kind="stable")]
        next_free[:] += counts

    place_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < (filled_end := next_free[byte]):
            place_predecessors(suffixes[cursor:filled_end])
            cursor = filled_end
        suffixes[cursor : bucket_offsets[byte + 1]] = sorted_s_suffixes[
            s_offsets[byte] : s_offsets[byte + 1]
        ]
        place_predecessors(suffixes[cursor : bucket_offsets[byte + 1]])
    return suffixes
