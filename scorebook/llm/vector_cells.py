"""Executor-side steps of embedding deduplication: spherical k-means, cell assignment and blockwise comparison."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64_mix,
)
from scorebook.llm.components import find_component_roots

_KMEANS_ITERATIONS = 10
_MAX_PROBES = 1000
_BLOCK_ROWS = 256
# Keeps rounding error from putting a pair below the similarity threshold into a cell's core.
_CORE_MARGIN = 1e-9


class Split(NamedTuple):
    """The unit-length ``centroids`` of a cell's children.

    A vector is assigned to every child whose cosine similarity is within ``slack`` of its best match.
    """

    centroids: np.ndarray
    slack: float


def to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """L2-normalize non-zero, finite vectors of equal dimension, in double precision and without overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return _l2_normalize(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def fit_split(
    sample: np.ndarray, n_cells: int, threshold: float, recall: float
) -> Split:
    """Fit spherical k-means on randomly ordered unit vectors, returning the largest cell first.

    Centroids whose similarity reaches ``threshold`` are merged, so that a large group of near-duplicates occupies one
    cell instead of most of them.
    """
    n_probes = min(len(sample) // 4, _MAX_PROBES)
    probes = sample[:n_probes]
    train_rows = sample[n_probes:]
    centroids = train_rows[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        match_blocks = (
            (block, centroids[block] @ centroids.T >= threshold)
            for block in _iter_row_slices(len(centroids))
        )
        duplicate_masks = [
            np.tril(is_match, block.start - 1).any(axis=1)
            for block, is_match in match_blocks
        ]
        centroids = centroids[~np.concatenate(duplicate_masks)]
        nearest = np.concatenate(
            [
                (train_rows[block] @ centroids.T).argmax(axis=1)
                for block in _iter_row_slices(len(train_rows))
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, train_rows)
        centroids = _l2_normalize(
            sums[np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]]
        )
    return Split(centroids, _calibrate_slack(centroids, probes, threshold, recall))


def _calibrate_slack(
    centroids: np.ndarray, probes: np.ndarray, threshold: float, recall: float
) -> float:
    """Return the minimum slack at which a ``recall`` fraction of worst-case pairs (right at the threshold) share a cell.

    Each probe, a vector held out from fitting, is paired with a synthetic neighbour at the threshold, offset in a
    direction in which the data vary. A slack equal to the pair's Euclidean distance guarantees full recall.
    """
    if recall >= 1 or not len(probes):
        return math.sqrt(2 - 2 * threshold) + _CORE_MARGIN
    required_slacks = []
    for shift in (1, 3, 5):
        directions = np.roll(probes, shift, axis=0) - np.roll(probes, shift + 1, axis=0)
        directions = _l2_normalize(
            directions - probes * (directions * probes).sum(axis=1, keepdims=True)
        )
        cosines = (
            np.stack(
                [probes, threshold * probes + math.sqrt(1 - threshold**2) * directions]
            )
            @ centroids.T
        )
        required_slacks.append(
            (cosines.max(axis=2, keepdims=True) - cosines).max(axis=0).min(axis=1)
        )
    return float(np.quantile(required_slacks, recall)) + _CORE_MARGIN


def place(rows: pa.Table, split: Split, threshold: float) -> Iterator[pa.Table]:
    """Assign the rows of one cell to its child cells, emitting one replica per assignment.

    ``earlier`` lists the preceding cells that also contain the vector. ``is_core`` marks replicas within half the
    threshold angle of their centroid, so any two core replicas in a cell are guaranteed to match.
    """
    parent_hash = splitmix64_mix(rows["cell"][:1].to_numpy().view(np.uint64))
    child_ids = splitmix64_mix(
        parent_hash + np.arange(len(split.centroids), dtype=np.uint64)
    ).view(np.int64)
    for block in _iter_row_slices(len(rows), 4 * _BLOCK_ROWS):
        batch = rows[block]
        cosines = to_unit_vectors(batch["vector"]) @ split.centroids.T
        row_idx, child_idx = np.nonzero(
            cosines >= cosines.max(axis=1, keepdims=True) - split.slack
        )
        replicas = batch.take(row_idx)
        first_replica_idx = np.searchsorted(row_idx, row_idx)

        n_inherited = pc.list_value_length(replicas["earlier"]).to_numpy()
        n_siblings = np.arange(len(row_idx)) - first_replica_idx
        sibling_ids = child_ids[child_idx[expand_ranges(first_replica_idx, n_siblings)]]
        earlier_cells = np.append(
            pc.list_flatten(replicas["earlier"]).to_numpy(), sibling_ids
        )
        offsets = lengths_to_offsets(n_inherited + n_siblings).astype(np.int32)
        replica_order = np.argsort(
            np.append(
                offsets_to_segment_ids(lengths_to_offsets(n_inherited)),
                offsets_to_segment_ids(lengths_to_offsets(n_siblings)),
            ),
            kind="stable",
        )
        yield pa.table(
            {
                "vec_id": replicas["vec_id"],
                "vector": replicas["vector"],
                "cell": child_ids[child_idx],
                "earlier": pa.ListArray.from_arrays(
                    offsets, earlier_cells[replica_order]
                ),
                "is_core": cosines[row_idx, child_idx]
                >= math.sqrt((1 + threshold) / 2) + _CORE_MARGIN,
            }
        )


def compare_blocks(
    rows: pa.Table, n_left: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's match count and the lowest row index in its connected component.

    The first ``n_left`` rows are compared with the remaining rows, or with each other if none remain. Pairs that share
    an earlier cell are skipped because they are counted there.
    """
    unit_vectors = to_unit_vectors(rows["vector"])
    n_matches = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    earlier_cells = pc.list_flatten(rows["earlier"]).to_numpy()
    row_idx = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(rows["earlier"]).to_numpy())
    )
    for block in _iter_row_slices(n_left):
        start = block.start if n_left == len(rows) else n_left
        is_match = np.triu(
            unit_vectors[block] @ unit_vectors[start:].T >= threshold,
            block.start + 1 - start,
        )
        left = np.flatnonzero(is_match.any(axis=1))
        right = np.flatnonzero(is_match.any(axis=0))
        if not len(left):
            continue
        is_match = is_match[np.ix_(left, right)]
        left = left + block.start
        right = right + start

        cells = np.unique(earlier_cells[np.isin(row_idx, left)])
        is_relevant = np.isin(earlier_cells, cells)
        membership = np.zeros((len(rows), len(cells)), np.float32)
        membership[
            row_idx[is_relevant], np.searchsorted(cells, earlier_cells[is_relevant])
        ] = 1
        is_match &= membership[left] @ membership[right].T == 0

        n_matches[left] += is_match.sum(axis=1)
        n_matches[right] += is_match.sum(axis=0)
        src, dst = np.nonzero(is_match & (roots[left, None] != roots[right]))
        roots = find_component_roots(len(rows), roots[left[src]], roots[right[dst]])[
            roots
        ]
    return n_matches, roots


def _iter_row_slices(n_rows: int, block_rows: int = _BLOCK_ROWS) -> Iterator[slice]:
    return (
        slice(start, min(start + block_rows, n_rows))
        for start in range(0, n_rows, block_rows)
    )
