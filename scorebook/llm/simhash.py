"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d byte positions. Distinct fingerprints are
indexed in posting lists keyed by (position, byte). Within a list, each pair's additional matching bytes are counted,
and the Hamming distance is computed only for pairs that reach 8 - d matches. The filter has no false negatives.

A pair only needs to be found in the list of its first matching position. A list that is too large for one task is
intersected with the lists of later positions; if it is still too large once its key covers all required matches, it
is split into tiles. Tasks emit one star graph per component instead of all pairs, so output size stays linear.
"""

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from scorebook.llm import corpus
from scorebook.llm.batches import (
    iter_bounded_ranges,
    slice_batches,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from scorebook.llm.components import (
    LINK_SCHEMA,
    connected_components,
    find_component_roots,
    build_star_links,
)
from scorebook.operators.frames import (
    broadcast_if_small,
    repartition_if_underparallelized,
    union_all,
)
from scorebook.operators.keyed import join_salted
from scorebook.sources.files import temporary_folder
from scorebook.sources.tables import materialize_to_scratch, write_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_LIST = 2048

_SEED = 42
_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 16
_MAX_COUNT_CELLS = 1 << 22
_POSTING_LIST_KEY = ["positions", "bytes"]
_TASK_KEY = [*_POSTING_LIST_KEY, "tile"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text, by per-bit strict majority of its shingles' XXH64 hashes.

    Only A-Z are lowercased. A text shorter than ``shingle_words`` forms one shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = map(
            b" ".join,
            zip(
                *[
                    words[start + k : start + k + _SHINGLE_BATCH_SIZE]
                    for k in range(width)
                ]
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each row."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(hashes, pa.int64())}
            )

    return repartition_if_underparallelized(corpus.texts(docs)).mapInArrow(
        hash_batches, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Texts with no words have fingerprint 0 and are matched like any other. Duplicate rows share a component.
    """
    return cluster_fingerprints(
        materialize_to_scratch(fingerprints(docs, shingle_words), "fingerprints"),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the smallest ``doc_id``, with all its columns.

    Rows that share a ``doc_id`` are each matched on their own text, and ties are broken deterministically.
    """
    keyed_df = corpus.with_unique_doc_id(docs)
    components_df = find_near_duplicates(
        keyed_df.select("doc_id", "row.text"), shingle_words, max_distance
    )
    canonical_ids_df = materialize_to_scratch(
        components_df.filter(col("doc_id") == col("component_id")).select("doc_id"),
        "kept",
    )
    return keyed_df.join(
        broadcast_if_small(canonical_ids_df), "doc_id", "left_semi"
    ).select("row.*")


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_LIST,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of fingerprints.

    ``max_list_size`` limits the work per task and does not affect the result.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError("a shared byte is guaranteed only for distances from 0 to 7")
    nodes_df = materialize_to_scratch(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    with temporary_folder(fingerprints_df.sparkSession, "posting-lists") as temp_dir:
        roots_df = connected_components(
            _find_near_duplicate_edges(nodes_df, max_distance, max_list_size, temp_dir)
        )
    labels_df = nodes_df.join(roots_df, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return join_salted(fingerprints_df, labels_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _find_near_duplicate_edges(
    nodes_df: DataFrame, max_distance: int, max_list_size: int, temp_dir: str
) -> DataFrame:
    required_matches = _BYTES - max_distance
    postings_df = nodes_df.withColumns(
        {"positions": lit(0), "bytes": lit(0).cast("long"), "last": lit(-1)}
    )
    tiled_dfs = []
    for key_length in range(1, required_matches + 1):
        postings_df = _extend_posting_keys(
            postings_df, still_needed=required_matches - key_length
        )
        list_sizes_df = postings_df.groupBy(*_POSTING_LIST_KEY).count()
        oversized_df = write_table(
            list_sizes_df.filter(col("count") > max_list_size),
            f"{temp_dir}/long-{key_length}",
        )
        if oversized_df.isEmpty():
            tiled_dfs.append(_assign_single_tile(postings_df))
            break
        postings_df = postings_df.join(
            broadcast_if_small(oversized_df), _POSTING_LIST_KEY, "left"
        )
        tiled_dfs.append(_assign_single_tile(postings_df.filter(col("count").isNull())))
        postings_df = write_table(
            postings_df.filter(col("count").isNotNull()),
            f"{temp_dir}/postings-{key_length}",
        )
        if key_length == required_matches:
            tiled_dfs.append(_split_into_tiles(postings_df, max_list_size))
        postings_df = postings_df.drop("count")

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings, list_offsets in _batch_posting_lists(batches):
            yield from _link_posting_lists(
                postings, list_offsets, max_distance
            ).to_batches()

    partitioned_df = (
        union_all(tiled_dfs).repartition(*_TASK_KEY).sortWithinPartitions(*_TASK_KEY)
    )
    return partitioned_df.mapInArrow(emit_edges, LINK_SCHEMA)


def _extend_posting_keys(postings_df: DataFrame, still_needed: int) -> DataFrame:
    """Extend each posting's key with every later byte position that leaves room for ``still_needed`` more matches."""
    position = explode(sequence(col("last") + 1, lit(_BYTES - 1 - still_needed)))
    byte = call_function("shiftright", col("fingerprint"), 8 * col("last")).bitwiseAND(
        255
    )
    return postings_df.withColumn("last", position).withColumns(
        {
            "positions": col("positions")
            + call_function("shiftleft", lit(1), col("last")),
            "bytes": col("bytes") * 256 + byte,
        }
    )


def _assign_single_tile(postings_df: DataFrame) -> DataFrame:
    return postings_df.select(
        "fingerprint",
        "node",
        "last",
        *_POSTING_LIST_KEY,
        lit(0).cast("long").alias("tile"),
    )


def _split_into_tiles(postings_df: DataFrame, max_list_size: int) -> DataFrame:
    """Hash each list into buckets of about half ``max_list_size``, and create one tile per pair of buckets."""
    num_buckets = ceil(2 * col("count") / max_list_size)
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    other_bucket = col("other")
    tile = least(bucket, other_bucket) * num_buckets + greatest(bucket, other_bucket)
    return (
        postings_df.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
        .filter(bucket != other_bucket)
        .select("fingerprint", "node", "last", *_POSTING_LIST_KEY, tile.alias("tile"))
    )


def _batch_posting_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted postings into complete lists and their offsets, bounding the number of pairs per batch."""
    pending: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            pending.append(batch)
        if pending:
            postings = pa.Table.from_batches(pending)
            offsets = run_offsets(*[postings[name].to_numpy() for name in _TASK_KEY])
            offsets = offsets if batch is None else offsets[:-1]
            for start, end in iter_bounded_ranges(
                lengths_to_offsets(np.diff(offsets) ** 2), _MAX_COUNT_CELLS
            ):
                yield postings[offsets[start] : offsets[end]], offsets[
                    start : end + 1
                ] - offsets[start]
            pending = postings[offsets[-1] :].to_batches()


def _link_posting_lists(
    postings: pa.Table, list_offsets: np.ndarray, max_distance: int
) -> pa.Table:
    """Find and verify candidate pairs within each posting list, and return star edges for their components."""
    hashes = postings["fingerprint"].to_numpy().astype("<u8")
    nodes = postings["node"].to_numpy()
    remaining_matches = (
        _BYTES
        - max_distance
        - np.bitwise_count(postings["positions"].to_numpy()).astype(int)
    )
    # If a list's key already covers all required matches, recount its last position to enumerate the pairs.
    first_column = postings["last"].to_numpy() + (remaining_matches > 0)
    left, right = find_candidate_pairs(
        hashes.view(np.uint8).reshape(-1, _BYTES),
        list_offsets,
        first_column,
        np.maximum(remaining_matches, 1),
    )
    is_match = np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
    roots = nodes[find_component_roots(len(nodes), left[is_match], right[is_match])]
    return build_star_links(nodes[roots != nodes], roots[roots != nodes])


def find_candidate_pairs(
    rows: np.ndarray,
    list_offsets: np.ndarray,
    first_column: np.ndarray,
    min_matches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of byte matrix rows that share a list and match in at least ``min_matches`` columns.

    Only columns from ``first_column`` onward are compared. ``first_column`` and ``min_matches`` are given per row
    and are constant within a list. Only pairs that co-occur in a column's posting list are visited.
    """
    list_ids = offsets_to_segment_ids(list_offsets)
    list_sizes = np.diff(list_offsets)
    index_in_list = np.arange(len(rows)) - list_offsets[list_ids]
    cell_offsets = lengths_to_offsets(list_sizes**2)
    match_counts = np.zeros(cell_offsets[-1], np.uint8)
    row_offsets = cell_offsets[list_ids] + index_in_list * list_sizes[list_ids]
    candidates = []
    for column_index, column in enumerate(rows.T):
        members = np.flatnonzero(first_column <= column_index)
        members = members[np.argsort(column[members], kind="stable")]
        posting_offsets = run_offsets(column[members], list_ids[members])
        num_following = (
            np.repeat(posting_offsets[1:], np.diff(posting_offsets))
            - np.arange(len(members))
            - 1
        )
        left = np.repeat(members, num_following)
        right = members[expand_ranges(np.arange(len(members)) + 1, num_following)]
        pair_indices = row_offsets[left] + index_in_list[right]
        match_counts[pair_indices] += 1
        reached_threshold = match_counts[pair_indices] == min_matches[left]
        candidates.append((left[reached_threshold], right[reached_threshold]))
    return tuple(map(np.concatenate, zip(*candidates)))
