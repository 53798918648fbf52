"""Exact substring deduplication across documents, using suffix arrays over partitions of the corpus.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.
A global suffix array would not fit on one machine, so windows are partitioned into blocks that co-locate equal ones:

1. Documents are hash-partitioned into *sheets* of a few megabytes. A window's *anchor* is its minimizer, the
   minimum hash of its shorter substrings, so equal windows have equal anchors. Consecutive windows with the same
   anchor form a *segment*.
2. Anchors are counted across the corpus. A segment with a unique anchor cannot match anything and is not shuffled.
3. The remaining segments are shuffled to their anchor's block. Identical segments are combined on both the map
   and reduce sides. Segments of a hot anchor (one with many distinct segments) are split into single windows and
   partitioned by content. This keeps duplicate documents and common phrases from skewing a block.
4. Each block's suffixes are ordered with a two-stage suffix sort. Adjacent suffixes whose longest common prefix
   (LCP) reaches ``min_bytes`` form runs of equal windows, which are marked in all but the run's earliest document.
5. The marked ranges are shuffled back to their sheets, merged into spans and removed.

Hashes are used only for partitioning; every match is decided by comparing bytes. Between stages, records are
packed into binary columns, with one row per sheet and destination.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from scorebook.llm import corpus
from scorebook.llm.batches import (
    iter_bounded_ranges,
    eight_byte_view,
    expand_ranges,
    find_in_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_column,
    run_offsets,
    splitmix64_mix,
    unpack_column,
)
from scorebook.llm.compressed_rows import compress_rows, decompress_rows
from scorebook.llm.suffix_array import compute_lcp_array, build_suffix_array

_ANCHOR_SCHEMA = "sheet long, bucket long, anchors binary, variants binary"
_SHARED_ANCHOR_SCHEMA = "sheet long, bucket long, anchors binary, crowded binary"
_SEGMENT_SCHEMA = (
    "sheet long, block long, origins binary, contents binary, spans binary"
)
_DUPLICATE_SPAN_SCHEMA = "sheet long, spans binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_ORIGIN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("at", "<u4"), ("route", "<u2"), ("size", "<u2")]
)
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS_PER_BUCKET = 2
_HASH_CHUNK_BYTES = 1 << 15
_SORT_BATCH_BYTES = 1 << 19
_COMBINE_BYTES = 8 << 20
_MIN_COMPRESS_BYTES = 512


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    sheet_bytes: int = 4 << 20,
    max_variants: int = 10_000,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_bytes``, removed byte ranges (``spans``) and remaining bytes (``kept``).

    Texts are processed as UTF-8 bytes, so a span may start or end inside a character. Matches never cross document
    boundaries, and a passage repeated only within one document, or in duplicates of its row, is retained.
    ``sheet_bytes`` and ``max_variants`` (the threshold for splitting a hot anchor) bound the work per task and do
    not affect the result.
    """
    if not 8 <= min_bytes < 1 << 15 or not max_variants < 1 << 15:
        raise ValueError(
            "min_bytes must be at least 8, and both it and max_variants below 32768"
        )
    texts = corpus.texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    n_sheets = max(
        math.ceil(total_bytes / sheet_bytes),
        3 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    stages = _PassageDedupStages(min_bytes, n_sheets, max_variants)

    def list_anchors(sheet: pa.Table) -> pa.Table:
        return stages.list_anchors(_Sheet.of(sheet))

    def find_shared_anchors(bucket: pa.Table) -> pa.Table:
        return stages.find_shared(bucket)

    def partition_segments(sheet: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return stages.send_segments(_Sheet.of(sheet), shared_anchors)

    def find_duplicate_spans(
        block: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return stages.mark_repeats(block)

    # All three stages that read the sheets reuse this single shuffle of the texts.
    sheets = texts.withColumn("sheet", pmod(xxhash64("doc_id"), lit(n_sheets))).groupBy(
        "sheet"
    )
    anchors = sheets.applyInArrow(list_anchors, _ANCHOR_SCHEMA)
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        find_shared_anchors, _SHARED_ANCHOR_SCHEMA
    )
    segments = sheets.cogroup(shared_anchors.groupBy("sheet")).applyInArrow(
        partition_segments, _SEGMENT_SCHEMA
    )
    duplicate_spans = segments.groupBy("block").applyInArrow(
        find_duplicate_spans, _DUPLICATE_SPAN_SCHEMA
    )
    return sheets.cogroup(duplicate_spans.groupBy("sheet")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


class _Sheet(NamedTuple):
    """One partition's texts, concatenated in a deterministic order so that offsets are stable across stages."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(rows: pa.Table) -> "_Sheet":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return _Sheet(
            rows["sheet"][0].as_py(),
            rows["doc_id"].to_numpy(),
            *unpack_column(rows["text"]),
        )

    def excerpts(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the origin records and contents of the given byte ranges."""
        origins = np.zeros(len(starts), _ORIGIN_DTYPE)
        origins["doc_id"] = self.doc_ids[
            np.searchsorted(self.offsets, starts, "right") - 1
        ]
        origins["at"], origins["size"] = starts, sizes
        max_size = sizes.max(initial=1)
        rows = sliding_window_view(np.pad(self.data, (0, max_size)), max_size)[starts]
        return origins, pack_column(
            rows[np.arange(max_size) < sizes[:, None]], lengths_to_offsets(sizes)
        )


@dataclass(frozen=True)
class _PassageDedupStages:
    """Task logic for stages 1 to 4. An anchor stores its bucket in the upper 32 bits and a hash in the lower 32."""

    window: int
    blocks: int
    max_variants: int

    def list_anchors(self, sheet: _Sheet) -> pa.Table:
        """Return each segment's anchor and short content hash. Two copies of a pair suffice to detect a duplicate."""
        starts, sizes, anchors = self._segments(sheet)
        variants = _hash_ranges(sheet.data, starts, sizes).astype("<u2")
        order = np.lexsort((variants, anchors))
        runs = run_offsets(anchors[order], variants[order])
        order = order[expand_ranges(runs[:-1], np.minimum(np.diff(runs), 2))]
        buckets = anchors[order] >> 32
        row_offsets = run_offsets(buckets)
        packed = {
            "anchors": pack_column(anchors[order].astype("<u4"), row_offsets),
            "variants": pack_column(variants[order], row_offsets),
        }
        return pa.table(
            {
                "sheet": np.full(len(row_offsets) - 1, sheet.number),
                "bucket": buckets[row_offsets[:-1]],
                **packed,
            }
        )

    def find_shared(self, bucket: pa.Table) -> pa.Table:
        """Return each sheet's non-unique anchors, flagging hot ones with more than ``max_variants`` variants."""
        anchors, offsets = unpack_column(bucket["anchors"], "<u4")
        _, group_ids, counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        variant_keys = np.sort(
            (group_ids << 16) | unpack_column(bucket["variants"], "<u2")[0]
        )
        is_hot = (
            np.bincount(variant_keys[run_offsets(variant_keys)[:-1]] >> 16)
            > self.max_variants
        )
        is_shared = counts[group_ids] > 1
        row_offsets = lengths_to_offsets(is_shared)[offsets]
        packed = {
            "anchors": pack_column(anchors[is_shared], row_offsets),
            "crowded": pack_column(is_hot[group_ids[is_shared]], row_offsets),
        }
        return pa.table(
            {"sheet": bucket["sheet"], "bucket": bucket["bucket"], **packed}
        ).filter(np.diff(row_offsets) > 0)

    def send_segments(self, sheet: _Sheet, shared: pa.Table) -> pa.Table:
        """Partition the sheet's segments by block. Spans of segments deduplicated map-side go in a separate row."""
        hashes, offsets = unpack_column(shared["anchors"], "<u4")
        shared_anchors, first_idx = np.unique(
            (shared["bucket"].to_numpy()[offsets_to_segment_ids(offsets)] << 32)
            | hashes,
            return_index=True,
        )
        starts, sizes, anchors = self._segments(sheet)
        found, anchor_idx = find_in_sorted(shared_anchors, anchors)
        starts = starts[found]
        sizes = sizes[found]
        anchors = anchors[found]
        is_hot = unpack_column(shared["crowded"], bool)[0][first_idx]

        origins, contents = sheet.excerpts(starts, sizes)
        is_duplicate = _is_duplicate_segment(origins, contents)
        is_whole = ~is_duplicate & ~is_hot[anchor_idx]
        is_split = ~is_duplicate & is_hot[anchor_idx]
        window_starts = expand_ranges(
            starts[is_split], sizes[is_split] - self.window + 1
        )
        window_sizes = np.full_like(window_starts, self.window)
        routing_keys = splitmix64_mix(
            np.append(
                anchors[is_whole].astype(np.uint64),
                _hash_ranges(sheet.data, window_starts, window_sizes),
            )
        )
        blocks = (routing_keys % np.uint64(self.blocks)).astype(np.int64)
        order = np.argsort(blocks)

        starts = np.append(starts[is_whole], window_starts)
        sizes = np.append(sizes[is_whole], window_sizes)
        out_origins, contents = sheet.excerpts(starts[order], sizes[order])
        out_origins["route"] = routing_keys[order] >> np.uint64(48)
        is_first = ~_is_duplicate_segment(out_origins, contents)
        duplicate_spans = _merge(
            _origins_to_spans(np.append(origins[is_duplicate], out_origins[~is_first]))
        )
        out_origins = out_origins[is_first]
        contents = contents.filter(is_first)
        blocks = blocks[order][is_first]
        row_offsets = np.append(run_offsets(blocks), len(blocks))
        block_contents = pack_column(
            unpack_column(contents)[0],
            lengths_to_offsets(out_origins["size"])[row_offsets],
        )
        return pa.table(
            {
                "sheet": np.full(len(row_offsets) - 1, sheet.number),
                "block": np.append(blocks[row_offsets[:-2]], sheet.number),
                "origins": pack_column(out_origins, row_offsets),
                "contents": compress_rows(block_contents, _MIN_COMPRESS_BYTES),
                "spans": pack_column(
                    duplicate_spans,
                    np.append(np.zeros(len(row_offsets) - 1), len(duplicate_spans)),
                ),
            }
        )

    def mark_repeats(self, block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans in a block's segments, keyed by sheet."""
        sheet_ids = np.empty(0, np.int64)
        origins = np.empty(0, _ORIGIN_DTYPE)
        contents = pa.array([], pa.binary())
        for batch in block:
            yield batch.select(["sheet", "spans"]).filter(
                pc.greater(pc.binary_length(batch["spans"]), 0)
            )
            for start, end in iter_bounded_ranges(
                unpack_column(batch["contents"])[1], _COMBINE_BYTES
            ):
                new_origins, offsets = unpack_column(
                    batch["origins"][start:end], _ORIGIN_DTYPE
                )
                bounds = lengths_to_offsets(new_origins["size"])
                new_contents = pack_column(
                    decompress_rows(
                        batch["contents"][start:end], np.diff(bounds[offsets])
                    ),
                    bounds,
                )
                sheet_ids = np.append(
                    sheet_ids,
                    batch["sheet"].to_numpy()[start + offsets_to_segment_ids(offsets)],
                )
                origins = np.append(origins, new_origins)
                contents = pa.concat_arrays([contents, new_contents])
                is_duplicate = _is_duplicate_segment(origins, contents)
                yield _build_span_batch(
                    sheet_ids[is_duplicate], _origins_to_spans(origins[is_duplicate])
                )
                sheet_ids = sheet_ids[~is_duplicate]
                origins = origins[~is_duplicate]
                contents = contents.filter(~is_duplicate)

        encoded = pc.dictionary_encode(contents)
        content_ids = encoded.indices.to_numpy()
        distinct = np.empty(len(encoded.dictionary), _ORIGIN_DTYPE)
        distinct[content_ids] = origins
        order = np.argsort(distinct["route"], kind="stable")
        route_offsets = run_offsets(distinct["route"][order])
        dup_ranges = np.zeros(len(distinct), _SPAN_DTYPE)
        for start, end in iter_bounded_ranges(
            lengths_to_offsets(distinct["size"][order])[route_offsets],
            _SORT_BATCH_BYTES,
        ):
            chunk = order[route_offsets[start] : route_offsets[end]]
            dup_ranges[chunk] = self._lost_ranges(
                *unpack_column(encoded.dictionary.take(chunk)),
                distinct["doc_id"][chunk],
            )
        has_duplicate = dup_ranges["end"][content_ids] > 0
        spans = dup_ranges[content_ids[has_duplicate]]
        spans["start"] += origins["at"][has_duplicate]
        spans["end"] += origins["at"][has_duplicate]
        yield _build_span_batch(sheet_ids[has_duplicate], spans)

    def _lost_ranges(
        self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the byte range of each segment that duplicates earlier documents.

        A segment's windows all overlap, so there is at most one such range.
        """
        segment_ids = offsets_to_segment_ids(offsets)
        suffixes = build_suffix_array(data, self.window)
        suffixes = suffixes[
            (np.arange(len(data)) + self.window <= offsets[1:][segment_ids])[suffixes]
        ]
        runs = np.flatnonzero(
            np.append(
                True, compute_lcp_array(data, suffixes, self.window) < self.window
            )
        )
        suffix_doc_ids = doc_ids[segment_ids[suffixes]]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids, runs),
            np.diff(runs, append=len(suffixes)),
        )
        dup_starts = np.sort(suffixes[min_doc_ids < suffix_doc_ids])
        segment_runs = run_offsets(segment_ids[dup_starts])
        first = dup_starts[segment_runs[:-1]]
        last = dup_starts[segment_runs[1:] - 1]
        dup_ranges = np.zeros(len(doc_ids), _SPAN_DTYPE)
        segments = segment_ids[first]
        dup_ranges["start"][segments] = first - offsets[segments]
        dup_ranges["end"][segments] = last + self.window - offsets[segments]
        return dup_ranges

    def _segments(self, sheet: _Sheet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, size and anchor. Every window of every text is in exactly one segment."""
        gram_size = max(8, self.window // 2 - 1)
        n_grams = self.window - gram_size + 1
        change_points, minimizers = _compute_minimizers(sheet.data, gram_size, n_grams)
        start_limits = np.maximum(
            sheet.offsets[1:] - self.window + 1, sheet.offsets[:-1]
        )
        bounds = np.sort(np.concatenate([change_points, sheet.offsets, start_limits]))
        starts = bounds[:-1][bounds[:-1] < bounds[1:]]
        ends = bounds[1:][bounds[:-1] < bounds[1:]]
        in_bounds = starts < np.repeat(
            start_limits, np.diff(np.searchsorted(starts, sheet.offsets))
        )
        starts, ends = starts[in_bounds], ends[in_bounds]

        # Split long runs, since periodic text can keep the same anchor indefinitely.
        n_chunks = -((starts - ends) // n_grams)
        segment_starts = np.repeat(starts, n_chunks) + n_grams * expand_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        sizes = (
            np.minimum(np.repeat(ends, n_chunks) - segment_starts, n_grams)
            + self.window
            - 1
        )
        hashes = (
            splitmix64_mix(
                minimizers[np.searchsorted(change_points, segment_starts, "right") - 1]
            )
            >> np.uint64(1)
        ).astype(np.int64)
        buckets = (hashes >> 32) % math.ceil(self.blocks / _BLOCKS_PER_BUCKET)
        return segment_starts, sizes, (buckets << 32) | (hashes & 0xFFFFFFFF)


def _compute_minimizers(
    data: np.ndarray, gram_size: int, n_grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the minimizer changes, and its new value at each.

    The minimizer at a position is the minimum hash of the next ``n_grams`` substrings of ``gram_size`` bytes.
    """
    words = eight_byte_view(data, padding=gram_size + n_grams)
    change_points = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    for start in range(0, len(data), _HASH_CHUNK_BYTES):
        count = min(_HASH_CHUNK_BYTES, len(data) - start) + n_grams - 1
        word_hashes = splitmix64_mix(words[start : start + count + gram_size])
        min_hashes = np.zeros(count, np.uint64)
        for step in (*range(0, gram_size - 8, 8), gram_size - 8):
            min_hashes = (
                min_hashes * _HASH_MULTIPLIER + word_hashes[step : step + count]
            )
        covered = 1
        while step := min(covered, n_grams - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        runs = run_offsets(min_hashes)[:-1]
        change_points.append(start + runs)
        values.append(min_hashes[runs])
    runs = run_offsets(np.concatenate(values))[:-1]
    return np.concatenate(change_points)[runs], np.concatenate(values)[runs]


def _hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    words = eight_byte_view(data)
    hashes = sizes.astype(np.uint64)
    for step in range(0, sizes.max(initial=0), 8):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER + words[
            starts + np.minimum(step, sizes - 8)
        ]
    return splitmix64_mix(hashes)


def _is_duplicate_segment(origins: np.ndarray, contents: pa.Array) -> np.ndarray:
    """Flag segments that are byte-identical to one from an earlier document, which the suffix array can skip."""
    encoded = pc.dictionary_encode(contents)
    content_ids = encoded.indices.to_numpy()
    doc_ids = origins["doc_id"].copy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    return min_doc_ids[content_ids] < doc_ids


def _origins_to_spans(origins: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(
        [origins["at"], origins["at"] + origins["size"]], _SPAN_DTYPE
    ).view(np.ndarray)


def _merge(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans. Adjacent spans stay separate because they may belong to different documents."""
    starts = np.sort(spans["start"])
    ends = np.sort(spans["end"])
    gaps = np.flatnonzero(starts[1:] >= ends[:-1])
    merged = [np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])]
    return np.rec.fromarrays(merged, _SPAN_DTYPE).view(np.ndarray)


def _build_span_batch(sheet_ids: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    row_offsets = run_offsets(sheet_ids)
    return pa.record_batch(
        {"sheet": sheet_ids[row_offsets[:-1]], "spans": pack_column(spans, row_offsets)}
    )


def _remove_spans(rows: pa.Table, marks: pa.Table) -> pa.Table:
    _, doc_ids, data, offsets = _Sheet.of(rows)
    merged = _merge(unpack_column(marks["spans"], _SPAN_DTYPE)[0])
    starts = merged["start"].astype(np.int64)
    ends = merged["end"].astype(np.int64)
    adjacent = np.flatnonzero((starts[1:] == ends[:-1]) & ~np.isin(starts[1:], offsets))
    starts = np.delete(starts, adjacent + 1)
    ends = np.delete(ends, adjacent)

    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[offsets_to_segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), spans
            ),
            "kept": pack_column(
                kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
