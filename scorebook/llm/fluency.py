"""Fluency features that compare a text's words and trigrams to high-quality documents, via fixed-size hashed counts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.batches import (
    slice_batches,
    eight_byte_view,
    hash_ranges,
    offsets_to_segment_ids,
    pack_column,
    find_marked_runs,
    splitmix64_mix,
    unpack_column,
)

N_FEATURES = 4

_SLOT_BITS = 19
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
# Counts this low may come from the scored text itself, if it was part of the training set.
_MAX_UNFAMILIAR = 2


@dataclass(frozen=True)
class Fluency:
    """Hashed frequency model. Row 0 of ``counts`` holds trigram counts and row 1 holds word counts."""

    counts: np.ndarray

    @staticmethod
    def learn(texts_df: DataFrame) -> "Fluency":
        """Fit the model by counting hashed trigrams and words in the ``text`` column."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, 1 << _SLOT_BITS), np.int64)
            for batch in slice_batches(batches):
                for row, (slots, _) in zip(counts, _slots(batch["text"])):
                    row += np.bincount(slots, minlength=len(row))
            yield pa.record_batch(
                {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts_df = texts_df.select("text").mapInArrow(
            count_partition, "slot long, count long"
        )
        totals = (
            partial_counts_df.groupBy("slot")
            .agg(F.sum("count").cast("float").alias("count"))
            .toArrow()
        )
        counts = np.zeros(2 << _SLOT_BITS, np.float32)
        counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
        return Fluency(counts.reshape(2, -1))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean surprisal and fraction of rare tokens, first for trigrams and then for words."""
        columns = []
        for counts, (slots, offsets) in zip(self.counts, _slots(texts)):
            token_counts = counts[slots]
            text_ids = offsets_to_segment_ids(offsets)
            for values in (
                np.log((counts.mean() + 1) / (token_counts + 1)) / 4,
                token_counts <= _MAX_UNFAMILIAR,
            ):
                columns.append(
                    np.bincount(text_ids, values, len(texts))
                    / np.maximum(np.diff(offsets), 1)
                )
        return np.column_stack(columns)


def _slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash slots and per-text offsets, first for byte trigrams that start with a letter and then for words."""
    data, offsets = unpack_column(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", "  ")
    )
    is_letter = _IS_LETTER[data]
    letter_positions = np.flatnonzero(is_letter)
    trigrams = eight_byte_view(data, "<u4")[letter_positions] << np.uint32(8)
    yield trigrams * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _SLOT_BITS
    ), np.searchsorted(letter_positions, offsets)
    word_starts, word_lengths = find_marked_runs(is_letter, offsets)
    slots = hash_ranges(data, word_starts, word_lengths) >> np.uint64(64 - _SLOT_BITS)
    yield slots.view(np.int64), np.searchsorted(word_starts, offsets)


def corrupt_texts(texts: pa.Array) -> pa.Array:
    """Replace a-z with pseudorandom letters in words longer than three bytes, preserving layout and short words."""
    data, offsets = unpack_column(texts)
    is_letter = _IS_LETTER[data]
    _, word_lengths = find_marked_runs(is_letter, offsets)
    positions = np.flatnonzero(is_letter)[np.repeat(word_lengths > 3, word_lengths)]
    positions = positions[(data[positions] >= ord("a")) & (data[positions] <= ord("z"))]
    bytes_to_end = offsets[np.searchsorted(offsets, positions, "right")] - positions
    corrupted = data.copy()
    corrupted[positions] = ord("a") + splitmix64_mix(
        (bytes_to_end * 256 + data[positions]).astype(np.uint64)
    ) % np.uint64(26)
    return pack_column(corrupted, offsets).view(pa.string())
