"""Executor-side phrase mining: tokenizing texts and counting candidate n-grams."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.batches import (
    slice_batches,
    hash_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_column,
    find_marked_runs,
    splitmix64_mix,
    unpack_column,
)

_SLICE_BYTES = 3 << 19
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
_IS_WORD_BYTE = ~_IS_SEGMENT_DELIMITER & ~np.isin(np.arange(256), list(b"\x20\x09"))


class WordRuns:
    """The words of a batch of texts, and their phrases: the n-grams that do not cross a segment boundary."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        data, offsets = unpack_column(pc.ascii_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        starts, sizes = find_marked_runs(in_word, offsets)
        self._continues = np.ones(len(starts) + 1, bool)
        self._continues[
            np.searchsorted(
                starts, np.append(np.flatnonzero(_IS_SEGMENT_DELIMITER[data]), offsets)
            )
        ] = False
        self.text_starts = np.searchsorted(starts, offsets)
        self._words = pc.dictionary_encode(
            pack_column(data[in_word], lengths_to_offsets(sizes)).view(pa.string())
        )
        self._langs = pc.dictionary_encode(langs).take(
            offsets_to_segment_ids(self.text_starts)
        )

    def by_length(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length from 1, a mask of valid phrase starts, and a hash of each n-gram and its language."""
        word_hashes = _hash_texts(self._words)
        hashes = _hash_texts(self._langs)
        is_phrase = np.ones(len(word_hashes), bool)
        for length in range(1, max_words + 1):
            hashes = splitmix64_mix(hashes + word_hashes[length - 1 :])
            yield length, is_phrase, hashes
            hashes = hashes[:-1]
            is_phrase = is_phrase[:-1] & self._continues[length:-1]

    def count(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """Count the phrases of ``length`` words at ``starts``. ``key`` is the phrase, a newline and its language."""
        word_columns = {
            f"word{i}": self._words.indices.take(starts + i) for i in range(length)
        }
        table = pa.table({"lang": self._langs.indices.take(starts), **word_columns})
        counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = [
            self._words.dictionary.take(counts[name].combine_chunks())
            for name in word_columns
        ]
        phrases = pc.binary_join_element_wise(*words, " ") if words else ""
        keys = pc.binary_join_element_wise(
            phrases, self._langs.dictionary.take(counts["lang"].combine_chunks()), "\n"
        )
        return pa.record_batch(
            {"key": keys, "count": counts["count_all"].combine_chunks()}
        )


def _hash_texts(texts: pa.DictionaryArray) -> np.ndarray:
    data, offsets = unpack_column(texts.dictionary)
    return hash_ranges(data, offsets[:-1], np.diff(offsets))[texts.indices.to_numpy()]


def bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the two bits each hash sets in its Bloom filter slot. The hash's low bits select the slot."""
    return (np.uint64(1) << (hashes >> np.uint64(58))) | (
        np.uint64(1) << (hashes >> np.uint64(52) & np.uint64(63))
    )


def find_first_matching_filter(
    filters: Sequence[np.ndarray], hashes: np.ndarray
) -> np.ndarray:
    """Return the index of the first Bloom filter that matches each hash, or ``len(filters)`` if none does."""
    first_match = np.full(len(hashes), len(filters), np.int16)
    bits = bloom_filter_bits(hashes)
    signed_hashes = hashes.view(np.int64)
    for filter_idx, slots in reversed(list(enumerate(filters))):
        first_match[slots[signed_hashes & (len(slots) - 1)] & bits == bits] = filter_idx
    return first_match


def count_all(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Count every phrase of up to ``max_words`` words."""
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        ngrams = WordRuns(batch["lang"], batch["text"])
        levels = ngrams.by_length(max_words)
        yield pa.concat_batches(
            [
                ngrams.count(np.flatnonzero(is_phrase), length)
                for length, is_phrase, _ in levels
            ]
        )


def count_new_candidates(
    batches: Iterator[pa.RecordBatch], filters: Sequence[np.ndarray], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Count the phrases that first become candidates with the latest Bloom filter.

    As in Apriori, a phrase is a candidate once both of its (n-1)-grams match a filter. The first pass therefore counts
    all unigrams, plus the empty phrase, which occurs once per word.
    """
    current_pass = len(filters) - 1
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        ngrams = WordRuns(batch["lang"], batch["text"])
        candidate_pass = 0
        counts = (
            [] if current_pass else [ngrams.count(np.arange(ngrams.text_starts[-1]), 0)]
        )
        for length, is_phrase, hashes in ngrams.by_length(max_words):
            counts.append(
                ngrams.count(
                    np.flatnonzero(is_phrase & (candidate_pass == current_pass)), length
                )
            )
            if length < max_words:
                first_match = find_first_matching_filter(filters, hashes)
                candidate_pass = np.maximum(first_match[:-1], first_match[1:])
        yield pa.concat_batches(counts)


def hash_unseen_phrases(
    batches: Iterator[pa.RecordBatch], filters: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``hash`` and Bloom filter ``bits`` of each input phrase that matches none of the filters."""
    for batch in slice_batches(batches, "phrase"):
        ngrams = WordRuns(batch["lang"], batch["phrase"])
        lengths = batch["length"].to_numpy()
        for length, _, hashes in ngrams.by_length(lengths.max()):
            phrase_hashes = hashes[ngrams.text_starts[:-1][lengths == length]]
            unseen = phrase_hashes[
                find_first_matching_filter(filters, phrase_hashes) == len(filters)
            ]
            yield pa.record_batch(
                {
                    "hash": unseen.view(np.int64),
                    "bits": bloom_filter_bits(unseen).view(np.int64),
                }
            )
