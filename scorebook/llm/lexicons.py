"""Lexicons of words and word prefixes: matching them against texts, and mining them from labelled texts.

A *term* is the 64-bit hash of a lower-cased word or of its first few bytes, its *stem*. Stems let a lexicon match
unseen inflections and compounds in any space-delimited language. Scripts written without spaces are tokenized into
overlapping character bigrams, each of which counts as a word.

A *pair* is a word bigram: two words separated by one space or punctuation mark. A pair in the lexicon is matched as a
single term that replaces its words. This handles harmless words that are abusive in combination, and insults that are
harmless in an everyday phrase.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log

from scorebook.llm.batches import (
    BYTE_PREFIX_MASKS,
    slice_batches,
    eight_byte_view,
    expand_ranges,
    find_in_sorted,
    hash_ranges,
    offsets_to_segment_ids,
    run_offsets,
    find_marked_runs,
    splitmix64_mix,
    unpack_column,
)
from scorebook.sources.tables import staged

STEM_BYTES = (4, 5, 6, 7, 8)
N_SIGNATURES = 4

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Half-open code point ranges for Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),
        (0x1000, 0x10A0),
        (0x1780, 0x1800),
        (0x3040, 0x3100),
        (0x3400, 0xA000),
        (0x20000, 0x40000),
    ]
)
_MIN_ODDS_RATIO = 6.0
_MIN_EVIDENCE = 11.0
_COUNT_SLICE_BYTES = 2 << 20
# Sentinel term that holds the total counts over all pairs.
_ANY_PAIR = 0


class TokenizedBatch:
    """A batch of texts tokenized into words. ``kind`` maps each token to its index in the ``distinct`` vocabulary.

    Where a pair from the sorted ``pair_terms`` occurs, its first token is replaced by the pair's term, and its second
    by a placeholder that matches no lexicon entry.
    """

    def __init__(self, texts: pa.Array, pair_terms: np.ndarray | None = None):
        self.lowered = pc.utf8_lower(texts)
        data, offsets = unpack_column(self.lowered)
        starts, sizes = _find_words(data, offsets)
        self.hashes = hash_ranges(data, starts, sizes)
        token_offsets = np.searchsorted(starts, offsets)
        self.counts = np.diff(token_offsets)
        self.text = offsets_to_segment_ids(token_offsets)
        self._opens_pair = (np.diff(starts) == sizes[:-1] + 1) & (
            self.text[1:] == self.text[:-1]
        )
        if pair_terms is not None:
            pair_starts, terms = self.pairs()
            found, _ = find_in_sorted(pair_terms, terms)
            pair_starts = pair_starts[found]
            terms = terms[found]
            self.hashes[pair_starts + 1], sizes[pair_starts + 1] = ~terms, 0
            self.hashes[pair_starts], sizes[pair_starts] = terms, 0
        encoded = pc.dictionary_encode(pa.array(self.hashes))
        self.kind = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary.to_numpy()
        sample_idx = np.empty(len(self.distinct), np.int64)
        sample_idx[self.kind] = np.arange(len(starts))
        self._heads = eight_byte_view(data)[starts[sample_idx]]
        self._sizes = sizes[sample_idx]

    def stems(self, length: int) -> np.ndarray:
        """Return the hash of each distinct word's first ``length`` bytes, or 0 if the word is shorter."""
        return np.where(
            self._sizes >= length,
            splitmix64_mix(self._heads & BYTE_PREFIX_MASKS[length]),
            np.uint64(0),
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each pair's first token, and each pair's term."""
        pair_starts = np.flatnonzero(self._opens_pair)
        return pair_starts, splitmix64_mix(
            splitmix64_mix(self.hashes[pair_starts]) + self.hashes[pair_starts + 1]
        )

    def once_per_text(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and vocabulary indices of the selected tokens, deduplicated within each text."""
        keys = np.sort((self.text[selection] << 32) | self.kind[selection])
        keys = keys[run_offsets(keys)[:-1]]
        return keys >> 32, keys & 0xFFFFFFFF

    def signatures(self) -> np.ndarray:
        """Return each text's MinHash signature over word trigrams. Near-duplicates share most of its values."""
        trigrams = self.hashes.copy()
        for lag in (1, 2):
            trigrams[lag:] = splitmix64_mix(trigrams[lag:]) + self.hashes[:-lag] * (
                self.text[lag:] == self.text[:-lag]
            )
            trigrams[:lag] = splitmix64_mix(trigrams[:lag])
        min_hashes = np.full((N_SIGNATURES, len(self.counts)), np.iinfo(np.int64).max)
        for seed, row in enumerate(min_hashes):
            np.minimum.at(
                row,
                self.text,
                splitmix64_mix(trigrams + np.uint64(seed)).view(np.int64),
            )
        return min_hashes.T


def _find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and size of each run of letters, marks and digits in any script."""
    lead_idx = np.flatnonzero(data >= 0xC0)
    utf8 = eight_byte_view(data, ">u4")[lead_idx].astype(np.int64)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    bits = (
        (utf8 >> 24 & 0x7F >> widths) << 18
        | (utf8 >> 16 & 63) << 12
        | (utf8 >> 8 & 63) << 6
        | utf8 & 63
    )
    code_points = pc.dictionary_encode(
        pa.array(np.minimum(bits >> 6 * (4 - widths), 0x10FFFF))
    )
    distinct = code_points.dictionary.to_numpy()
    indices = code_points.indices.to_numpy()
    is_separator = np.array(
        [unicodedata.category(chr(code))[0] not in "LMN" for code in distinct], bool
    )[indices]
    is_unspaced = (
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, distinct, "right") % 2 == 1
    )[indices] & ~is_separator

    is_letter = _IS_LETTER[data]
    widths = np.minimum(widths, len(data) - lead_idx)
    is_letter[expand_ranges(lead_idx[is_separator], widths[is_separator])] = False
    char_starts = lead_idx[is_unspaced]
    char_ends = (lead_idx + widths)[is_unspaced]
    starts, sizes = find_marked_runs(
        is_letter, np.concatenate([offsets, char_starts, char_ends])
    )
    bigram_idx = np.flatnonzero(
        (char_ends[:-1] == char_starts[1:]) & ~np.isin(char_starts[1:], offsets)
    )
    sizes[np.searchsorted(starts, char_starts[bigram_idx])] = (
        char_ends[bigram_idx + 1] - char_starts[bigram_idx]
    )
    return starts, sizes


@dataclass(frozen=True)
class Lexicon:
    """Sorted terms, each with its ``strength``: the log odds ratio of it occurring in a text with label 1."""

    terms: np.ndarray
    strength: np.ndarray

    @staticmethod
    def of(terms: np.ndarray, strength: np.ndarray) -> "Lexicon":
        """Build a lexicon from unsorted terms. A duplicate term keeps its first strength."""
        terms, first_idx = np.unique(terms, return_index=True)
        return Lexicon(terms, strength[first_idx])

    @staticmethod
    def of_words(words: Iterable[str], strength: float = 1.0) -> "Lexicon":
        """Build a lexicon from whole words."""
        terms = TokenizedBatch(pa.array(list(words), pa.string())).distinct
        return Lexicon.of(terms, np.full(len(terms), strength))

    def __or__(self, other: "Lexicon") -> "Lexicon":
        return Lexicon.of(
            np.append(self.terms, other.terms), np.append(self.strength, other.strength)
        )

    def strengths(self, tokens: TokenizedBatch) -> np.ndarray:
        """Return the maximum of each distinct word's whole-word and stem strengths, or 0 if nothing matches."""
        return np.maximum(self.word_strengths(tokens), self.stem_strengths(tokens))

    def word_strengths(self, tokens: TokenizedBatch) -> np.ndarray:
        """Return each distinct word's whole-word strength, or 0 if it is not in the lexicon."""
        return self._strengths(tokens.distinct)

    def stem_strengths(self, tokens: TokenizedBatch) -> np.ndarray:
        """Return each distinct word's maximum stem strength, or 0 if no stem matches."""
        stems = np.concatenate([tokens.stems(length) for length in STEM_BYTES])
        return self._strengths(stems).reshape(len(STEM_BYTES), -1).max(axis=0)

    def _strengths(self, terms: np.ndarray) -> np.ndarray:
        strengths = np.zeros(len(terms))
        found, positions = find_in_sorted(self.terms, terms)
        strengths[found] = self.strength[positions]
        return strengths


def mine_lexicon(examples: DataFrame) -> Lexicon:
    """Mine the terms associated with a high ``label``, from rows of ``text`` and a ``label`` between 0 and 1.

    A word counts once per text. A term needs a large odds ratio, and a likelihood ratio that remains significant under
    multiple testing. All qualifying terms are collected to the driver, so the caller must limit the size of
    ``examples``.
    """
    with staged(
        _aggregate_recurring_terms(examples, _count_terms), "term-counts"
    ) as counts:
        return _select_discriminative_terms(counts, counts, _MIN_EVIDENCE)


def mine_pairs(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Like :func:`mine_lexicon`, but mine the pairs in which neither word matches ``lexicon``.

    Most pairs occur once, so a first pass finds candidates that recur in high-label texts, and only those are counted
    across all examples. The number of pairs is roughly the square of the vocabulary size, so a pair needs twice the
    log likelihood ratio of a word.
    """
    recurring = _aggregate_recurring_terms(
        examples.filter(col("label") >= 0.5),
        lambda batches: _count_pairs(batches, lexicon),
    )
    candidates = np.sort(
        recurring.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )
    pair_counts = _aggregate_recurring_terms(
        examples, lambda batches: _count_pairs(batches, lexicon, candidates)
    )
    with staged(pair_counts, "pair-counts") as counts:
        is_total = col("term") == _ANY_PAIR
        return _select_discriminative_terms(
            counts.filter(~is_total), counts.filter(is_total), 2 * _MIN_EVIDENCE
        )


def _aggregate_recurring_terms(
    examples: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    partial_counts = examples.select("text", "label").mapInArrow(
        count_fn, "term long, marked long, seen long"
    )
    sums = [F.sum(name).alias(name) for name in ("marked", "seen")]
    return partial_counts.groupBy("term").agg(*sums).filter(col("seen") > 2)


def _select_discriminative_terms(
    counts: DataFrame, background: DataFrame, min_llr: float
) -> Lexicon:
    """Select the terms in ``counts`` whose positive rate is far above the overall rate in ``background``."""
    positives = col("marked") / 1000
    total = col("seen")
    base_rate = background.agg(F.sum(positives) / F.sum(total)).first()[0]
    if not base_rate or base_rate >= 1:
        return Lexicon.of_words([])
    rate = (positives + base_rate) / (total + 1)
    strength = log(rate / (1 - rate) * (1 - base_rate) / base_rate)
    llr = positives * log(rate / base_rate) + (total - positives) * log(
        (1 - rate) / (1 - base_rate)
    )
    significant = counts.filter((exp(strength) >= _MIN_ODDS_RATIO) & (llr >= min_llr))
    selected = significant.select("term", strength.alias("strength")).toArrow()
    return Lexicon.of(
        selected["term"].to_numpy().view(np.uint64), selected["strength"].to_numpy()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per term. Labels are summed as integer thousandths, so the sums are order-independent."""
    for batch in slice_batches(batches, max_bytes=_COUNT_SLICE_BYTES):
        tokens = TokenizedBatch(batch["text"])
        text_ids, word_ids = tokens.once_per_text()
        label_sums = np.bincount(
            word_ids, np.round(1000 * batch["label"].to_numpy())[text_ids]
        ).astype(np.int64)
        counts = {"marked": label_sums, "seen": np.bincount(word_ids)}
        for terms in (tokens.distinct, *map(tokens.stems, STEM_BYTES)):
            table = pa.table({"term": terms.view(np.int64), **counts}).filter(
                terms != 0
            )
            sums = table.group_by("term", use_threads=False).aggregate(
                [(name, "sum") for name in counts]
            )
            yield from sums.select(["term", "marked_sum", "seen_sum"]).rename_columns(
                table.column_names
            ).to_batches()


def _count_pairs(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    candidates: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=_COUNT_SLICE_BYTES):
        tokens = TokenizedBatch(batch["text"])
        scaled_labels = np.round(1000 * batch["label"].to_numpy()).astype(np.int64)
        (pair_starts, terms), is_known = (
            tokens.pairs(),
            (lexicon.strengths(tokens) > 0)[tokens.kind],
        )
        is_new = ~is_known[pair_starts] & ~is_known[pair_starts + 1]
        text_ids = tokens.text[pair_starts[is_new]]
        terms = terms[is_new]
        yield pa.record_batch(
            {
                "term": [_ANY_PAIR],
                "marked": [scaled_labels[text_ids].sum()],
                "seen": [len(text_ids)],
            }
        )
        table = pa.table(
            {
                "term": terms.view(np.int64),
                "text": text_ids,
                "marked": scaled_labels[text_ids],
            }
        )
        if candidates is not None:
            table = table.take(find_in_sorted(candidates, terms)[0])
        deduplicated = table.group_by(table.column_names, use_threads=False).aggregate(
            []
        )
        sums = deduplicated.group_by("term", use_threads=False).aggregate(
            [("marked", "sum"), ([], "count_all")]
        )
        columns = {
            "term": sums["term"],
            "marked": sums["marked_sum"],
            "seen": sums["count_all"],
        }
        yield from pa.table(columns).to_batches()
