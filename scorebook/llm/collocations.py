"""Collocation mining with Toivonen's algorithm: find phrases whose words co-occur far more often than by chance.

1. Mine a sample of the documents at a lowered support threshold to generate candidate phrases.
2. Run a full pass to get exact counts for the candidates and their negative border: the non-candidate phrases whose
   two longest subphrases are both candidates.
3. A frequent phrase in the negative border was missed by the sample. Add these misses to the candidates and count the
   newly exposed border in another pass, until a pass finds no misses. At that point all frequent phrases are found.

The candidate set grows with the corpus, so it is broadcast as size-bounded Bloom filters. False positives only cause
extra phrases to be counted, and counts are always aggregated by phrase text, so neither the sample nor the filters
affect the result.

Texts are ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, and tokenized on spaces and tabs. All
counts are per ``lang``, with null mapped to ``und``. Null and empty texts have no words, and duplicate rows each count.
"""

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from scorebook.functions.nested import record
from scorebook.llm import corpus
from scorebook.llm.packed_counts import BatchCounter, sum_by_key
from scorebook.llm.phrase_counts import (
    count_all,
    count_new_candidates,
    hash_unseen_phrases,
)
from scorebook.operators.frames import repartition_if_underparallelized, union_all
from scorebook.operators.keyed import join_lookup, join_salted
from scorebook.operators.ordering import running_totals
from scorebook.sources.tables import materialize_to_scratch, staged

MAX_FILTER_BYTES = 32 << 20

_THRESHOLD_FACTOR = 0.8
_TEXT_BYTES_PER_BUCKET = 2 << 20
_PHRASES_PER_SLOT = 4


def find_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    subsumption_percent: int = 50,
    **mining_options: float,
) -> DataFrame:
    """Find frequent multi-word phrases and score them with :func:`score_phrases`.

    ``mining_options`` are passed to :func:`frequent_phrases`.
    """
    return score_phrases(
        frequent_phrases(docs, min_count, max_words, **mining_options),
        max_words,
        subsumption_percent,
    )


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    sample_rate: float = 0.2,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``length`` and exact ``count`` for phrases occurring at least ``min_count`` times.

    Overlapping occurrences are counted. The empty phrase holds the total word count of its language and is returned
    regardless of ``min_count``.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    texts_df = repartition_if_underparallelized(
        corpus.texts(
            docs, coalesce(col("lang").cast("string"), lit("und")).alias("lang")
        )
    )
    sample_df = texts_df.filter(
        pmod(xxhash64("doc_id"), lit(1 << 20)) < sample_rate * (1 << 20)
    )
    n_buckets = (
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_BUCKET + 1
    # Skip maximum-length phrases in the sample: the full pass counts them as border phrases, and none is extended.
    sample_min_count = round(_THRESHOLD_FACTOR * sample_rate * min_count)
    candidates_df = _count_frequent_phrases(
        sample_df,
        partial(count_all, max_words=max_words - 1),
        n_buckets,
        sample_min_count,
    )
    empty_filter = docs.sparkSession.sparkContext.broadcast(np.zeros(1, np.uint64))
    with staged(candidates_df, "proposed-phrases") as staged_df:
        filters = [_build_bloom_filter(staged_df, [], max_filter_bytes) or empty_filter]
        frequent_dfs = []
    while filters[-1]:
        counts_df = _count_frequent_phrases(
            texts_df, _full_pass([*filters], max_words), n_buckets, min_count
        )
        frequent_dfs.append(materialize_to_scratch(counts_df, "frequent-phrases"))
        extensible_df = frequent_dfs[-1].filter(col("length").between(1, max_words - 1))
        filters.append(_build_bloom_filter(extensible_df, [*filters], max_filter_bytes))
    return union_all(frequent_dfs)


def _full_pass(filters: list[Broadcast], max_words: int) -> BatchCounter:
    return lambda batches: count_new_candidates(
        batches, _get_broadcast_values(filters), max_words
    )


def _get_broadcast_values(filters: list[Broadcast]) -> list[np.ndarray]:
    return [bloom_filter.value for bloom_filter in filters]


def _count_frequent_phrases(
    rows: DataFrame, count: BatchCounter, n_buckets: int, min_count: int
) -> DataFrame:
    phrase = substring_index("key", "\n", 1)
    return sum_by_key(rows, count, n_buckets, min_count, always_prefix="\n").select(
        split("key", "\n", 2)[1].alias("lang"),
        phrase.alias("phrase"),
        F.size(corpus.words(phrase)).alias("length"),
        "count",
    )


def _build_bloom_filter(
    phrases_df: DataFrame, filters: list[Broadcast], max_bytes: int
) -> Broadcast | None:
    """Broadcast a Bloom filter, at most ``max_bytes``, of the phrases not in ``filters``; None if there are none."""
    unseen_df = phrases_df.mapInArrow(
        lambda batches: hash_unseen_phrases(batches, _get_broadcast_values(filters)),
        "hash long, bits long",
    )
    with staged(unseen_df, "admitted-phrases") as entries_df:
        if not (n_entries := entries_df.count()):
            return None
        n_slots = 1 << min(
            (n_entries // _PHRASES_PER_SLOT).bit_length(),
            (max_bytes // 16).bit_length(),
        )
        slot = pmod("hash", lit(n_slots)).cast("int").alias("slot")
        slot_bits = entries_df.groupBy(slot).agg(bit_or("bits").alias("bits")).toArrow()
    slots = np.zeros(n_slots, np.uint64)
    slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy().view(np.uint64)
    return phrases_df.sparkSession.sparkContext.broadcast(slots)


def score_phrases(
    frequent_df: DataFrame, max_words: int = 3, subsumption_percent: int = 50
) -> DataFrame:
    """Score the multi-word phrases in the materialized output of :func:`frequent_phrases`.

    Each split point (``cut``) divides a phrase into two parts with counts ``left_count`` and ``right_count``. Its
    ``score`` is ``floor(1,000,000 * count^2 / (left_count * right_count))``, computed exactly. A phrase takes its
    lowest-scoring split, with ties going to the earliest. ``n_words`` is the total word count of the language.

    A phrase is dropped if a longer frequent phrase contains it and has at least ``subsumption_percent`` of its count.
    """
    phrases_df = frequent_df.filter(col("length") > 1)
    words = split("phrase", " ")
    length = col("length")
    key_cols = ["lang", "phrase"]

    subphrases = [
        when(
            (length >= start + size) & (length > size),
            array_join(F.slice(words, start + 1, size), " "),
        )
        for size in range(2, max_words + 1)
        for start in range(max_words - size + 1)
    ]
    subphrases_df = phrases_df.select(
        "lang", explode(array_compact(array(*subphrases))).alias("phrase"), "count"
    )
    superphrase_counts_df = subphrases_df.groupBy(*key_cols).agg(
        F.max("count").alias("longer")
    )
    is_subsumed = isnotnull("longer") & (
        100 * col("longer") >= subsumption_percent * col("count")
    )
    retained_df = phrases_df.join(superphrase_counts_df, key_cols, "left").filter(
        ~is_subsumed
    )

    split_parts = [
        record(
            cut=lit(split_at),
            is_left=lit(is_left),
            part=array_join(F.slice(words, *span), " "),
        )
        for split_at in range(1, max_words)
        for is_left, span in ((True, (1, split_at)), (False, (split_at + 1, max_words)))
    ]
    parts_df = (
        retained_df.select(*key_cols, "count", "length", inline(array(*split_parts)))
        .filter(col("cut") < length)
        .drop("length")
    )
    # Salt the join: common words appear in many phrases, which skews the join key.
    part_counts_df = frequent_df.select(
        "lang", col("phrase").alias("part"), col("count").alias("part_count")
    )
    splits_df = (
        join_salted(
            materialize_to_scratch(parts_df, "phrase-parts"),
            part_counts_df,
            ["lang", "part"],
        )
        .groupBy(*key_cols, "count", "cut")
        .agg(
            F.max(when(col("is_left"), col("part_count"))).alias("left_count"),
            F.max(when(~col("is_left"), col("part_count"))).alias("right_count"),
        )
    )
    score = expr(
        "(CAST(count AS DECIMAL(19)) * count * 1000000) div (CAST(left_count AS DECIMAL(19)) * right_count)"
    )
    min_score_split = F.min(
        struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    scored_df = (
        splits_df.groupBy(*key_cols, "count")
        .agg(min_score_split)
        .select(*key_cols, "count", "weakest.*")
    )
    word_totals_df = frequent_df.filter(length == 0).select(
        "lang", col("count").alias("n_words")
    )
    return join_lookup(
        materialize_to_scratch(scored_df, "scored-phrases"), word_totals_df, ["lang"]
    )


def top_collocations(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language by score, count and phrase, with their ``rank``.

    Each language is ranked in slices rather than in a single partition.
    """
    sort_order = [desc("score"), desc("count"), "phrase"]
    return running_totals(scored_df, sort_order, {"rank": lit(1)}, ["lang"]).filter(
        col("rank") <= k
    )
