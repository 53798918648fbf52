"""Test that collocation mining matches brute-force n-gram counting regardless of sampling and filter settings."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from scorebook.llm import collocations, packed_counts, queries
from scorebook.llm.phrase_counts import count_all
from scorebook.operators.frames import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    make_documents_df,
    make_numbered_rows,
)
from tests.support.compare import assert_matches_sql, assert_rows


def count_all_ngrams(rows, max_words):
    counts = Counter()
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (row["text"] or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + length])
                    for i in range(len(words) - length + 1)
                )
    return counts


def brute_force_collocations(rows, min_count, max_words):
    counts = count_all_ngrams(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words) and 2 * count >= counts[lang, words[start:end]]
    }
    for (lang, words), count in candidates.items():
        splits = [
            (cut, counts[lang, words[:cut]], counts[lang, words[cut:]])
            for cut in range(1, len(words))
        ]
        min_score_split = min(
            (10**6 * count**2 // (left * right), cut, left, right)
            for cut, left, right in splits
        )
        if (lang, words) not in subsumed:
            phrase_row = {
                "lang": lang,
                "phrase": " ".join(words),
                "count": count,
                "n_words": counts[lang, ()],
            }
            yield phrase_row | dict(
                zip(("score", "cut", "left_count", "right_count"), min_score_split)
            )


@pytest.fixture
def passes(monkeypatch):
    calls, full_pass = [], collocations._full_pass
    monkeypatch.setattr(
        collocations, "_full_pass", lambda *args: calls.append(args) or full_pass(*args)
    )
    return calls


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.leading_collocations(spark, corpus_dir),
        queries.TOP_COLLOCATIONS_SQL,
        corpus_dir,
    )


@pytest.mark.parametrize(
    "mining, n_passes",
    [({"sample_rate": 0}, 4), ({"sample_rate": 1}, 1), ({"max_filter_bytes": 8}, 1)],
    ids=["nothing proposed", "everything proposed", "a full filter"],
)
def test_negative_border_is_expanded_until_result_is_complete(
    spark, tiny_batches, passes, mining, n_passes
):
    rows = (
        make_edge_case_rows()
        + make_edge_case_rows()[11:14]
        + [{"doc_id": 1, "text": "no lang " * 9, "lang": ""}]
    )
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "phrase", "part"], lit(1)
    )
    docs = make_documents_df(spark, [*rows, {"text": "no id " * 9}]).withColumns(
        conflicting_columns
    )
    assert_rows(
        collocations.find_collocations(docs, min_count=4, max_words=4, **mining),
        brute_force_collocations(rows, 4, 4),
    )
    assert len(passes) == n_passes


@pytest.mark.parametrize("n_buckets", [7, 300], ids=["long rows", "short rows"])
def test_packed_counts_are_bucketed_by_key_and_summed(n_buckets):
    rows = [
        {"lang": row["lang"] or "und", "text": row["text"] or ""}
        for row in make_edge_case_rows()
    ]
    buckets = {}
    for counts in count_all(
        pa.Table.from_pylist(rows).to_batches(max_chunksize=9), max_words=3
    ):
        packed = packed_counts._pack_by_bucket(counts, n_buckets)
        for i, bucket in enumerate(packed["bucket"].to_pylist()):
            acc = buckets.get(
                bucket, (pa.array([], pa.binary()), np.zeros(0, np.int64))
            )
            buckets[bucket] = packed_counts._merge_packed_counts(
                *acc, [packed[i : i + 1]]
            )
    actual = [
        pair
        for keys, totals in buckets.values()
        for pair in zip(keys.to_pylist(), totals.tolist())
    ]
    ngram_counts = count_all_ngrams(rows, 3).items()
    expected = [
        (f"{' '.join(words)}\n{lang}".encode(), count)
        for (lang, words), count in ngram_counts
        if words
    ]
    assert len(buckets) == n_buckets and sorted(actual) == sorted(expected)


def test_ranking_matches_hand_computed_example(spark):
    texts = ["New York, new\tYORK. york new", "ha ha ha ha", "new; york", None]
    scored = collocations.find_collocations(
        make_documents_df(spark, make_numbered_rows(texts)), min_count=2
    )
    ranked = collocations.top_collocations(scored, 5)
    assert ranked.orderBy("rank").select(
        "rank", "phrase", "count", "cut", "score", "n_words"
    ).collect() == [
        (1, "ha ha ha", 2, 1, 10**6 * 2 * 2 // (4 * 3), 12),
        (2, "new york", 2, 1, 10**6 * 2 * 2 // (4 * 4), 12),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    counts = {"": 10**15, "a": 10**14 + 1, "b": 10**14, "a b": 10**14}
    rows = [
        dict(lang="en", phrase=text, length=len(text.split()), count=count)
        for text, count in counts.items()
    ]
    frequent_phrases = create_small_df(
        spark, rows, "lang STRING, phrase STRING, length INT, count BIGINT"
    )
    assert collocations.score_phrases(frequent_phrases).first().score == 999_999


@pytest.mark.parametrize(
    "texts", [[], [None, "", " .", "one"]], ids=["no rows", "no phrases"]
)
def test_returns_empty_result_without_frequent_phrases(spark, texts):
    assert collocations.top_collocations(
        collocations.find_collocations(
            make_documents_df(spark, make_numbered_rows(texts))
        ),
        5,
    ).isEmpty()
