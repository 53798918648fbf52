"""Test suffix arrays against naive sorting, and passage deduplication against a brute-force sliding window."""

import hashlib
import os
import random
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import queries
from scorebook.llm.repeated_passages import remove_repeated_passages
from scorebook.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.support import make_documents_df, make_numbered_rows, generate_prose
from tests.support.compare import assert_rows


def brute_force_passage_dedup(rows, width):
    seen = set()
    for row in rows:
        data = row["text"].encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        keep_mask = bytearray([1]) * len(data)
        for start in (i for i, window in enumerate(windows) if window in seen):
            keep_mask[start : start + width] = bytes(width)
        seen.update(windows)
        kept_bytes = bytes(compress(data, keep_mask))
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        counts = {
            "n_bytes": len(data),
            "n_removed": len(data) - len(kept_bytes),
            "n_spans": len(spans),
        }
        yield {
            **row,
            **counts,
            "spans": spans,
            "kept": kept_bytes,
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 9]), max_size=40
    ),
    st.integers(1, 400),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(data, suffixes, depth).tolist() == expected_lcp


def test_passage_removal_matches_brute_force(spark, corpus_dir, documents):
    result_df = queries.repeated_passage_removal(spark, corpus_dir)
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert_rows(result_df, brute_force_passage_dedup(documents, 50))


@pytest.mark.parametrize(
    ("width", "sheet_bytes", "max_variants"),
    [(50, 1 << 20, 9999), (50, 2000, 3), (9, 9000, 0), (21, 9000, 1)],
)
def test_spans_are_independent_of_partitioning(
    spark, tiny_batches, width, sheet_bytes, max_variants
):
    rng = random.Random(width)
    source = generate_prose(1, 300)

    def random_excerpt():
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randint(40, 110)]
        return rng.choice(
            [
                passage,
                source[:45],
                "z" * rng.randint(1, 130),
                generate_prose(rng.random(), 4),
            ]
        )

    texts = [
        "".join(random_excerpt() for _ in range(rng.randint(0, 6))) for _ in range(300)
    ]
    # Edge cases: two adjacent, non-overlapping spans, and a window that matches only across a document boundary.
    texts += [
        "P" * width,
        "Q" * width,
        "P" * width + "Q" * width,
        "R" * (width - 1),
        "R" * (width - 1),
        "R" * width,
    ]
    rows = make_numbered_rows(texts)
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows[::-1]), width, sheet_bytes, max_variants
    )
    assert_rows(result_df, brute_force_passage_dedup(rows, width))
